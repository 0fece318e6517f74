"""Every past state of a histogram whose shards are delivered, and at times delivered anew with corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_history(partials: DataFrame) -> DataFrame:
    """One row per bin and moment at which its total changes: ``channel``, ``intensity``, ``valid_from``, ``valid_to`` and ``cnt``.

    ``partials`` has ``shard``, ``channel``, ``intensity``, ``cnt`` and ``produced_at``.  A delivery is what one shard has at one time;
    exactly repeated rows in it count once.  It replaces the shard's delivery before, so its counts are added when it comes and taken off when the next
    one does.  ``valid_to`` is null for the last state.  A null intensity is a bin of its own; rows without a time are left out.
    Totals are summed by day first, so that no task holds all changes of a bin.
    """
    rows = partials.where("produced_at IS NOT NULL").select("shard", "produced_at", "channel", "intensity", "cnt").distinct()
    deliveries = rows.select(F.col("shard").alias("of"), F.col("produced_at").alias("at")).distinct()
    deliveries = deliveries.withColumn("replaced_at", F.lead("at").over(Window.partitionBy("of").orderBy("at")))
    counted = rows.join(deliveries, F.col("shard").eqNullSafe(F.col("of")) & (F.col("produced_at") == F.col("at")))
    steps = [(F.col("at"), F.col("cnt")), (F.col("replaced_at"), -F.col("cnt"))]
    both = F.inline(F.array(*(F.struct(at.alias("moment"), n.alias("more")) for at, n in steps)))
    changes = counted.select("channel", "intensity", both).where("moment IS NOT NULL").groupBy("channel", "intensity", "moment")
    changes = changes.agg(F.sum("more").alias("more")).where("more <> 0").withColumn("day", F.to_date("moment"))

    days = changes.groupBy("channel", "intensity", "day").agg(F.sum("more").alias("more"), F.min("moment").alias("first"))
    by_day = Window.partitionBy("channel", "intensity").orderBy("day")
    days = days.select(
        F.col("channel").alias("c"), F.col("intensity").alias("i"), F.col("day").alias("d"),
        (F.sum("more").over(by_day) - F.col("more")).alias("before"), F.lead("first").over(by_day).alias("next_day"),
    )
    same = F.col("channel").eqNullSafe(F.col("c")) & F.col("intensity").eqNullSafe(F.col("i")) & (F.col("day") == F.col("d"))
    within = Window.partitionBy("channel", "intensity", "day").orderBy("moment")
    states = changes.select("*", F.sum("more").over(within).alias("so_far"), F.lead("moment").over(within).alias("next")).join(days, same)
    return states.select(
        "channel", "intensity", F.col("moment").alias("valid_from"), F.coalesce("next", "next_day").alias("valid_to"),
        (F.col("before") + F.col("so_far")).cast("long").alias("cnt"),
    )


def histogram_as_of(history: DataFrame, moment: datetime) -> DataFrame:
    """The histogram as it stood at ``moment``, without empty bins: ``channel``, ``intensity`` and ``cnt``."""
    current = (F.col("valid_from") <= F.lit(moment)) & (F.isnull("valid_to") | (F.col("valid_to") > F.lit(moment)))
    return history.where(current & (F.col("cnt") != 0)).select("channel", "intensity", "cnt")
