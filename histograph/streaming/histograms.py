"""Running histograms over streamed pixel rows.

Both jobs keep the full result in Spark's checkpointed aggregation state and
replace a stored result table on every trigger (``complete`` output through
``foreachBatch``, committed as a version named by the batch id).  A restart with
the same checkpoint folder resumes from the last committed offsets and state, so
no row is lost or counted twice, and a replayed batch rewrites the same version.
The state holds one row per bin (per hour for the hourly job), not per pixel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.operators.histogram import unpivot_channels
from histograph.sources.pixels import read_pixels_lenient
from histograph.sources.store import VersionedTable


def running_line_histogram(lines: DataFrame) -> DataFrame:
    """Streaming histogram of leniently parsed lines; NULL values form a bin counting rows."""
    pixels = read_pixels_lenient(lines, keep=())
    return unpivot_channels(pixels).groupBy("channel", "intensity").agg(F.count(F.lit(1)).alias("cnt"))


def running_hourly_histogram(pixels: DataFrame, ts: str = "captured_at") -> DataFrame:
    """Streaming per-capture-hour histogram; late rows update their own (earlier) hour.

    There is deliberately no watermark: rows may arrive days late and must still be
    counted, and the state grows only with hours times bins.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600).alias("hour_start")
    rows = unpivot_channels(pixels, keep=(hour,)).where(F.col("intensity").isNotNull())
    return rows.groupBy("hour_start", "channel", "intensity").agg(F.count(F.lit(1)).alias("cnt"))


def run_to_table(result: DataFrame, store_path: str, checkpoint: str, available_now: bool = True):
    """Start ``result`` in complete mode, committing each trigger's table to ``store_path``."""
    spark = result.sparkSession
    store = VersionedTable(spark, store_path, keep=2)

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.commit(batch, batch_id)

    writer = result.writeStream.outputMode("complete").foreachBatch(commit).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), store


def streaming_pixel_histogram(spark: SparkSession, lines: DataFrame, job_dir: str) -> DataFrame:
    query, store = run_to_table(running_line_histogram(lines), f"{job_dir}/result", f"{job_dir}/checkpoint")
    query.awaitTermination()
    return store.read()


def streaming_hourly_histogram(spark: SparkSession, pixels: DataFrame, job_dir: str) -> DataFrame:
    query, store = run_to_table(running_hourly_histogram(pixels), f"{job_dir}/result", f"{job_dir}/checkpoint")
    query.awaitTermination()
    return store.read()
