"""Vertex-centric iteration (Pregel) on DataFrames.

State is a ``(vid, attr)`` table, edges a ``(src, dst)`` table.  Each superstep
joins the edges with the vertices that changed in the previous superstep (all
vertices in the first; or, if asked, all that got a message), lets ``send`` turn each such edge into an optional
message for ``dst``, merges the messages per recipient with an aggregate, and
applies ``update`` to the recipients.  Iteration ends when no vertex changed (so
nothing would be sent) or after ``max_iter`` supersteps.

Only changed vertices send, which keeps late supersteps small; with adaptive
execution a small active set is broadcast into the edge scan.  The state is
checkpointed after every superstep so plans stay one superstep deep.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histograph.session import materialize, release


class NotConvergedError(RuntimeError):
    """Raised when an iteration cap is reached before the result converges."""


SendFn = Callable[[Column, Column, Column], Column]
"""``send(src_attr, dst_attr, edge_attr) -> message`` (NULL means no message)."""
UpdateFn = Callable[[Column, Column], Column]
"""``update(attr, merged_message) -> new attr``."""
MergeFn = Callable[[Column], Column]
"""An aggregate over the messages of one recipient, e.g. ``F.min``."""


def pregel(
    vertices: DataFrame,
    edges: DataFrame,
    max_iter: int,
    send: SendFn,
    merge: MergeFn,
    update: UpdateFn,
    initial_msg: Column | None = None,
    use_dst_attr: bool = False,
    recipients_send: bool = False,
    must_converge: bool = False,
) -> DataFrame:
    """Run Pregel supersteps and return the final ``(vid, attr)`` table.

    ``vertices`` has ``vid`` and ``attr``; ``edges`` has ``src``, ``dst`` and an
    optional ``attr`` (the edge attribute passed to ``send``).  Set
    ``use_dst_attr`` when ``send`` reads the destination's attribute; it costs one
    more join per superstep.  With ``recipients_send`` every vertex that got a message sends in
    the next superstep, changed or not, as sums and ranks need.  With ``must_converge`` the run
    raises :class:`NotConvergedError` if vertices would still send after ``max_iter`` supersteps.
    """
    state = vertices.select("vid", "attr")
    if initial_msg is not None:
        state = state.select("vid", update(F.col("attr"), initial_msg).alias("attr"))
    edge_attr = F.col("attr") if "attr" in edges.columns else F.lit(None)
    edges = edges.select("src", "dst", edge_attr.alias("edge_attr")).persist()
    stored = materialize(state.withColumn("changed", F.lit(True)), "pregel")
    for _ in range(max_iter):
        state = stored.df
        active = state.where("changed").select(F.col("vid").alias("src"), F.col("attr").alias("src_attr"))
        triplets = edges.join(active, "src")
        if use_dst_attr:
            triplets = triplets.join(state.select(F.col("vid").alias("dst"), F.col("attr").alias("dst_attr")), "dst")
        else:
            triplets = triplets.withColumn("dst_attr", F.lit(None))
        messages = triplets.select(
            F.col("dst").alias("vid"), send(F.col("src_attr"), F.col("dst_attr"), F.col("edge_attr")).alias("msg")
        ).where(F.col("msg").isNotNull())
        # old state and messages are stacked and reduced by one partially aggregated
        # group-by: one shuffle per superstep, and a hub recipient's messages are
        # combined map-side before they move
        msg_type, attr_type = messages.schema["msg"].dataType, state.schema["attr"].dataType
        stacked = state.select("vid", "attr", F.lit(None).cast(msg_type).alias("msg"), F.lit(True).alias("known")).union(
            messages.select("vid", F.lit(None).cast(attr_type).alias("attr"), "msg", F.lit(False).alias("known"))
        )
        reduced = (
            stacked.groupBy("vid")
            .agg(
                F.first("attr", ignorenulls=True).alias("attr"),
                merge(F.col("msg")).alias("merged"),
                F.count("msg").alias("received"),
                F.bool_or("known").alias("known"),
            )
            .where("known")
        )
        got = F.col("received") > 0
        new_attr = F.when(got, update(F.col("attr"), F.col("merged"))).otherwise(F.col("attr"))
        changed = got if recipients_send else got & ~F.equal_null(new_attr, F.col("attr"))
        joined = reduced
        previous = stored
        # the count of changed vertices is observed while the round is written: no extra job
        stored = materialize(
            joined.select("vid", new_attr.alias("attr"), changed.alias("changed")),
            "pregel",
            {"changed": F.count(F.when(F.col("changed"), 1))},
        )
        release(edges.sparkSession, previous)
        if stored.metrics["changed"] == 0:
            break
    else:
        if must_converge:
            raise NotConvergedError(f"vertices still send after {max_iter} supersteps")
    edges.unpersist()
    return stored.df.select("vid", "attr")


def min_label_send(src_attr: Column, dst_attr: Column, edge_attr: Column) -> Column:
    """Send the source's label."""
    return src_attr


def min_label_update(attr: Column, msg: Column) -> Column:
    """Keep the smaller label; ``least`` skips NULL, so an unlabelled vertex adopts the message."""
    return F.least(attr, msg)
