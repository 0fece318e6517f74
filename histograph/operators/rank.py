"""Importance of the vertices of a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histograph.operators.components import edge_vertices
from histograph.operators.pregel import pregel

#: Part of a rank that is passed on, and the share of its rank that a vertex may hold back.
DAMPING = 0.85
HELD_BACK = 5e-6


def page_rank(edges: DataFrame, vertices: DataFrame | None = None, max_iter: int = 300) -> DataFrame:
    """``(vid, rank)`` with ``rank = 0.15 + 0.85 * sum(rank(u) / out(u))`` over the links from ``u``.

    Repeated links count once, and links from a vertex to itself not at all.  Vertices send on
    only what their rank gained since they last sent, once it is more than ``HELD_BACK`` of
    the rank.  What stays unsent in the end would change no rank by 0.1 %, as each step passes on
    85 % at most.  Raises ``NotConvergedError`` if vertices still send after ``max_iter`` steps.
    """
    links = edges.where("src <> dst").select("src", "dst").distinct()
    out = links.groupBy("src").agg(F.count(F.lit(1)).cast("double").alias("attr"))
    start = F.struct(F.lit(1 - DAMPING).alias("rank"), F.lit(1 - DAMPING).alias("gain"))

    def sends(attr):
        return attr["gain"] > HELD_BACK * attr["rank"]

    def send(attr, _, links_out):
        return F.when(sends(attr), attr["gain"] / links_out)

    def update(attr, received):
        unsent = F.when(sends(attr), 0.0).otherwise(attr["gain"])
        return F.struct((attr["rank"] + DAMPING * received).alias("rank"), (unsent + DAMPING * received).alias("gain"))

    ranked = pregel(
        edge_vertices(edges, vertices).select("vid", start.alias("attr")), links.join(out, "src"), max_iter,
        send, F.sum, update, recipients_send=True, must_converge=True,
    )
    return ranked.select("vid", "attr.rank")
