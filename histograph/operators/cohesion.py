"""How densely the neighbourhood of each vertex is linked: triangles and core numbers.

A hub's neighbours are never paired with each other.  Each triangle is found at its vertex of fewest links, and a
vertex has at most as many neighbours with more links than itself as the square root of twice the number of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histograph.operators.bridges import links_between_cycles
from histograph.operators.components import clean_undirected_pairs, edge_vertices, symmetric_edges
from histograph.operators.pregel import NotConvergedError
from histograph.session import materialize, release

#: Once less than one vertex in so many changes, only the neighbours of those are looked at again.
FEW = 20


def vertex_triangles(edges: DataFrame, vertices: DataFrame | None = None, src: str = "src", dst: str = "dst") -> DataFrame:
    """For each vertex ``triangles``, and ``clustering``: the share of the pairs of its neighbours that are linked.

    Edges are taken as undirected links; repeats, null ends and edges from a vertex to itself don't link.  ``clustering`` is
    null for less than two neighbours.  ``vertices`` (a ``vid`` column) adds vertices without edges.
    """
    pairs = materialize(clean_undirected_pairs(edges, src, dst), "links").df
    degrees = materialize(pairs.select(F.explode(F.array("hi", "lo")).alias("vid")).groupBy("vid").agg(F.count("*").alias("degree")), "degrees").df
    ends = pairs
    for end in ("hi", "lo"):
        ends = ends.join(degrees.select(F.col("vid").alias(end), F.struct("degree", "vid").alias(f"{end}_rank")), end)
    # each link leads from the end with fewer links to the one with more
    upward = ends.select(F.least("hi_rank", "lo_rank").alias("low"), F.greatest("hi_rank", "lo_rank").alias("high"))
    upward = materialize(upward, "upward-links").df
    one, other = (upward.select(F.col("low.vid").alias("a"), F.col("high").alias(x)) for x in ("x", "y"))
    corners = one.join(other, "a").where("x < y").select("a", F.col("x.vid").alias("b"), F.col("y.vid").alias("c"))
    closed = corners.join(upward.select(F.col("low.vid").alias("b"), F.col("high.vid").alias("c")), ["b", "c"])
    found = closed.select(F.explode(F.array("a", "b", "c")).alias("vid")).groupBy("vid").agg(F.count("*").alias("found"))
    triangles, degree = F.coalesce("found", F.lit(0)).cast("long"), F.col("degree")
    clustering = F.when(degree > 1, triangles / (degree * (degree - 1) / 2))
    everyone = edge_vertices(edges, vertices, src, dst).join(degrees, "vid", "left").join(found, "vid", "left")
    return everyone.select("vid", triangles.alias("triangles"), clustering.alias("clustering"))


def _lowered(bounds: DataFrame, links: DataFrame, checked: DataFrame) -> DataFrame:
    """Lower the ``core`` of each vertex in ``checked`` to the largest k for which k neighbours have a core of k or more in ``bounds``.

    Neighbours are counted by their core, and a graph has few different ones: their sum is at most twice the number of links.
    """
    near = links.join(bounds.select(F.col("vid").alias("dst"), "core"), "dst").select(F.col("src").alias("vid"), "core", F.lit(1).alias("n"))
    own = checked.select("vid", F.lit(0).cast("long").alias("core"), F.lit(0).alias("n"), F.col("core").alias("own"))
    counts = near.unionByName(own, allowMissingColumns=True).groupBy("vid", "core").agg(F.sum("n").alias("n"), F.max("own").alias("own"))
    as_deep = F.sum("n").over(Window.partitionBy("vid").orderBy(F.desc("core")))
    deepest = counts.withColumn("deep", F.least("core", as_deep)).groupBy("vid").agg(F.max("own").alias("own"), F.max("deep").alias("deep"))
    # links from vertices that are not in checked give rows without an own core
    return deepest.where("own IS NOT NULL").select("vid", F.least("own", "deep").alias("core"), (F.col("deep") < F.col("own")).alias("changed"))


def _lowered_near(fell: DataFrame, bounds: DataFrame, links: DataFrame) -> DataFrame:
    """:func:`_lowered` for the neighbours of the few vertices that ``fell`` last; all others stay as they are."""
    near = materialize(links.join(fell.select(F.col("vid").alias("dst")), "dst", "left_semi").select(F.col("src").alias("vid")).distinct(), "neighbours").df
    lowered = _lowered(bounds, links.join(near.select(F.col("vid").alias("src")), "src", "left_semi"), bounds.join(near, "vid", "left_semi"))
    return lowered.union(bounds.join(near, "vid", "left_anti").select("vid", "core", F.lit(False)))


def core_numbers(
    edges: DataFrame, vertices: DataFrame | None = None, src: str = "src", dst: str = "dst", max_iter: int = 200
) -> DataFrame:
    """For each vertex ``core``: the largest k for which it is in a set whose members each have k links or more within the set.

    Edges are taken as undirected links; repeats, null ends and edges from a vertex to itself don't count.  ``vertices`` (a
    ``vid`` column) adds vertices without edges, whose core is 0.  Trees and tails are told from the rest at once, so that long ones take
    no more rounds.  Within the rest each vertex starts from its number of links, which falls until it is supported by its neighbours.
    Raises :class:`NotConvergedError` if ``max_iter`` rounds are not enough.
    """
    spark = edges.sparkSession
    links = materialize(symmetric_edges(links_between_cycles(edges, src, dst)), "links").df
    bounds = materialize(links.groupBy(F.col("src").alias("vid")).agg(F.count("*").alias("core")), "cores").df
    # all of these have a core of 2 at least, and who has no third link supports nobody else's
    deeper = bounds.where("core > 2")
    for end in ("src", "dst"):
        links = links.join(deeper.select(F.col("vid").alias(end)), end, "left_semi")
    links, stored = materialize(links, "links").df, None
    for _ in range(max_iter):
        few = stored is not None and stored.metrics["changed"] * FEW < stored.metrics["n"]
        lowered = _lowered_near(stored.df.where("changed"), deeper, links) if few else _lowered(deeper, links, deeper)
        following = materialize(lowered, "cores", {"n": F.count("*"), "changed": F.count(F.when(F.col("changed"), 1))})
        release(spark, stored)
        stored, deeper = following, following.df.where("core > 2")
        if not stored.metrics["changed"]:
            break
    else:
        raise NotConvergedError(f"core numbers did not settle within {max_iter} rounds")
    everyone = edge_vertices(edges, vertices, src, dst).select("vid", F.lit(0).cast("long").alias("core"))
    linked = clean_undirected_pairs(edges, src, dst).select(F.explode(F.array("hi", "lo")).alias("vid"), F.lit(1).cast("long").alias("core"))
    cores = everyone.union(linked).union(bounds.select("vid", F.lit(2).cast("long"))).union(deeper.select("vid", "core"))
    return cores.groupBy("vid").agg(F.max("core").alias("core"))
