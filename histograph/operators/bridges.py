"""Links of an undirected graph whose loss would cut a component in two.

Every link outside a spanning forest closes a cycle with it.  Such a link gets a random mark, which its two ends keep.
A forest link is on no cycle exactly if the marks below it cancel out: then each of them has both ends there.
What lies below a link is found by walking around every tree of the forest and adding up, from each
step to the end of the walk, the vertices and marks passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histograph.operators.components import clean_undirected_pairs, connected_components
from histograph.operators.forests import BLOCK, spanning_forest, walk_sums
from histograph.session import materialize, release

#: Parts that the steps from a vertex are put in order by, so that a hub's are not sorted in one task.
PARTS = 1 << 10
MARKS = ("x1", "x2")


def next_steps(steps: DataFrame) -> DataFrame:
    """For each ``step`` from a vertex ``v`` the ``next`` one from there, and whether it is the ``first`` or the ``last``.

    The first step follows the last.  Steps are ordered within parts, and parts by their first and last steps.
    """
    dealt = steps.withColumn("part", F.pmod(F.xxhash64("step"), F.lit(PARTS)))
    following = F.lead("step").over(Window.partitionBy("v", "part").orderBy("step"))
    parts = dealt.groupBy("v", "part").agg(F.min("step").alias("start_of_part"))
    whole = Window.partitionBy("v").orderBy("part")
    start, later = F.first("start_of_part").over(whole), F.lead("start_of_part").over(whole)
    parts = parts.select("v", "part", F.coalesce(later, start).alias("then"), later.isNull().alias("last"), start.alias("start"))
    inside = dealt.withColumn("following", following).join(parts, ["v", "part"])
    last, first = F.isnull("following") & F.col("last"), F.col("step") == F.col("start")
    return inside.select("v", "step", F.coalesce("following", "then").alias("next"), last.alias("last"), first.alias("first"))


def walk_around(links: DataFrame) -> DataFrame:
    """The walks around all trees of a forest, as :func:`walk_sums` takes them.

    ``links`` has ``src``, ``dst``, ``link`` and, for those of the forest, ``lost``.  A link is walked along twice: step
    ``2 * link`` leads from ``src`` to ``dst``, and the one numbered higher by 1 leads back.
    """
    marks = [F.xxhash64(F.lit(seed), "src", "dst").alias(x) for seed, x in enumerate(MARKS, 1)]
    closing = links.where("lost IS NULL").select(F.explode(F.array("src", "dst")).alias("v"), *marks, F.lit(False).alias("lost"))
    lost = links.where("lost IS NOT NULL").select(F.col("lost").alias("v"), *(F.lit(0).cast("long").alias(x) for x in MARKS), F.lit(True))
    vertices = closing.union(lost).groupBy("v").agg(*(F.bit_xor(x).alias(x) for x in MARKS), F.max("lost").alias("lost"))
    forest, there = links.where("lost IS NOT NULL"), F.col("link") * 2
    steps = forest.select(F.col("src").alias("v"), there.alias("step")).union(forest.select("dst", there + 1))
    around = next_steps(steps).join(vertices, "v", "left")
    # A vertex counts where the walk comes to it against its first step.  The walk ends where it comes back to
    # the vertex that was never lost, against the last step from there.
    arrival = F.col("step").bitwiseXOR(F.lit(1))
    ends = F.col("last") & ~F.coalesce("lost", F.lit(False))
    own = [F.when(F.col("first"), F.coalesce(x, F.lit(0))).otherwise(0).cast("long").alias(x) for x in MARKS]
    return around.select(arrival.alias("step"), F.when(ends, -1 - arrival).otherwise(F.col("next")).alias("next"), F.col("first").cast("long").alias("n"), *own)


def fragile_links(edges: DataFrame, src: str = "src", dst: str = "dst", block: int = BLOCK) -> DataFrame:
    """Links that are on no cycle: ``a`` and ``b``, the smaller and the larger end, and ``split_size``.

    ``split_size`` counts the vertices of the smaller part that is left without the link.  Edges are taken as undirected
    links; repeats, null ends and edges from a vertex to itself don't count.
    """
    pairs = clean_undirected_pairs(edges, src, dst).select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    numbered = materialize(pairs.withColumn("link", F.monotonically_increasing_id()), "links").df
    links = materialize(numbered.join(spanning_forest(numbered, block), "link", "left"), "links").df
    sums = walk_sums(walk_around(links), block)
    # between the two steps along a link lies all that is below it
    below = [F.min("tree").alias("tree"), (F.max("n") - F.min("n")).alias("n"), *(F.bit_xor(x).alias(x) for x in MARKS)]
    found = sums.groupBy(F.shiftright("step", 1).alias("link")).agg(*below).where("x1 = 0 AND x2 = 0")
    whole = sums.groupBy("tree").agg(F.max("n").alias("whole"))
    found = found.join(whole, "tree").join(links.select("link", F.col("src").alias("a"), F.col("dst").alias("b")), "link")
    return found.select("a", "b", F.least("n", F.col("whole") - F.col("n")).alias("split_size"))


def links_between_cycles(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Links left after cutting off all vertices with one link, again and again: ``src`` and ``dst``, the smaller and the larger end.

    These are the links on cycles and on the ways from one cycle to another.  Vertices with one or two links form chains, and
    a chain with a loose end is cut off whole.  So a long tail takes no longer than a short one, and each round leaves at
    most half of a tree's loose ends.
    """
    spark = edges.sparkSession
    stored = materialize(clean_undirected_pairs(edges, src, dst).select(F.col("lo").alias("src"), F.col("hi").alias("dst")), "links")
    while True:
        counts = stored.df.select(F.explode(F.array("src", "dst")).alias("vid")).groupBy("vid").agg(F.count("*").alias("n"))
        thin = materialize(counts.where("n <= 2"), "chain-vertices", {"loose": F.count(F.when(F.col("n") == 1, 1))})
        if not thin.metrics["loose"]:
            release(spark, thin)
            return stored.df
        chained = stored.df
        for end in ("src", "dst"):
            chained = chained.join(thin.df.select(F.col("vid").alias(end)), end, "left_semi")
        chains = materialize(connected_components(chained, thin.df).join(thin.df, "vid"), "chains")
        loose = chains.df.where("n = 1").select("label").distinct()
        loose = materialize(chains.df.join(loose, "label", "left_semi").select("vid"), "loose-chains")
        left = stored.df
        for end in ("src", "dst"):
            left = left.join(loose.df.select(F.col("vid").alias(end)), end, "left_anti")
        following = materialize(left.select("src", "dst"), "links")
        for old in (stored, thin, chains, loose):
            release(spark, old)
        stored = following
