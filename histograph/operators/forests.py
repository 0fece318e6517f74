"""Spanning forests, and sums along walks around their trees.

Both shrink what is left by a share in every round and end in one task once that is small.  So all rounds together move
a few times the input, however long a path or a walk is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histograph.session import materialize, release

#: Links, or steps of walks, that one task goes through in a few seconds and 300 MB.
BLOCK = 1 << 20


def _moves(seed: int, vid: str) -> Column:
    """Whether a vertex or step gives way in a round: half of them do, at random."""
    return F.xxhash64(F.lit(seed), vid) % 2 == 0


def _joining(links: pd.DataFrame) -> pd.DataFrame:
    """``link`` and ``lost`` of the links that join two groups, taken one by one."""
    ids, ends = np.unique(links[["a", "b"]].to_numpy().T.ravel(), return_inverse=True)
    parent, rows, lost = list(range(len(ids))), [], []
    for row, (a, b) in enumerate(zip(*ends.reshape(2, -1).tolist())):
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if a != b:
            parent[max(a, b)] = min(a, b)
            rows.append(row)
            lost.append(max(a, b))
    return pd.DataFrame({"link": links["link"].to_numpy()[np.array(rows, np.int64)], "lost": ids[np.array(lost, np.int64)]})


def spanning_forest(links: DataFrame, block: int = BLOCK) -> DataFrame:
    """``link`` and ``lost``: the links of a spanning forest, and a vertex for each.

    ``links`` has distinct links as ``src`` and ``dst``, numbered by ``link``.  Every vertex of a tree but one is lost once.
    In each round half of the vertices give way to a neighbour of the other half, if they have one.
    """
    spark, count = links.sparkSession, {"n": F.count(F.lit(1))}
    stored = materialize(links.select(F.col("src").alias("a"), F.col("dst").alias("b"), "link"), "links", count)
    found: list[DataFrame] = []
    while stored.metrics["n"] > block:
        seed = len(found)
        both = stored.df.select(F.col("a").alias("lost"), F.col("b").alias("into"), "link").union(stored.df.select("b", "a", "link"))
        chosen = both.where(_moves(seed, "lost") & ~_moves(seed, "into")).groupBy("lost")
        merged = materialize(chosen.agg(F.min_by("into", "link").alias("into"), F.min("link").alias("link")), "merged-vertices").df
        left = stored.df
        for end in ("a", "b"):
            left = left.join(merged.select(F.col("lost").alias(end), "into"), end, "left").withColumn(end, F.coalesce("into", end)).drop("into")
        pairs = left.where("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        following = materialize(pairs.agg(F.min("link").alias("link")), "links", count)
        release(spark, stored)
        stored = following
        found.append(merged.select("link", "lost"))
    forest = stored.df.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(_joining, "link long, lost long")
    for part in found:
        forest = forest.union(part)
    return forest


def _summed(walk: pd.DataFrame) -> pd.DataFrame:
    """The sums of whole walks: each step looks twice as far ahead as before until all have reached an end."""
    step, tree = walk["step"].to_numpy(), walk["next"].to_numpy()
    order, size = np.argsort(step), len(step)
    # one more row stands for what is behind the end
    ahead = np.append(np.where(tree < 0, size, order[np.searchsorted(step, tree, sorter=order) % size]), size)
    n, x1, x2 = (np.append(walk[x].to_numpy(), 0) for x in ("n", "x1", "x2"))
    tree = np.append(np.minimum(tree, 0), 0)
    while (ahead < size).any():
        tree = np.where(ahead < size, tree[ahead], tree)
        n, x1, x2, ahead = n + n[ahead], x1 ^ x1[ahead], x2 ^ x2[ahead], ahead[ahead]
    return pd.DataFrame({"step": step, "tree": tree[:-1], "n": n[:-1], "x1": x1[:-1], "x2": x2[:-1]})


def walk_sums(walk: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each step of many walks, what lies between it and the end: ``step``, ``tree``, ``n``, ``x1`` and ``x2``.

    ``walk`` has ``step``, ``next``, ``n``, ``x1`` and ``x2``.  The last step of a walk has a negative number of its own as
    ``next``, which is returned as ``tree``.  A step's own values are included; ``n`` is added up, and equal ``x1`` or ``x2`` cancel out.
    In each round a quarter of the steps is passed over by the steps before them.  Their sums follow from those of the steps after them.
    """
    columns = ["step", "next", "n", "x1", "x2"]
    stored = materialize(walk.select(*columns, F.lit(False).alias("over")), "walk", {"n": F.count(F.lit(1))})
    rounds = []
    while stored.metrics["n"] > block:
        seed, left = len(rounds), stored.df.where("NOT over").select(columns)
        moves, reaches = _moves(seed, "step"), (F.col("next") >= 0) & _moves(seed, "next")
        before = left.where(~moves & reaches).select(F.col("next").alias("step"), F.struct("step", "n", "x1", "x2").alias("p"))
        met = left.where(moves).join(before, "step", "left")
        own = [F.col(x) for x in columns]
        joint = [F.col("p.step").alias("step"), F.col("next"), (F.col("p.n") + F.col("n")).alias("n")]
        joint += [F.col(f"p.{x}").bitwiseXOR(F.col(x)).alias(x) for x in ("x1", "x2")]
        passed = F.struct(*own, F.col("p").isNotNull().alias("over"))
        longer = F.struct(*joint, F.lit(False).alias("over"))
        met = met.select(F.explode(F.when(F.col("p").isNull(), F.array(passed)).otherwise(F.array(passed, longer))).alias("s")).select("s.*")
        still = left.where(~moves & ~reaches).withColumn("over", F.lit(False))
        following = materialize(still.union(met), "walk", {"n": F.count(F.when(~F.col("over"), 1))})
        release(walk.sparkSession, None if rounds else stored)
        stored = following
        rounds.append(stored.df.where("over").select(columns))
    schema = "step long, tree long, n long, x1 long, x2 long"
    sums = materialize(stored.df.where("NOT over").select(*columns, F.lit(0).alias("all")).groupBy("all").applyInPandas(_summed, schema), "sums").df
    for over in reversed(rounds):
        after = sums.select(F.col("step").alias("next"), "tree", *(F.col(x).alias(f"{x}_after") for x in ("n", "x1", "x2")))
        more = [(F.col("n") + F.coalesce("n_after", F.lit(0))).alias("n")]
        more += [F.col(x).bitwiseXOR(F.coalesce(f"{x}_after", F.lit(0))).alias(x) for x in ("x1", "x2")]
        found = over.join(after, "next", "left").select("step", F.coalesce("tree", "next").alias("tree"), *more)
        sums = sums.union(materialize(found, "sums").df)
    return sums
