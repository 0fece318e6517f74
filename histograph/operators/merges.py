"""How the components of a graph grow together as its edges arrive one after the other.

Edges are cut into blocks by their order.  What a block starts from are the components of all edges before it.
These are found by halving: the components of the first half of the edges
contract the vertices of the second, and both halves go on by themselves, side by side.
After as many steps as the number of blocks has binary digits each block has its own contracted edges, and is
small enough to be joined edge by edge.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histograph.operators.components import connected_components
from histograph.session import materialize, release

#: Edges in a block, which one task joins in about five seconds and 300 MB.
BLOCK = 1 << 20


def in_order(rows: DataFrame, *order: str | Column) -> DataFrame:
    """Add ``position``: the number of each row from 0 in the given order, counted without gathering the rows."""
    part = F.shiftright("position", 33)
    stored = materialize(rows.orderBy(*order).withColumn("position", F.monotonically_increasing_id()), "ordered").df
    # one row for each partition of the sort
    counts = stored.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min("position").alias("first"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    starts = counts.select("part", (F.col("first") - before).alias("gap"))
    return stored.join(F.broadcast(starts), part == starts.part).withColumn("position", F.col("position") - F.col("gap")).drop("part", "gap")


def _join_groups(edges: pd.DataFrame) -> pd.DataFrame:
    """Join the groups of a block edge by edge; a group's root is its smallest id."""
    edges = edges.sort_values("position")
    ids, ends = np.unique(edges[["a", "b"]].to_numpy().T.ravel(), return_inverse=True)
    sizes = np.empty(len(ids), np.int64)
    sizes[ends] = edges[["a_size", "b_size"]].to_numpy().T.ravel()
    size, parent, merges = sizes.tolist(), list(range(len(ids))), []
    for row, (a, b) in enumerate(zip(*ends.reshape(2, -1).tolist())):
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if a != b:
            kept, lost = (a, b) if a < b else (b, a)
            parent[lost] = kept
            size[kept] += size[lost]
            merges.append((row, kept, lost, size[kept]))
    row, kept, lost, size = np.array(merges, np.int64).reshape(-1, 4).T
    return pd.DataFrame({"position": edges["position"].to_numpy()[row], "kept_label": ids[kept], "lost_label": ids[lost], "size": size})


def component_merges(edges: DataFrame, *order: str | Column, block: int = BLOCK) -> DataFrame:
    """The edges that join two components when all edges are taken in the given order.

    ``edges`` has ``src`` and ``dst``, and its order must not depend on how its rows are dealt.  Returns the rows that join two
    components, with all their columns and ``kept_label`` and ``lost_label``, the smaller and the larger of
    the two components' smallest ids, and ``size``, the vertices of both.  Edges with a null end or from a vertex to itself join
    nothing.  The result is a spanning forest, and the one vertex of each of its trees that is never lost is its smallest.
    """
    spark = edges.sparkSession
    numbered = in_order(edges.where("src <> dst"), *order)
    pair = [F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
    one = F.lit(1).cast("long")
    # of repeated edges only the first can join anything
    current = materialize(numbered.groupBy(*pair).agg(F.min("position").alias("position")), "edges", {"last": F.max("position")})
    blocks = (current.metrics["last"] or 0) // block
    left = current.df.select("position", "a", one.alias("a_size"), "b", one.alias("b_size"))
    for bit in range(blocks.bit_length() - 1, -1, -1):
        number = F.col("position") / block
        span, half = F.shiftright(number.cast("long"), bit + 1), F.shiftright(number.cast("long"), bit) % 2
        left = left.withColumns({"span": span, "half": half})
        # ids count within their span of edges only
        ids = [F.struct("span", F.col(end).alias("id")).alias(name) for end, name in (("a", "src"), ("b", "dst"))]
        first = left.where("half = 0").select(*ids, "a_size", "b_size")
        labels = connected_components(first.select("src", "dst"))
        ends = first.selectExpr("src AS vid", "a_size AS n").union(first.selectExpr("dst", "b_size")).distinct()
        labels = labels.join(ends, "vid")
        sizes = labels.groupBy("label").agg(F.sum("n").alias("size"))
        labels = materialize(labels.join(sizes, "label").select("vid.span", "vid.id", F.col("label.id").alias("label"), "size"), "contracted")
        second = left.where("half = 1")
        for end in ("a", "b"):
            found = labels.df.select("span", F.col("id").alias(end), "label", F.col("size").alias("whole"))
            second = second.join(found, ["span", end], "left")
            second = second.withColumns({end: F.coalesce("label", end), f"{end}_size": F.coalesce("whole", f"{end}_size")}).drop("label", "whole")
        columns = ["position", "a", "a_size", "b", "b_size"]
        after = materialize(left.where("half = 0").select(columns).union(second.where("a <> b").select(columns)), "edges")
        release(spark, labels)
        release(spark, current)
        current, left = after, after.df
    schema = "position long, kept_label long, lost_label long, size long"
    merges = left.groupBy((F.col("position") / block).cast("long")).applyInPandas(_join_groups, schema)
    return numbered.join(merges, "position").drop("position")
