"""Label propagation and connected components.

* :func:`bounded_labels` - fixed rounds of minimum-label messages along directed
  edges, where only ids with a line of their own start with a label.
* :func:`directed_min_labels` - fixed supersteps where every vertex starts with its
  own id (a vertex-centric run over an edge list).
* :func:`connected_components` - converged components of an undirected graph by
  randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
  analysis", ICDE 2020): each round leaves a fraction of the vertices, whatever the diameter,
  instead of taking one round per hop.
* :func:`hop_distances` - breadth-first distances from one or many seeds.

Every loop checkpoints its state once per round and works on edge rows with
``min`` aggregates and equi-joins; no vertex's neighbours are ever collected into
one row.  The minimum per vertex is stored before it is joined back: then both sides of
the join are plain shuffles, and adaptive execution can split a hub's partition.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from histograph.operators.pregel import NotConvergedError, min_label_send, min_label_update, pregel
from histograph.session import materialize, release

#: Pairs of vertices that one task joins in memory.
BLOCK = 1 << 18


def clean_undirected_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct unordered pairs as ``(hi, lo)`` with ``hi > lo``; NULL endpoints and self-loops dropped."""
    s, d = F.col(src), F.col(dst)
    return (
        edges.where(s.isNotNull() & d.isNotNull() & (s != d))
        .select(F.greatest(s, d).alias("hi"), F.least(s, d).alias("lo"))
        .distinct()
    )


def symmetric_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Each distinct undirected pair as both ``(a, b)`` and ``(b, a)``."""
    pairs = clean_undirected_pairs(edges, src, dst)
    return pairs.select(F.col("hi").alias("src"), F.col("lo").alias("dst")).union(
        pairs.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    )


def edge_vertices(edges: DataFrame, vertices: DataFrame | None = None, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``vid`` over the non-NULL endpoints and, if given, a vertex list."""
    ids = edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("vid"))
    if vertices is not None:
        ids = ids.union(vertices.select(F.col("vid").cast("bigint")))
    return ids.where(F.col("vid").isNotNull()).distinct()


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(label, size)``: vertices per label."""
    return labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))


def _contraction(pairs: DataFrame, seed: int) -> DataFrame:
    """``vid`` and ``into``: each vertex, and the one of itself and its neighbours that comes first in a random order."""
    both = pairs.select(F.col("hi").alias("vid"), F.col("lo").alias("near")).union(pairs.select("lo", "hi"))
    place = F.xxhash64(F.lit(seed), "near")
    first = both.groupBy("vid").agg(F.min_by("near", place).alias("near"), F.min(place).alias("place"))
    return first.select("vid", F.when(F.col("place") < F.xxhash64(F.lit(seed), "vid"), F.col("near")).otherwise(F.col("vid")).alias("into"))


def _numbered(*columns: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """The ids of several columns as numbers from 0 in the order of the ids, and a place of each number among all rows."""
    ids = pa.chunked_array([x for column in columns for x in column.chunks], columns[0].type).combine_chunks()
    fields = ids.flatten() if pa.types.is_struct(ids.type) else [ids]
    ranks = [pd.factorize(x.to_pandas(), sort=True)[0] for x in fields]
    order = np.lexsort(ranks[::-1])
    new = np.zeros(len(order), bool)
    for rank in ranks:
        new[1:] |= np.diff(rank[order]) != 0
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(new)
    new[:1] = True
    return np.split(numbers, np.cumsum([len(x) for x in columns])[:-1]), order[new]


def _joined(pairs: pa.Table) -> pa.Table:
    """``vid`` and ``label`` for a few pairs, joined one by one; the label is the smallest id."""
    (hi, lo), places = _numbered(pairs["hi"], pairs["lo"])
    parent = list(range(len(places)))
    for a, b in zip(hi.tolist(), lo.tolist()):
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        parent[max(a, b)] = min(a, b)
    labels = np.array(parent, np.int64)
    while (labels[labels] != labels).any():
        labels = labels[labels]
    ids = pa.chunked_array(pairs["hi"].chunks + pairs["lo"].chunks, pairs["hi"].type)
    return pa.table({"vid": ids.take(pa.array(places)), "label": ids.take(pa.array(places[labels]))})


def connected_components(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    src: str = "src",
    dst: str = "dst",
    max_iter: int = 100,
    block: int = BLOCK,
) -> DataFrame:
    """``(vid, label)``: each vertex labelled with the smallest id of its component.

    ``edges`` are undirected (either direction, repeats and self-loops allowed);
    ``vertices`` (a ``vid`` column) adds isolated vertices.  Each round merges every vertex into
    one of its neighbours or itself, and keeps the distinct pairs between what is left.  Once a round leaves
    no more than ``block`` pairs, the last one joins them one by one.  An edge with a
    NULL end, or from a vertex to itself, links nothing but still names its vertex.  Raises
    :class:`NotConvergedError` instead of returning partial labels when
    ``max_iter`` rounds do not join everything.
    """
    spark = edges.sparkSession
    count = {"pairs": F.count(F.lit(1))}
    stored, merged = materialize(clean_undirected_pairs(edges, src, dst), "links", count), []
    while len(merged) < max_iter and stored.metrics["pairs"] > (block if merged else 0):
        into = materialize(_contraction(stored.df, len(merged)), "merged-vertices")
        pairs = stored.df
        for end in ("hi", "lo"):
            pairs = pairs.join(into.df.select(F.col("vid").alias(end), F.col("into").alias(f"{end}_into")), end)
        following = materialize(clean_undirected_pairs(pairs, "hi_into", "lo_into"), "links", count)
        release(spark, stored)
        stored, merged = following, [*merged, into]
    if stored.metrics["pairs"] and len(merged) == max_iter:
        raise NotConvergedError(f"connected components did not converge within {max_iter} rounds")
    kind = stored.df.schema["hi"].dataType.simpleString()
    labels = materialize(stored.df.withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_joined, f"vid {kind}, label {kind}"), "labels")
    release(spark, stored)
    for into in reversed(merged):
        later = labels.df.select(F.col("vid").alias("into"), "label")
        following = materialize(into.df.join(later, "into", "left").select("vid", F.coalesce("label", "into").alias("label")), "labels")
        release(spark, labels)
        release(spark, into)
        labels = following
    if merged:
        smallest = materialize(labels.df.groupBy("label").agg(F.min("vid").alias("smallest")), "smallest").df
        candidates = labels.df.join(smallest, "label").select("vid", F.col("smallest").alias("label"))
    else:
        candidates = labels.df
    linking = F.coalesce(F.col(src) != F.col(dst), F.lit(False))
    alone = edges.where(~linking).select(F.explode(F.array(F.col(src), F.col(dst))).alias("vid"))
    candidates = candidates.union(alone.select("vid", F.col("vid").alias("label")))
    if vertices is not None:
        candidates = candidates.union(vertices.select("vid", F.col("vid").alias("label")))
    return candidates.where(F.col("vid").isNotNull()).groupBy("vid").agg(F.min("label").alias("label"))


def bounded_labels(declared: DataFrame, all_vertices: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Fixed rounds of minimum-label messages along directed ``(src, dst)`` edges.

    Only ``declared`` vertices start labelled (with their own id); every other
    vertex of ``all_vertices`` starts unlabelled and never offers its own id.  After
    ``r`` rounds a vertex's label is the smallest declared id reaching it within
    ``r`` directed steps.  Vertices still unreached are omitted.
    """
    start = all_vertices.join(declared.select("vid", F.col("vid").alias("attr")), "vid", "left")
    state = pregel(start, edges, rounds, min_label_send, F.min, min_label_update)
    return state.where(F.col("attr").isNotNull()).select("vid", F.col("attr").alias("label"))


def directed_min_labels(vertices: DataFrame, edges: DataFrame, rounds: int = 5) -> DataFrame:
    """Every vertex starts with its own id; after ``rounds`` supersteps its label is the
    smallest id with a directed path of at most ``rounds`` edges to it."""
    start = vertices.select("vid", F.col("vid").alias("attr"))
    state = pregel(start, edges, rounds, min_label_send, F.min, min_label_update)
    return state.select("vid", F.col("attr").alias("label"))


def hop_distances(edges: DataFrame, seeds: DataFrame, out_dir: str) -> DataFrame:
    """Breadth-first hop counts over undirected ``edges`` from ``seeds``.

    ``seeds`` has ``vid`` and ``root``; every reached vertex gets the root of the
    seed that reaches it first and ``hops``, the fewest edges from it.  For one
    seed, ``root`` is constant; for one seed per component, each vertex is reached
    only by its own component's seed.

    Only the last two frontiers are needed to recognise visited vertices: in an
    undirected graph a neighbour of the frontier at distance ``r`` lies at ``r - 1``,
    ``r`` or ``r + 1``.  So each level costs one join with the edges and two
    anti-joins with small frontiers, never a pass over everything visited so far.
    Two levels are expanded per job (the second reuses the first's shuffles within
    the same query) and written together under ``out_dir``, which cuts the
    lineage; the result reads every written level back.
    """
    spark = edges.sparkSession
    adj = materialize(symmetric_edges(edges), "links").df
    schema = "vid bigint, root bigint, hops bigint"

    def expand(frontier: DataFrame, previous: DataFrame, hops: int) -> DataFrame:
        reached = (
            frontier.join(adj, frontier.vid == adj.src)
            .groupBy(F.col("dst").alias("vid"))
            .agg(F.min("root").alias("root"))
        )
        fresh = reached.join(frontier.select("vid"), "vid", "left_anti").join(previous.select("vid"), "vid", "left_anti")
        return fresh.select("vid", "root", F.lit(hops).cast("bigint").alias("hops"))

    start = f"{out_dir}/level-{0:09d}"
    seeds.select("vid", "root").distinct().select("vid", "root", F.lit(0).cast("bigint").alias("hops")).write.parquet(start)
    frontier = spark.read.schema(schema).parquet(start)
    previous = frontier.limit(0)
    hops = 0
    while True:
        first = expand(frontier, previous, hops + 1)
        chunk = first.union(expand(first, frontier, hops + 2))
        path = f"{out_dir}/level-{hops + 1:09d}"
        observation = Observation(f"bfs-levels-{uuid.uuid4().hex}")
        chunk.observe(
            observation,
            F.count(F.when(F.col("hops") == hops + 1, 1)).alias("n1"),
            F.count(F.when(F.col("hops") == hops + 2, 1)).alias("n2"),
        ).write.parquet(path)
        counts = observation.get
        stored = spark.read.schema(schema).parquet(path)
        if counts["n1"] == 0 or counts["n2"] == 0:
            break
        previous = stored.where(F.col("hops") == hops + 1)
        frontier = stored.where(F.col("hops") == hops + 2)
        hops += 2
    return spark.read.schema(schema).parquet(f"{out_dir}/level-*")


def _farthest(links: pd.DataFrame) -> pd.DataFrame:
    """``label`` and ``rounds`` of whole components, searched together from their smallest ids."""
    near: dict[int, list[int]] = {}
    for a, b in zip(links["src"].tolist(), links["dst"].tolist()):
        near.setdefault(a, []).append(b)
    level = {label: label for label in links["label"].unique().tolist()}
    seen, rounds, hops = set(level), dict.fromkeys(level, 0), 0
    while level:
        hops += 1
        level = {b: label for a, label in level.items() for b in near[a] if b not in seen}
        seen.update(level)
        rounds.update(dict.fromkeys(level.values(), hops))
    return pd.DataFrame({"label": list(rounds), "rounds": list(rounds.values())})


def component_depths(edges: DataFrame, labels: DataFrame, out_dir: str, block: int = BLOCK) -> DataFrame:
    """For each component ``label``, ``size`` and ``rounds``: the fewest edges from its smallest id to the farthest member.

    ``labels`` are those of :func:`connected_components`.  Components of up to ``block`` links are searched whole, many in one
    task, so that a long chain takes no jobs of its own; larger ones are searched together by :func:`hop_distances`.
    """
    labels = materialize(labels, "labels").df
    links = symmetric_edges(edges).join(labels.select(F.col("vid").alias("src"), "label"), "src")
    stored = materialize(links.select("label", "src", "dst"), "links", {"n": F.count(F.lit(1))})
    large = stored.df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 2 * block).select("label")
    large = materialize(large, "large-components", {"n": F.count(F.lit(1))})
    groups = F.pmod(F.xxhash64("label"), F.lit(1 + stored.metrics["n"] // block))
    small = stored.df.join(F.broadcast(large.df), "label", "left_anti")
    rounds = small.withColumn("group", groups).groupBy("group").applyInPandas(_farthest, "label long, rounds long")
    if large.metrics["n"]:
        seeds = large.df.select(F.col("label").alias("vid"), F.col("label").alias("root"))
        hops = hop_distances(stored.df.join(F.broadcast(large.df), "label", "left_semi"), seeds, out_dir)
        rounds = rounds.union(hops.groupBy("root").agg(F.max("hops")))
    return component_sizes(labels).join(rounds, "label", "left").select("label", "size", F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"))
