"""Graph building blocks: edges, vertices, label messages, joins and graph profiles.

Adjacency rows are ``(line_id, vid, neighbors)`` from
:func:`histograph.sources.adjacency.read_adjacency`; edge rows are ``(src, dst)``;
label rows are ``(vid, label)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histograph.operators.components import clean_undirected_pairs, edge_vertices
from histograph.session import materialize


def init_labels(vertices: DataFrame) -> DataFrame:
    """Each vertex labelled with its own id; other columns pass through."""
    return vertices.withColumn("label", F.col("vid"))


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected pairs, each as ``(a, b)`` and ``(b, a)``; NULLs and self-loops dropped."""
    pairs = clean_undirected_pairs(edges, src, dst)
    return pairs.select(F.col("hi").alias("src"), F.col("lo").alias("dst")).union(
        pairs.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
    )


def vertices_from_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct non-NULL endpoints; vertices without edges are not seen."""
    return edge_vertices(edges, None, src, dst)


def label_messages(adjacency: DataFrame) -> DataFrame:
    """First-round messages: each declared vertex sends its id to itself and to each
    neighbour entry (repeats kept)."""
    own = adjacency.select("vid").distinct().select("vid", F.col("vid").alias("label"))
    to_neighbours = adjacency.select(F.explode("neighbors").alias("vid"), F.col("vid").alias("label"))
    return own.union(to_neighbours)


def min_label(messages: DataFrame) -> DataFrame:
    """Smallest candidate label per receiving vertex (partially aggregated before the shuffle)."""
    return messages.groupBy("vid").agg(F.min("label").alias("label"))


def propagate_once(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """One synchronous round: each vertex takes the smallest of its label and the labels
    of its in-neighbours along directed ``(src, dst)`` edges.

    The labels are stored first, as in the joins below: a label table that is an
    aggregate would keep a hub's partition from being split.
    """
    labels = materialize(labels, "labels").df
    incoming = edges.join(labels.select(F.col("vid").alias("src"), "label"), "src").select(
        F.col("dst").alias("vid"), "label"
    )
    return min_label(labels.select("vid", "label").union(incoming))


def edge_triplets(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Both end labels on every edge: ``(src, dst, attr, src_label, dst_label)``."""
    labels = materialize(labels, "labels").df
    src_l = labels.select(F.col("vid").alias("src"), F.col("label").alias("src_label"))
    dst_l = labels.select(F.col("vid").alias("dst"), F.col("label").alias("dst_label"))
    return edges.join(src_l, "src", "left").join(dst_l, "dst", "left").select(
        "src", "dst", "attr", "src_label", "dst_label"
    )


def filter_messages(triplets: DataFrame) -> DataFrame:
    """Send step over labelled edges: ``attr`` if below the destination's label, else the
    source's label if below ``attr``, else nothing."""
    msg = F.when(F.col("attr") < F.col("dst_label"), F.col("attr")).when(
        F.col("src_label") < F.col("attr"), F.col("src_label")
    )
    return triplets.select(F.col("dst").alias("vid"), msg.alias("label")).where(F.col("label").isNotNull())


def apply_messages(labels: DataFrame, messages: DataFrame) -> DataFrame:
    """Lower each label to the smallest message it received; no message, no change."""
    best = min_label(messages).withColumnRenamed("label", "msg")
    return labels.join(best, "vid", "left").select("vid", least_label(F.col("label"), F.col("msg")).alias("label"))


def attach_labels_inner(labels: DataFrame, adjacency: DataFrame) -> DataFrame:
    """One state row per adjacency line with the label of its vertex; ids without a line vanish."""
    labels = materialize(labels, "labels").df
    return adjacency.join(labels.select("vid", "label"), "vid", "inner").select("line_id", "vid", "neighbors", "label")


def attach_labels_outer(labels: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Every labelled id with all its neighbour entries (merged over its lines), empty
    when it has no line.

    The output holds one neighbour array per vertex, so a vertex's array is as long
    as all its lines together; prefer the per-line :func:`attach_labels_inner` for
    graphs with very large hubs.
    """
    merged = adjacency.groupBy("vid").agg(F.flatten(F.collect_list("neighbors")).alias("neighbors"))
    return labels.select("vid", "label").join(merged, "vid", "left").select(
        "vid", "label", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors")
    )


def least_label(a, b):
    """The smaller of two labels; ``least`` skips NULL, so no sentinel is needed."""
    return F.least(a, b)


def sort_component_sizes(sizes: DataFrame) -> DataFrame:
    """Ascending by label (not by size), as the component-size reports are ordered."""
    return sizes.orderBy("label")


def vertex_degrees(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Distinct-neighbour degree per vertex; isolated vertices (and self-loop-only ones) get 0."""
    pairs = clean_undirected_pairs(edges)
    ends = pairs.select(F.col("hi").alias("vid")).union(pairs.select(F.col("lo").alias("vid")))
    degree = ends.groupBy("vid").agg(F.count(F.lit(1)).alias("degree"))
    everyone = edge_vertices(edges, vertices)
    return everyone.join(degree, "vid", "left").select("vid", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))


def asymmetric_edges(adjacency: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``, ``src != dst``, listed by ``src`` but not by ``dst``."""
    listed = adjacency.select(F.col("vid").alias("src"), F.explode("neighbors").alias("dst")).where(
        F.col("src") != F.col("dst")
    ).distinct()
    reverse = listed.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return listed.join(reverse, ["src", "dst"], "left_anti")


def undeclared_neighbors(adjacency: DataFrame) -> DataFrame:
    """Ids named as neighbours without a line of their own, with their mention count."""
    mentions = adjacency.select(F.explode("neighbors").alias("vid")).groupBy("vid").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    return mentions.join(adjacency.select("vid"), "vid", "left_anti")


def repeated_vertex_lines(adjacency: DataFrame) -> DataFrame:
    """Ids with two or more lines: how many, and how many distinct neighbour lists.

    The first aggregation groups by (vertex, whole list), so a vertex with many
    lines spreads over reducers and no two lists are ever gathered into one row.
    """
    per_list = adjacency.groupBy("vid", "neighbors").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_list.groupBy("vid")
        .agg(F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("distinct_lists"))
        .where(F.col("lines") >= 2)
    )
