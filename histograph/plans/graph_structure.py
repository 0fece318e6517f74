"""Reports on how the edge-table graph holds together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histograph.operators import bridges, cohesion
from histograph.operators.merges import component_merges
from histograph.sources.tables import read_table


def merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which edge joined which groups of vertices, and when: how today's components grew together."""
    merges = component_merges(read_table(spark, data_dir, "graph_edges"), "created_at", "edge_id")
    return merges.select("edge_id", "created_at", "kept_label", "lost_label", "size")


def fragile_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose loss would split a component, and how many vertices would break off."""
    return bridges.fragile_links(read_table(spark, data_dir, "graph_edges"))


VERTEX_TRIANGLES_SQL = """
WITH links AS (
    SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM graph_edges WHERE src <> dst
), near AS (SELECT a AS v, b AS u FROM links UNION ALL SELECT b, a FROM links),
degrees AS (SELECT v, count(*) AS d FROM near GROUP BY v),
found AS (
    SELECT x.v, count(*) AS n FROM near x JOIN near y ON x.v = y.v AND x.u < y.u JOIN links ON a = x.u AND b = y.u GROUP BY x.v
), everyone AS (
    SELECT vid FROM graph_vertices UNION SELECT src FROM graph_edges UNION SELECT dst FROM graph_edges
)
SELECT vid, coalesce(n, 0) AS triangles, CASE WHEN d > 1 THEN coalesce(n, 0) / (d * (d - 1) / 2) END AS clustering
FROM everyone LEFT JOIN degrees ON degrees.v = vid LEFT JOIN found ON found.v = vid WHERE vid IS NOT NULL
"""


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many triangles each vertex is part of, and how closely its neighbours are linked among themselves."""
    return cohesion.vertex_triangles(read_table(spark, data_dir, "graph_edges"), read_table(spark, data_dir, "graph_vertices"))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each vertex lies in the densely linked part of the graph: tight rings against loose followers of a hub."""
    return cohesion.core_numbers(read_table(spark, data_dir, "graph_edges"), read_table(spark, data_dir, "graph_vertices"))
