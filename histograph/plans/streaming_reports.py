"""Streaming jobs run over the stored tables until every row is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histograph.plans.graph_reports import COMPONENTS_RECURSIVE
from histograph.plans.histogram_jobs import PIXEL_HISTOGRAM_SQL_JOB_SQL
from histograph.session import work_dir
from histograph.streaming import components as SC
from histograph.streaming import histograms as SH
from histograph.streaming.distinct import pass_on_once
from histograph.streaming.sources import stream_table


def streaming_pixel_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = stream_table(spark, data_dir, "pixel_lines")
    return SH.streaming_pixel_histogram(spark, lines, work_dir(spark, "streaming-histogram"))


def streaming_hourly_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    pixels = stream_table(spark, data_dir, "pixel_rows")
    return SH.streaming_hourly_histogram(spark, pixels, work_dir(spark, "streaming-hourly"))


def streaming_components(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = stream_table(spark, data_dir, "graph_edges")
    return SC.streaming_components(spark, edges, work_dir(spark, "streaming-components"))


def streaming_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pixel line of a stream passed on exactly once, though files are delivered again."""
    lines = stream_table(spark, data_dir, "pixel_lines")
    query, distinct = pass_on_once(lines, work_dir(spark, "streaming-lines"))
    query.awaitTermination()
    return distinct.read()


STREAMING_DISTINCT_LINES_SQL = """
SELECT DISTINCT line_id, file_name, line_no, line, CAST(captured_at AS TIMESTAMP) AS captured_at, CAST(loaded_at AS TIMESTAMP) AS loaded_at
FROM pixel_lines
"""

STREAMING_PIXEL_HISTOGRAM_SQL = PIXEL_HISTOGRAM_SQL_JOB_SQL

STREAMING_COMPONENTS_SQL = f"""
WITH RECURSIVE verts AS (
  SELECT src AS vid FROM graph_edges WHERE src IS NOT NULL UNION SELECT dst FROM graph_edges WHERE dst IS NOT NULL),
pairs AS (
  SELECT DISTINCT greatest(src, dst) AS hi, least(src, dst) AS lo FROM graph_edges
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
und AS (SELECT hi AS src, lo AS dst FROM pairs UNION ALL SELECT lo, hi FROM pairs),
{COMPONENTS_RECURSIVE}
SELECT vid, label FROM comp
"""
