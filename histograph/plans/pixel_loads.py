"""Jobs that load pixels into stored tables: the daily load of raw lines, and equalised images."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.operators.equalize import equalize
from histograph.session import materialize, work_dir
from histograph.sources.pixels import split_pixel_lines
from histograph.sources.tables import read_table

_LINE = "line_id long, file_name string, line_no long"
CLEAN_SCHEMA = f"{_LINE}, captured_at timestamp, loaded_at timestamp, red long, green long, blue long, capture_day date"
QUARANTINE_SCHEMA = f"{_LINE}, line string, captured_at timestamp, loaded_at timestamp, reason string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, without rows if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def load_pixel_lines(spark: SparkSession, lines: DataFrame, job_dir: str) -> DataFrame:
    """Add delivered lines to the tables ``pixels`` and ``quarantine`` and reconcile the counts per file.

    Each distinct ``line_id`` is stored once: typed, under its UTC capture day, if the line is
    clean, else in quarantine with the reason.  Lines that are stored already are left out, so
    late files only add to their day, and a rerun, also of a load that stopped halfway, adds nothing
    twice.  Returns ``file_name, delivered, copies, clean, quarantined`` for the files of ``lines``.
    """
    clean, quarantined = split_pixel_lines(lines)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("captured_at") / 86400).cast("int"))
    parts = {
        "pixels": (clean.withColumn("capture_day", day), CLEAN_SCHEMA, ["capture_day"]),
        "quarantine": (quarantined, QUARANTINE_SCHEMA, []),
    }
    for name, (rows, schema, split_by) in parts.items():
        path = f"{job_dir}/{name}"
        known = materialize(_stored(spark, path, schema).select("line_id"), "known-lines").df
        fresh = rows.dropDuplicates(["line_id"]).join(known, "line_id", "left_anti")
        fresh.write.mode("append").partitionBy(*split_by).parquet(path)

    delivered = lines.groupBy("file_name", "line_id").agg(F.count(F.lit(1)).alias("n"))
    is_clean = _stored(spark, f"{job_dir}/pixels", CLEAN_SCHEMA).select("line_id", F.lit(1).alias("clean"))
    is_bad = _stored(spark, f"{job_dir}/quarantine", QUARANTINE_SCHEMA).select("line_id", F.lit(1).alias("bad"))
    found = delivered.join(is_clean.union(is_bad.select("line_id", F.lit(0))), "line_id", "left")
    return found.groupBy("file_name").agg(
        F.sum("n").alias("delivered"), F.sum(F.col("n") - 1).alias("copies"),
        F.count_if(F.col("clean") == 1).alias("clean"), F.count_if(F.col("clean") == 0).alias("quarantined"),
    )


def daily_pixel_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered pixel lines into fresh tables and report the counts per file."""
    return load_pixel_lines(spark, read_table(spark, data_dir, "pixel_lines"), work_dir(spark, "pixel-load"))


DAILY_PIXEL_LOAD_SQL = r"""
WITH once AS (
  SELECT file_name, line_id, count(*) AS n, any_value(string_split(line, ',')) AS f FROM pixel_lines GROUP BY file_name, line_id),
judged AS (
  SELECT *, len(f) = 3 AND list_bool_and(list_transform(f, lambda x:
    regexp_full_match(x, '\+?[0-9]+') AND coalesce(TRY_CAST(x AS BIGINT) <= 255, false))) AS ok FROM once)
SELECT file_name, CAST(sum(n) AS BIGINT) AS delivered, CAST(sum(n - 1) AS BIGINT) AS copies,
       count(*) FILTER (WHERE ok) AS clean, count(*) FILTER (WHERE NOT ok) AS quarantined
FROM judged GROUP BY file_name
"""


def equalize_images_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even out the contrast of every image and store the new pixels."""
    path = work_dir(spark, "equalized-images")
    equalize(read_table(spark, data_dir, "pixel_rows")).write.parquet(path)
    return spark.read.parquet(path)


_LEVELS = """
SELECT image_id, v, CASE WHEN n = c0 THEN v ELSE (510 * (c - c0) + n - c0) // (2 * (n - c0)) END AS level
FROM (SELECT *, min(c) OVER (PARTITION BY image_id) AS c0 FROM (
  SELECT DISTINCT image_id, {0} AS v, count(*) OVER (PARTITION BY image_id ORDER BY {0}) AS c,
         count(*) OVER (PARTITION BY image_id) AS n
  FROM pixel_rows WHERE {0} IS NOT NULL))"""

EQUALIZE_IMAGES_SQL = f"""
WITH r AS ({_LEVELS.format("red")}), g AS ({_LEVELS.format("green")}), b AS ({_LEVELS.format("blue")})
SELECT p.pixel_id, p.image_id, r.level AS red, g.level AS green, b.level AS blue
FROM pixel_rows p
LEFT JOIN r ON r.image_id IS NOT DISTINCT FROM p.image_id AND r.v = p.red
LEFT JOIN g ON g.image_id IS NOT DISTINCT FROM p.image_id AND g.v = p.green
LEFT JOIN b ON b.image_id IS NOT DISTINCT FROM p.image_id AND b.v = p.blue
"""
