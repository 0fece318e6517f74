"""Catalog tables for the SQL form of the histogram job.

The job loads typed pixels into a table, rebuilds one stored count table per
channel by ``INSERT OVERWRITE``, and reports each channel in intensity order.
Table and column names are passed as SQL parameters through ``IDENTIFIER``; every
statement replaces contents, so a rerun leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHANNEL_TABLE_COLUMNS = {"red": 1, "green": 2, "blue": 3}


def _location(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}"


def pixel_table_load(spark: SparkSession, pixels: DataFrame, table: str, location: str) -> DataFrame:
    """Drop and recreate ``table`` (Parquet at ``location``) and overwrite it with ``pixels``.

    ``pixels`` must hold ``line_id, red, green, blue``.  Returns the table.
    """
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})
    spark.sql(
        "CREATE TABLE IDENTIFIER(:t) (line_id BIGINT, red BIGINT, green BIGINT, blue BIGINT) "
        f"USING parquet LOCATION '{_location(location, table)}'",
        args={"t": table},
    )
    pixels.select("line_id", "red", "green", "blue").write.insertInto(table, overwrite=True)
    return spark.table(table)


def table_insert_histogram(spark: SparkSession, source: str, column: str, target: str, location: str) -> None:
    """Recreate ``target (intensity, cnt)`` and overwrite it with the counts of
    ``source.column``; NULL forms a bin that counts its rows."""
    spark.sql(
        "CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) (intensity BIGINT, cnt BIGINT) "
        f"USING parquet LOCATION '{_location(location, target)}'",
        args={"t": target},
    )
    spark.sql(
        "INSERT OVERWRITE TABLE IDENTIFIER(:t) "
        "SELECT IDENTIFIER(:c) AS intensity, count(*) AS cnt FROM IDENTIFIER(:s) GROUP BY IDENTIFIER(:c)",
        args={"t": target, "c": column, "s": source},
    )


def channel_tables_insert(spark: SparkSession, source: str, prefix: str, location: str) -> dict[str, str]:
    """Rebuild ``<prefix>_red``, ``<prefix>_green`` and ``<prefix>_blue`` from ``source``."""
    tables = {}
    for column in CHANNEL_TABLE_COLUMNS:
        target = f"{prefix}_{column}"
        table_insert_histogram(spark, source, column, target, location)
        tables[column] = target
    return tables


def channel_report(spark: SparkSession, table: str, channel: int) -> DataFrame:
    """One stored channel table tagged with its channel, in intensity order, NULL first."""
    return spark.sql(
        "SELECT CAST(:ch AS INT) AS channel, intensity, cnt FROM IDENTIFIER(:t) ORDER BY intensity ASC NULLS FIRST",
        args={"t": table, "ch": channel},
    )


def stored_channel_tables(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The three stored channel tables tagged and stacked (each in intensity order)."""
    out = None
    for column, table in tables.items():
        report = channel_report(spark, table, CHANNEL_TABLE_COLUMNS[column])
        out = report if out is None else out.unionByName(report)
    return out
