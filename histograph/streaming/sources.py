"""Streaming reads of stored Parquet tables.

A file stream source watches a folder; ``pattern`` restricts it to the files of one
table, so a folder of several tables, or a folder receiving new files for one
table, can be streamed alike.  Each trigger takes files up to a number of bytes, so that
many small files don't make as many triggers, each with its own jobs and its own stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: What one trigger takes of the stored files.
BYTES_PER_TRIGGER = 1 << 30


def stream_parquet(
    spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Rows of the files in ``folder``; ``files_per_trigger`` sets a number of files instead of :data:`BYTES_PER_TRIGGER`."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet`` (a file or a folder of files) with its stored schema."""
    from histograph.sources.tables import read_table, table_path
    import os

    schema = read_table(spark, data_dir, name).schema
    path = table_path(data_dir, name)
    if path.startswith("/") and os.path.isfile(path):
        return stream_parquet(spark, os.path.dirname(path), schema, os.path.basename(path), files_per_trigger)
    return stream_parquet(spark, path, schema, None, files_per_trigger)
