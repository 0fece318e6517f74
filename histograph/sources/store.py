"""A stored table kept as numbered Parquet versions with commit markers.

Jobs that maintain state across runs (histogram deliveries, component labels,
streaming micro-batches) write version ``n`` to ``<path>/v<n>`` and then a marker
``<path>/_commits/<n>``.  A version without its marker is ignored, so a job that
stops half-way leaves the last committed version in force, and rewriting a
version is idempotent.  Everything goes through the DataFrame reader and writer,
so ``path`` may be any file system Spark can write to.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.session import delete_folder


class VersionedTable:
    """With ``keep``, a commit deletes the versions this object wrote before the last ``keep``."""

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keep = keep
        self._written: list[int] = []

    def folder(self, version: int) -> str:
        return f"{self.path}/v{version:09d}"

    def committed_versions(self) -> list[int]:
        try:
            markers = self.spark.read.text(f"{self.path}/_commits/*").select(F.col("value").cast("int")).collect()
        except AnalysisException:
            return []
        return sorted(r[0] for r in markers)

    def last_version(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def is_committed(self, version: int) -> bool:
        return version in self.committed_versions()

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.last_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.folder(version))

    def _forget_old(self, version: int) -> None:
        self._written = [*(v for v in self._written if v != version), version]
        while self.keep and len(self._written) > self.keep:
            old = self._written.pop(0)
            delete_folder(self.spark, f"{self.path}/_commits/{old:09d}")  # the marker first
            delete_folder(self.spark, self.folder(old))

    def commit(self, df: DataFrame, version: int, *split_by: str) -> DataFrame:
        """Write ``df`` as ``version``, split into folders by columns if given, then mark it committed; returns the stored copy."""
        df.write.partitionBy(*split_by).mode("overwrite").parquet(self.folder(version))
        marker = self.spark.range(0, 1, 1, 1).select(F.lit(str(version)).alias("value"))
        marker.write.mode("overwrite").text(f"{self.path}/_commits/{version:09d}")
        self._forget_old(version)
        # the schema is known, so reading back needs no footer inference
        return self.read(version) if split_by else self.spark.read.schema(df.schema).parquet(self.folder(version))
