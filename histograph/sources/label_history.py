"""Component labels stored as changes, so that any earlier state can be read.

A label is the smallest vertex id of a component, so it only ever falls as edges are added.  The label
of a vertex at some version is therefore the smallest one stored for it up to then, and a version holds
nothing but new vertices and lowered labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.sources.store import VersionedTable

#: Versions after which the whole table is stored beside the changes, so that few folders have to be read.
FOLD = 16

_SCHEMA = "vid long, label long"


class LabelHistory:
    """Versions of a label table under ``path``, written by one job at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.changes = VersionedTable(spark, f"{path.rstrip('/')}/changes")
        self.whole = VersionedTable(spark, f"{path.rstrip('/')}/whole")
        self._versions, self._folded = (x.committed_versions() for x in (self.changes, self.whole))

    def versions(self) -> list[int]:
        return list(self._versions)

    def read(self, version: int | None = None) -> DataFrame:
        """``vid`` and ``label`` as of a version, by default the last; without versions there are no rows."""
        versions = [v for v in self._versions if version is None or v <= version]
        if version is not None and version not in versions:
            raise ValueError(f"no label version {version}")
        folded = [v for v in self._folded if v in versions][-1:]
        paths = [self.whole.folder(v) for v in folded]
        paths += [self.changes.folder(v) for v in versions if not folded or v > folded[0]]
        if not paths:
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(*paths).groupBy("vid").agg(F.min("label").alias("label"))

    def commit(self, changes: DataFrame, version: int) -> None:
        """Store new and lowered labels as ``version``; a version that is there already is left as it is."""
        if version in self._versions:
            return
        self.changes.commit(changes.select("vid", "label"), version)
        self._versions = sorted([*self._versions, version])
        if sum(v > max(self._folded, default=-1) for v in self._versions) > FOLD:
            self.whole.commit(self.read(version), version)
            self._folded.append(version)
