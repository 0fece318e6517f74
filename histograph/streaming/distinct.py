"""Rows of a stream passed on exactly once, however late a copy arrives.

What was passed on is the memory: a batch is compared with the keys stored for the same span of time, and whatever is new is
committed under the batch's number.  So the stream itself keeps no state, a batch that is
replayed after a stop finds its rows stored, and no copy is too late.  Copies have equal times, and rows are stored in
the order of time, so only the files and row groups of that span are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histograph.sources.store import VersionedTable


class DistinctRows:
    """The distinct rows of a stream, told apart by ``key`` and stored by ``ts``."""

    def __init__(self, schema, path: str, spark, key: str = "line_id", ts: str = "captured_at"):
        self.schema, self.key, self.ts, self.spark = schema, key, ts, spark
        self.table = VersionedTable(spark, path)

    def read(self, versions: list[int] | None = None) -> DataFrame:
        """All rows passed on so far."""
        versions = self.table.committed_versions() if versions is None else versions
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.table.folder, versions))

    def add(self, batch: DataFrame, batch_id: int) -> None:
        committed = self.table.committed_versions()
        if batch_id in committed:
            return
        rows = batch.dropDuplicates([self.key])
        if committed:
            first, last, undated = batch.agg(F.min(self.ts), F.max(self.ts), F.count(F.when(F.isnull(self.ts), 1))).first()
            same_time = F.col(self.ts).between(F.lit(first), F.lit(last))
            known = self.read(committed).where(same_time | F.isnull(self.ts) if undated else same_time)
            rows = rows.join(known.select(self.key), self.key, "left_anti").select(*self.schema.names)
        self.table.commit(rows.repartitionByRange(self.ts, self.key).sortWithinPartitions(self.ts), batch_id)


def pass_on_once(rows: DataFrame, job_dir: str, key: str = "line_id", ts: str = "captured_at", available_now: bool = True):
    """Start passing on the rows of a stream; returns the query and the :class:`DistinctRows`."""
    distinct = DistinctRows(rows.schema, f"{job_dir}/rows", rows.sparkSession, key, ts)
    writer = rows.writeStream.foreachBatch(distinct.add).option("checkpointLocation", f"{job_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start(), distinct
