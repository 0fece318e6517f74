"""Keeping a histogram current as shard partials are delivered.

A delivery is all partial-histogram rows with one ``(shard, produced_at)``.  For
each shard only its latest delivery counts; exact repeated rows inside a delivery
count once.  Merging is a union, a distinct and a per-shard maximum, so applying
deliveries in any order, or any delivery twice, gives the same stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histograph.operators.histogram import merge_histograms
from histograph.sources.store import VersionedTable

DELIVERY_COLUMNS = ("shard", "produced_at", "channel", "intensity", "cnt")


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """Distinct rows of each shard's latest delivery.

    The per-shard maximum is a partially aggregated group-by (one row per shard), so
    a shard with many rows never lands in one task; the rows are then kept with a
    semi-join on ``(shard, produced_at)``.
    """
    rows = rows.select(*DELIVERY_COLUMNS).distinct()
    latest = rows.groupBy("shard").agg(F.max("produced_at").alias("produced_at"))
    return rows.join(latest, ["shard", "produced_at"], "left_semi")


def upsert_deliveries(current: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Stored rows after merging new deliveries into the current ones."""
    rows = deliveries.select(*DELIVERY_COLUMNS)
    if current is not None:
        rows = current.select(*DELIVERY_COLUMNS).unionByName(rows)
    return latest_deliveries(rows)


class HistogramStore:
    """A stored table of counted deliveries, keyed by shard and bin."""

    def __init__(self, spark, path: str):
        self.table = VersionedTable(spark, path, keep=2)

    def apply(self, deliveries: DataFrame) -> DataFrame:
        version = self.table.last_version()
        current = self.table.read(version)
        merged = upsert_deliveries(current, deliveries)
        return self.table.commit(merged, 0 if version is None else version + 1)

    def histogram(self) -> DataFrame:
        rows = self.table.read()
        if rows is None:
            raise ValueError("no delivery has been applied yet")
        return merge_histograms(rows)
