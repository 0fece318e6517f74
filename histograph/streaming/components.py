"""Connected-component labels maintained over a stream of edge rows.

Each micro-batch is merged into a stored label table with
:func:`histograph.plans.component_jobs.changed_labels`: only the graph of labels
joined by the batch's edges is solved, then the affected vertices are re-labelled.
What changed is committed as the version named by the batch id, so a batch
replayed after a restart finds its version there, and the stream's checkpoint
keeps the source offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histograph.plans.component_jobs import changed_labels
from histograph.sources.label_history import LabelHistory


def maintain_labels(edges: DataFrame, job_dir: str, available_now: bool = True):
    """Start the label-maintaining stream over ``edges (src, dst)``; returns (query, store)."""
    spark = edges.sparkSession
    store = LabelHistory(spark, f"{job_dir}/labels")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in store.versions():
            store.commit(changed_labels(store.read(), None, batch), batch_id)

    writer = (
        edges.select("src", "dst")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), store


def streaming_components(spark: SparkSession, edges: DataFrame, job_dir: str) -> DataFrame:
    query, store = maintain_labels(edges, job_dir)
    query.awaitTermination()
    return store.read()
