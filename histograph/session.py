"""Session helpers: where iterative jobs cut lineage and where jobs put their output."""

from __future__ import annotations

import tempfile
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession


class Stored(NamedTuple):
    """A materialised round: the stored DataFrame, observed metrics and its folder."""

    df: DataFrame
    metrics: dict
    path: str

#: Settings the library is designed for.  Adaptive execution coalesces small
#: shuffles, turns joins into broadcasts only when the measured side is small, and
#: splits skewed join partitions (a hub vertex can hold a third of all edges).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "histograph", **conf: str) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, setting it from config if needed.

    The folder comes from ``spark.checkpoint.dir``, which on a cluster names a shared
    file system.  Only a local-mode session without that setting gets a private
    temporary folder; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="histograph-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for a job's stored output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/histograph/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "round", metrics: dict[str, Column] | None = None) -> Stored:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Iterative jobs call this once per round: plans stay one round deep, a lost
    executor never forces earlier rounds to be recomputed, and the stored copy has
    real file sizes for the planner.  ``metrics`` are aggregate Columns observed
    during the same write (no extra job); their values come back in ``Stored.metrics``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/histograph-rounds/{name}-{uuid.uuid4().hex}"
    observation = None
    if metrics:
        observation = Observation(f"{name}-{uuid.uuid4().hex}")
        df = df.observe(observation, *[c.alias(k) for k, c in metrics.items()])
    df.write.parquet(path)
    values = dict(observation.get) if observation is not None else {}
    # the schema is known, so reading back needs no footer inference
    return Stored(spark.read.schema(df.schema).parquet(path), values, path)


def release(spark: SparkSession, stored: "Stored | None") -> None:
    """Delete a round folder written by :func:`materialize` once a later round supersedes it.

    Only folders this library wrote in the same run are ever passed here.
    """
    if stored is not None:
        delete_folder(spark, stored.path)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run wrote, on whichever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
