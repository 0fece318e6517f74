"""How streams are cut into batches, and how what they pass on is stored."""

import os

from pyspark.sql import functions as F

from histograph.plans import streaming_reports as SR
from histograph.streaming.distinct import DistinctRows


def test_small_files_share_a_trigger(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SR, "work_dir", lambda spark, name: str(tmp_path / name))
    lines = spark.range(40).select(F.col("id").alias("line_id"), F.lit("1,2,3").alias("line"))
    lines.repartition(5).write.parquet(str(tmp_path / "pixel_lines.parquet"))
    found = SR.streaming_pixel_histogram(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 40), (2, 2, 40), (3, 3, 40)]
    commits = os.listdir(tmp_path / "streaming-histogram" / "checkpoint" / "commits")
    assert [c for c in commits if c.isdigit()] == ["0"]


def test_files_do_not_grow_with_the_days_in_a_batch(spark, tmp_path):
    rows = spark.range(300).select(F.col("id").alias("line_id"), F.timestamp_seconds(F.col("id") * 86_400).alias("captured_at"))
    store = DistinctRows(rows.schema, str(tmp_path / "rows"), spark)
    store.add(rows.union(rows), 0)
    undated = spark.createDataFrame([(300, None)], "line_id long, captured_at timestamp")
    store.add(rows.where("line_id > 290").union(undated), 1)
    store.add(undated, 2)
    assert sorted(r.line_id for r in store.read().collect()) == [*range(301)]
    files = [f for _, _, names in os.walk(tmp_path / "rows" / "v000000000") for f in names if f.endswith(".parquet")]
    assert len(files) <= 8
