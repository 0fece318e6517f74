"""Jobs that keep a stored state: what they write, restarts, and the order of reports."""

import random

from pyspark.sql import functions as F

from histograph.plans import component_jobs as J
from histograph.sources import catalog
from histograph.sources.label_history import FOLD, LabelHistory
from histograph.streaming.distinct import pass_on_once


def labels(df):
    return {r.vid: r.label for r in df.collect()}


def test_a_batch_writes_only_the_labels_that_it_changes(spark, tmp_path):
    edges = spark.createDataFrame([(1, 10, 11, "2026-03-01"), (2, 20, 21, "2026-03-01"), (3, 30, 31, "2026-03-02")], "edge_id long, src long, dst long, day string")
    edges = edges.select("edge_id", "src", "dst", F.to_timestamp("day").alias("created_at"))
    vertices = spark.createDataFrame([(5,), (10,)], "vid long")
    store = str(tmp_path / "store")
    J.incremental_components_job(spark, vertices, edges, store)
    one = spark.createDataFrame([(4, 21, 10)], "edge_id long, src long, dst long").withColumn("created_at", F.to_timestamp(F.lit("2026-03-03")))
    J.incremental_components_job(spark, vertices, edges.union(one), store)
    history = LabelHistory(spark, f"{store}/labels")
    last = history.versions()[-1]
    assert labels(history.changes.read(last)) == {20: 10, 21: 10}
    assert labels(history.read()) == {5: 5, 10: 10, 11: 10, 20: 10, 21: 10, 30: 30, 31: 30}
    churn = J.component_churn(spark, "", store_path=store)
    assert sorted(map(tuple, churn.collect())) == [(20, 20, 10), (21, 20, 10)]
    assert J.component_churn(spark, "", store_path=store, old=0, new=1).count() == 0


def test_each_waiting_day_gets_its_own_version(spark, tmp_path):
    # made-up links: groups that lose their label on one day, on several days, and more than once a day
    pick = random.Random(3)
    rows = [(i, pick.randrange(150), pick.choice([None, *range(150)]), f"2026-03-{1 + i // 12:02d}") for i in range(120)]
    edges = spark.createDataFrame(rows, "edge_id long, src long, dst long, day string").withColumn("created_at", F.to_timestamp("day"))
    vertices = spark.createDataFrame([(v,) for v in range(0, 150, 2)], "vid long")
    spark.sparkContext.setJobGroup("waiting-days", "waiting days")
    J.incremental_components_job(spark, vertices, edges, str(tmp_path))
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("waiting-days"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    history = LabelHistory(spark, f"{tmp_path}/labels")
    assert history.versions() == list(range(11))
    found = {v: v for v in range(0, 150, 2)}
    for version in range(11):
        for _, a, b, _ in rows[12 * (version - 1) : 12 * version] if version else []:
            ends = {found.setdefault(x, x) for x in (a, b) if x is not None}
            found = {v: min(ends) if label in ends and len(ends) == 2 else label for v, label in found.items()}
        assert labels(history.read(version)) == found
    assert jobs < 200  # a few for each day, and one search for merged groups


def test_every_label_version_stays_readable(spark, tmp_path):
    history = LabelHistory(spark, str(tmp_path / "labels"))
    for version in range(FOLD + 3):
        history.commit(spark.createDataFrame([(1, 100 - version), (1000 + version, 7)], "vid long, label long"), version)
    assert history.whole.committed_versions() == [FOLD]
    for version in (0, 5, FOLD, FOLD + 2):
        assert labels(history.read(version)) == {1: 100 - version, **{1000 + v: 7 for v in range(version + 1)}}


def test_lines_are_passed_on_once_over_restarts(spark, tmp_path):
    schema = "line_id long, line string, captured_at timestamp"
    files, job = tmp_path / "lines", str(tmp_path / "job")

    def deliver(*ids):
        rows = spark.createDataFrame([(i, "" if i % 2 else "1,2,3") for i in ids], "line_id long, line string")
        rows.withColumn("captured_at", F.timestamp_seconds(F.col("line_id") * 40_000)).coalesce(1).write.mode("append").parquet(str(files))

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(files))
        query, distinct = pass_on_once(stream, job)
        query.awaitTermination()
        return sorted(r.line_id for r in distinct.read().collect()), distinct

    deliver(1, 2, 2, 3)
    assert run()[0] == [1, 2, 3]
    deliver(3, 4)
    deliver(1, 4, 500)
    found, distinct = run()
    assert found == [1, 2, 3, 4, 500]
    # a batch that is replayed after its rows were committed changes nothing
    distinct.add(spark.createDataFrame([(9, "", None)], schema), 0)
    assert run()[0] == found


def test_channel_report_is_in_order_and_the_sql_job_can_run_twice(spark, tmp_path):
    pixels = spark.createDataFrame([(i, v, v, None) for i, v in enumerate([30, None, 4, 200, 30])], "line_id long, red long, green long, blue long")
    for _ in range(2):
        catalog.pixel_table_load(spark, pixels, "ordered_pixels", str(tmp_path))
        tables = catalog.channel_tables_insert(spark, "ordered_pixels", "ordered", str(tmp_path))
        report = [tuple(r) for r in catalog.channel_report(spark, tables["red"], 1).collect()]
        assert report == [(1, None, 1), (1, 4, 1), (1, 30, 2), (1, 200, 1)]
    for table in ("ordered_pixels", *tables.values()):
        spark.sql(f"DROP TABLE {table}")
