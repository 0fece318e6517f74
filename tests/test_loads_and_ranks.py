"""Repeated loads, equalised values and ranks on small inputs made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from histograph.operators.equalize import equalize
from histograph.operators.pregel import NotConvergedError
from histograph.operators.rank import page_rank
from histograph.plans.component_jobs import label_changes
from histograph.plans.pixel_loads import load_pixel_lines
from histograph.sources.store import VersionedTable

LINE = "line_id long, file_name string, line_no long, line string, captured_at timestamp, loaded_at timestamp"


def delivered(spark, rows):
    day = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, f, i, text, day, day) for i, f, text in rows], LINE)


def test_late_files_add_to_their_day_and_reruns_add_nothing(spark, tmp_path):
    first = delivered(spark, [(1, "a", "1,2,3"), (1, "a", "1,2,3"), (2, "a", "x"), (3, None, "256,0,0")])
    late = delivered(spark, [(4, "b", "+7,007,0"), (5, "b", "1,2,3,"), (1, "a", "1,2,3")])
    folder = str(tmp_path)
    counts = {tuple(r) for r in load_pixel_lines(spark, first, folder).collect()}
    assert counts == {("a", 3, 1, 1, 1), (None, 1, 0, 0, 1)}
    for _ in range(2):
        counts = {tuple(r) for r in load_pixel_lines(spark, late, folder).collect()}
        assert counts == {("b", 2, 0, 1, 1), ("a", 1, 0, 1, 0)}
        pixels = spark.read.parquet(f"{folder}/pixels")
        assert sorted(tuple(r) for r in pixels.select("line_id", "red", F.col("capture_day").cast("string")).collect()) == [
            (1, 1, "2024-05-01"), (4, 7, "2024-05-01"),
        ]
        assert sorted(r.line_id for r in spark.read.parquet(f"{folder}/quarantine").collect()) == [2, 3, 5]


def test_equalize_keeps_nulls_and_single_values(spark):
    rows = [(1, 1, 10, 5, None), (2, 1, 20, 5, None), (3, 1, 20, 5, 7), (4, 1, 300, None, 9), (5, None, 4, 4, 4)]
    pixels = spark.createDataFrame(rows, "pixel_id long, image_id long, red long, green long, blue long")
    assert sorted(tuple(r) for r in equalize(pixels).collect()) == [
        (1, 1, 0, 5, None), (2, 1, 170, 5, None), (3, 1, 170, 5, 0), (4, 1, 255, None, 255), (5, None, 4, 4, 4),
    ]


def exact_ranks(vertices, links):
    ranks = dict.fromkeys(vertices, 0.15)
    out = {u: sum(a == u for a, _ in links) for u in vertices}
    for _ in range(400):
        new = dict.fromkeys(vertices, 0.15)
        for a, b in links:
            new[b] += 0.85 * ranks[a] / out[a]
        ranks = new
    return ranks


def test_ranks_solve_their_equation(spark):
    links = {(1, 2), (2, 3), (3, 1), (3, 4), (5, 4), (6, 4), (4, 7)} | {(i, 1) for i in range(10, 40)}
    rows = [*links, (1, 2), (8, 8), (9, None), (None, None)]
    edges = spark.createDataFrame(rows, "src long, dst long")
    vertices = spark.createDataFrame([(50,), (None,)], "vid long")
    got = {r.vid: r["rank"] for r in page_rank(edges, vertices).collect()}
    want = exact_ranks({50, 8, 9} | {v for link in links for v in link}, links)
    assert got.keys() == want.keys()
    assert all(abs(got[v] - want[v]) <= 1e-3 * want[v] for v in want)
    with pytest.raises(NotConvergedError):
        page_rank(edges, vertices, max_iter=2)


def test_store_keeps_the_last_versions_it_wrote(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "labels"), keep=2)
    for version, label in enumerate([3, 2, 1]):
        store.commit(spark.createDataFrame([(3, label), (9, 9)], "vid long, label long"), version)
    assert store.committed_versions() == [1, 2]
    assert [tuple(r) for r in label_changes(store.read(1), store.read(2)).collect()] == [(3, 2, 1)]
