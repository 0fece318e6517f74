"""Connected components of graphs that take several rounds, against a plain union of links."""

import random

import pytest
from pyspark.sql import functions as F

from histograph.operators.components import component_depths, connected_components
from histograph.operators.merges import component_merges


def plain_components(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted([root(a), root(b)])
        parent[b] = a
    return {v: root(v) for v in parent}


PICK = random.Random(5)
GRAPHS = {
    "path": [(i, i + 1) for i in range(200)],
    "random": [(PICK.randrange(300), PICK.randrange(300)) for _ in range(170)],
    "hub": [(0, i) for i in range(-40, 40)] + [(100, 101)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_rounds_leave_the_same_components(spark, name):
    edges = spark.createDataFrame(GRAPHS[name], "src long, dst long")
    found = {r.vid: r.label for r in connected_components(edges, block=5).collect()}
    assert found == plain_components(GRAPHS[name])
    ids = [F.struct(F.lit(1).alias("part"), F.col(end).alias("id")).alias(end) for end in ("src", "dst")]
    parts = connected_components(edges.select(*ids))
    assert {r.vid.id: r.label.id for r in parts.collect()} == found


def test_depths_of_small_and_large_components(spark, tmp_path):
    links = [(i, i + 1) for i in range(12)] + [(20, 22), (22, 21), (21, 20), (30, 30)]
    edges = spark.createDataFrame(links, "src long, dst long")
    for block in (5, 1000):
        found = component_depths(edges, connected_components(edges), str(tmp_path / str(block)), block)
        assert sorted(map(tuple, found.collect())) == [(0, 13, 12), (20, 3, 1), (30, 1, 0)]


def test_many_edges_are_merged_within_a_few_jobs(spark):
    n = 270_000
    edges = spark.range(n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    spark.sparkContext.setJobGroup("many-edges", "many edges")
    merges = component_merges(edges, "src").agg(F.count("*"), F.max("size"), F.max("kept_label")).first()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("many-edges"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tuple(merges) == (n, n + 1, 0)
    assert jobs < 15
