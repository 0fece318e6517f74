"""Triangles and core numbers against plain versions that go vertex by vertex."""

import random
from collections import defaultdict
from itertools import combinations

import duckdb
import pytest

from histograph.operators import cohesion
from histograph.operators.pregel import NotConvergedError
from histograph.plans import graph_structure as S


def neighbours(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        for v in (a, b):
            if v is not None:
                near[v]
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def plain_triangles(pairs):
    near, found = neighbours(pairs), {}
    for v, around in near.items():
        n, d = sum(y in near[x] for x, y in combinations(around, 2)), len(around)
        found[v] = n, n / (d * (d - 1) / 2) if d > 1 else None
    return found


def plain_cores(pairs):
    """Take away vertices with fewer than k links until none is left, for k = 1, 2 and so on."""
    near, found, k = neighbours(pairs), {}, 0
    while near:
        k += 1
        while loose := [v for v, around in near.items() if len(around) < k]:
            for v in loose:
                found[v] = k - 1
                for u in near.pop(v):
                    near[u].discard(v)
    return found


def random_pairs(seed):
    rng = random.Random(seed)
    dense = [(rng.randrange(12), rng.randrange(12)) for _ in range(50)]
    tail = [(i, i + 1) for i in range(11, 140)]
    return dense + [(rng.randrange(90), rng.randrange(90)) for _ in range(100)] + tail + [(1, None), (None, 300), (301, 301), (5, 4), (4, 5)]


def graph(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


@pytest.mark.parametrize("pairs", [random_pairs(1), random_pairs(2), [(0, i) for i in range(1, 3000)], []])
def test_made_up_graphs(spark, pairs):
    triangles = {r.vid: (r.triangles, r.clustering) for r in cohesion.vertex_triangles(graph(spark, pairs)).collect()}
    assert triangles == {v: (n, c if c is None else pytest.approx(c)) for v, (n, c) in plain_triangles(pairs).items()}
    assert {r.vid: r.core for r in cohesion.core_numbers(graph(spark, pairs)).collect()} == plain_cores(pairs)


def test_cores_that_have_not_settled_are_refused(spark):
    with pytest.raises(NotConvergedError):
        cohesion.core_numbers(graph(spark, random_pairs(1)), max_iter=1)


def test_long_tails_take_few_jobs(spark):
    tail, ring = [(i, i + 1) for i in range(3000)], [(0, -1), (-1, -2), (-2, 0)]
    spark.sparkContext.setJobGroup("long-tail", "long tail")
    found = {r.vid: r.core for r in cohesion.core_numbers(graph(spark, tail + ring)).collect()}
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("long-tail"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == plain_cores(tail + ring)
    assert jobs < 60


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_whole_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pairs = duckdb.sql(f"SELECT src, dst FROM '{data_dir}/graph_edges.parquet'").fetchall()
    alone = duckdb.sql(f"SELECT vid, vid FROM '{data_dir}/graph_vertices.parquet' WHERE vid IS NOT NULL").fetchall()
    assert {r.vid: r.core for r in S.core_numbers(spark, data_dir).collect()} == plain_cores(pairs + alone)
    triangles = {r.vid: r.triangles for r in S.vertex_triangles(spark, data_dir).collect()}
    assert triangles == {v: n for v, (n, _) in plain_triangles(pairs + alone).items()}
