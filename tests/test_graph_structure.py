"""Reports on the structure of graphs, against plain versions that go edge by edge."""

import random
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from histograph.operators import bridges, forests
from histograph.operators.merges import component_merges
from histograph.plans import graph_structure as S
from histograph.session import materialize


def edge_rows(data_dir):
    return duckdb.sql(f"SELECT edge_id, src, dst, created_at FROM '{data_dir}/graph_edges.parquet' ORDER BY created_at, edge_id").fetchall()


def plain_merges(edges):
    """``edges`` as (key, src, dst) in order; groups are listed vertex by vertex."""
    group, found = {}, []
    for key, a, b in edges:
        if a is None or b is None:
            continue
        x, y = group.setdefault(a, {a}), group.setdefault(b, {b})
        if x is not y:
            found.append((key, *sorted([min(x), min(y)]), len(x) + len(y)))
            x |= y
            for v in y:
                group[v] = x
    return sorted(found)


@pytest.mark.parametrize("block", [6, 1 << 18])
def test_merges_of_random_graphs(spark, block):
    rng = random.Random(block)
    rows = [(i, rng.randrange(60), rng.randrange(60) if i % 9 else None) for i in range(90)]
    edges = spark.createDataFrame([(*r, 5) for r in rows], "id long, src long, dst long, size int").withColumnRenamed("size", "extra")
    found = [(r.id, r.kept_label, r.lost_label, r.size) for r in component_merges(edges, "id", block=block).collect()]
    assert sorted(found) == plain_merges(rows)


def test_merges_of_no_edges(spark):
    assert component_merges(spark.createDataFrame([], "id long, src long, dst long"), "id").count() == 0


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_merge_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = S.merge_history(spark, data_dir).collect()
    expected = plain_merges([(r[0], r[1], r[2]) for r in edge_rows(data_dir)])
    assert sorted((r.edge_id, r.kept_label, r.lost_label, r.size) for r in found) == expected
    times = {r[0]: r[3] for r in edge_rows(data_dir)}
    assert all(times[r.edge_id].replace(tzinfo=None) == r.created_at for r in found)


def plain_bridges(pairs):
    """Remove each link in turn and see what can still be reached."""
    near = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)

    def reach(start, without):
        seen, todo = {start}, [start]
        while todo:
            v = todo.pop()
            for u in near[v]:
                if u not in seen and {u, v} != without:
                    seen.add(u)
                    todo.append(u)
        return seen

    found = []
    for a, b in {(min(v, u), max(v, u)) for v in near for u in near[v]}:
        below = reach(a, {a, b})
        if b not in below:
            found.append((a, b, min(len(below), len(reach(b, {a, b})))))
    return sorted(found)


def links_of(spark, pairs):
    found = bridges.fragile_links(spark.createDataFrame(pairs, "src long, dst long")).collect()
    return sorted((r.a, r.b, r.split_size) for r in found)


def test_fragile_links_of_random_graphs(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(75)] + [(1, None), (None, 2), (3, 3), (100, 101), (101, 100)]
    assert links_of(spark, pairs) == plain_bridges(pairs)
    assert links_of(spark, []) == []


def test_fragile_links_of_long_paths_hubs_and_cycles(spark):
    path = [(i, i + 1) for i in range(500)]
    star = [(1000, i) for i in range(1001, 1400)]
    ring = [(i, i + 1) for i in range(2000, 2050)] + [(2050, 2000), (2050, 1000)]
    assert links_of(spark, path + star + ring) == plain_bridges(path + star + ring)


@pytest.mark.parametrize("block", [20, 150])
def test_fragile_links_found_over_several_rounds(spark, block):
    rng = random.Random(block)
    pairs = [(rng.randrange(150), rng.randrange(150)) for _ in range(140)] + [(i, i + 1) for i in range(200, 300)]
    found = bridges.fragile_links(spark.createDataFrame(pairs, "src long, dst long"), block=block).collect()
    assert sorted(map(tuple, found)) == plain_bridges(pairs)


def test_sums_of_a_long_walk_take_little_more_than_its_steps(spark, monkeypatch):
    written = []

    def counted(df, name="round", metrics=None):
        stored = materialize(df, name, metrics)
        written.append(stored.df.count())
        return stored

    monkeypatch.setattr(forests, "materialize", counted)
    n = 20_000
    step = F.col("id")
    walk = spark.range(n).select(step.alias("step"), F.when(step == n - 1, -1).otherwise(step + 1).alias("next"), F.lit(1).cast("long").alias("n"))
    sums = forests.walk_sums(walk.withColumns({"x1": F.col("step"), "x2": F.lit(0).cast("long")}), block=1000)
    assert sums.where(F.col("n") != n - F.col("step")).count() == 0
    assert sums.count() == n
    assert sum(written) < 7 * n


def test_fragile_links_of_the_odd_table(spark, odd_dir):
    found = sorted((r.a, r.b, r.split_size) for r in S.fragile_links(spark, odd_dir).collect())
    assert found == tarjan_bridges([(r[1], r[2]) for r in edge_rows(odd_dir)])


def tarjan_bridges(pairs):
    """Bridges by the lowest vertex that a depth-first search gets back to."""
    near = defaultdict(set)
    for a, b in pairs:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    found, order = [], {}
    for start in near:
        if start in order:
            continue
        low, size, tree, order[start] = {start: len(order)}, {start: 1}, [], len(order)
        stack = [(start, None, iter(near[start]))]
        while stack:
            v, parent, rest = stack[-1]
            for u in rest:
                if u not in order:
                    order[u] = low[u] = len(order)
                    size[u] = 1
                    stack.append((u, v, iter(near[u])))
                    break
                if u != parent:
                    low[v] = min(low[v], order[u])
            else:
                stack.pop()
                if parent is not None:
                    low[parent] = min(low[parent], low[v])
                    size[parent] += size[v]
                    if low[v] > order[parent]:
                        tree.append((min(v, parent), max(v, parent), size[v]))
        found += [(a, b, min(n, size[start] - n)) for a, b, n in tree]
    return sorted(found)
