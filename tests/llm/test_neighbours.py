"""Nearest vectors against all distances."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from histograph.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, size int, pair string"


def search(spark, rows, **options):
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 5 == 0, **options).collect()
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found)


def plain_search(rows, k):
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    found = []
    for query in (i for i in vectors if i % 5 == 0):
        distances = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
        found += [(query, rank + 1, i, pytest.approx(d, abs=1e-12)) for rank, (d, i) in enumerate(distances[:k])]
    return sorted(found, key=lambda r: r[:2])


@pytest.mark.parametrize("block", [64, 1 << 22])
def test_equals_all_distances(spark, block):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(150, 8)), rng.normal(size=(20, 8)) * 1e-6, np.tile(rng.normal(size=8), (30, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    assert search(spark, rows, k=4, block=block) == plain_search(rows, 4)


def test_bounds_hold():
    rng = np.random.default_rng(5)
    a, b = (neighbours.quantise(np.arange(40), rng.normal(size=(40, 1500)) * 10.0 ** rng.integers(-3, 4, (40, 1))) for _ in range(2))
    least, greatest = neighbours.square_bounds(a, b)
    exact = ((a.vectors[:, None] - b.vectors) ** 2).sum(axis=2)
    assert (least <= exact).all() and (exact <= greatest).all()


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    usable = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])]
    odd = [(5, None), (10, [0.0, 0.0]), (15, [1.0, None]), (20, [nan, 1.0]), (25, [1.0, inf]), (30, []), (35, [1.0, 2.0, 3.0])]
    assert search(spark, usable + odd) == plain_search(usable, 10)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(0, [1.0]), (0, [1.0]), (1, [3.0]), (1, [3.0])]
    assert search(spark, rows) == [(0, 1, 1, 2.0), (0, 2, 1, 2.0)]
    assert search(spark, []) == []
    assert search(spark, [(1, [1.0]), (2, [1.0])]) == []
