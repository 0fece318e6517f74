"""Nearest vectors by a block matrix join: int8 products with error bounds first, exact distances for what is left."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histograph.llm.rows import map_rows
from histograph.session import materialize

#: Numbers in a block of vectors; vectors in a tile of a block, and queries that meet it at a time.
BLOCK = 1 << 22
TILE = 1 << 12
QUERIES = 1 << 8

#: Products of int8 numbers are summed exactly in single precision up to this many dimensions.
_EXACT = 1 << 10


class Tile(NamedTuple):
    """Vectors as int8 multiples of a scale each, and what bounds the error of that.

    The numbers are held in single precision, in which their products and sums are exact and fast.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    coded_norm: np.ndarray
    error: np.ndarray


def quantise(ids: np.ndarray, vectors: np.ndarray) -> Tile:
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    coded = codes * scale[:, None]
    norm, coded_norm, error = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, coded, vectors - coded))
    return Tile(ids, vectors, codes.astype(np.float32), scale, norm, coded_norm, error)


def square_bounds(queries: Tile, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest squared distance that each query can have from each vector of a tile.

    With ``q = q' + d`` and ``x = x' + e`` the product ``qx`` differs from that of the codes ``q'x'`` by
    ``dx + q'e``, which is at most ``|d||x| + |q'||e|``.
    """
    product = np.zeros((len(queries.ids), len(tile.ids)))
    for at in range(0, tile.codes.shape[1], _EXACT):
        product += queries.codes[:, at : at + _EXACT] @ tile.codes[:, at : at + _EXACT].T
    product *= queries.scale[:, None]
    product *= tile.scale
    squares = queries.norm[:, None] ** 2 + tile.norm**2
    slack = 2 * (queries.error[:, None] * tile.norm + queries.coded_norm[:, None] * tile.error) + 1e-9 * squares
    middle = squares - 2 * product
    return middle - slack, middle + slack


def nearest(queries: Tile, tiles: Iterable[Tile], k: int) -> list[list[tuple[float, int]]]:
    """The ``k`` nearest vectors of each query as distance and id, nearest first; equal distances by id.

    A pair is measured only if its least possible distance is within the query's ``k``-th: the one found so far,
    or the ``k``-th greatest possible distance in the tile.
    """
    found: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
    limit = np.full(len(queries.ids), np.inf)
    for tile in tiles:
        least, greatest = square_bounds(queries, tile)
        same = queries.ids[:, None] == tile.ids
        least[same] = greatest[same] = np.inf
        if len(tile.ids) > k:
            limit = np.minimum(limit, np.partition(greatest, k - 1, axis=1)[:, k - 1])
        near = (least <= limit[:, None]) & ~same
        for row in np.flatnonzero(near.any(axis=1)):
            columns = np.flatnonzero(near[row])
            gap = tile.vectors[columns] - queries.vectors[row]
            pairs = zip(np.sqrt((gap * gap).sum(axis=1)).tolist(), tile.ids[columns].tolist())
            found[row] = heapq.nsmallest(k, [*found[row], *pairs])
            if len(found[row]) == k:
                limit[row] = min(limit[row], found[row][-1][0] ** 2 * (1 + 1e-9))
    return found


def _search(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[tuple]:
    """Each pair of blocks has its vectors first, which are held, and then its queries, which stream past them."""
    at, kept, tiles = None, [], []
    for batch in batches:
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3)], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            size, pair, asks = keys[start].tolist()
            if (size, pair) != at:
                at, kept, tiles = (size, pair), [], []
            part = batch.slice(start, end - start)
            ids = part.column(3).to_numpy()
            vectors = part.column(4).flatten().to_numpy().astype(np.float64).reshape(-1, size)
            if not asks:
                kept.append((ids, vectors))
                continue
            if kept:
                held = [np.concatenate(x) for x in zip(*kept)]
                tiles = [quantise(*(x[i : i + TILE] for x in held)) for i in range(0, len(held[0]), TILE)]
                kept = []
            for row in range(0, len(ids), QUERIES):
                queries = quantise(ids[row : row + QUERIES], vectors[row : row + QUERIES])
                for query, pairs in zip(queries.ids.tolist(), nearest(queries, tiles, k)):
                    for distance, vec_id in pairs:
                        yield query, vec_id, distance


def nearest_vectors(
    vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", block: int = BLOCK
) -> DataFrame:
    """Find the ``k`` nearest rows of each row for which ``queries`` holds, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact distance in double precision.
    Equal distances rank by id.  If there are fewer than ``k`` others, all are returned.  Vectors that are null or
    zero, or have a null, infinite or undefined component, take no part, and only vectors of equal length are compared.
    Ids are integers and taken to be unique: of queries that share an id one is searched for, a row never finds
    its own id, and any other row counts, repeated or not.  An empty table gives an empty result.

    Vectors and queries are dealt into blocks of about ``block`` numbers, and a task holds one block of vectors while one
    of queries streams past.  Only the ``k`` nearest of a block are passed on for each query.
    """
    vector, asks = F.col(vector_col), F.coalesce(queries, F.lit(False))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable).select(F.size(vector).alias("size"), asks.alias("asks"), F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
    numbers = [F.ceil(x * F.col("size") / block) for x in (F.count("*"), F.count_if("asks"))]
    counts = rows.groupBy("size").agg(numbers[0].alias("blocks"), numbers[1].alias("query_blocks")).where("query_blocks > 0")
    rows = rows.join(materialize(counts, "block-counts").df, "size")

    def meet(side: DataFrame, own: str, other: str, pair: Callable[[Column, Column], Column]) -> DataFrame:
        """A row of its block for each block of the other side."""
        others = side.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        return others.select("size", pair(F.pmod(F.xxhash64("id"), own), F.col("other")).alias("pair"), "asks", "id", "vector")

    asked = rows.where("asks").groupBy("size", "blocks", "query_blocks", "asks", "id").agg(F.min("vector").alias("vector"))
    held = meet(rows.withColumn("asks", F.lit(False)), "blocks", "query_blocks", lambda own, other: own * F.col("query_blocks") + other)
    asked = meet(asked, "query_blocks", "blocks", lambda own, other: other * F.col("query_blocks") + own)
    both = held.unionByName(asked).repartition("size", "pair").sortWithinPartitions("size", "pair", "asks")
    found = map_rows(both, partial(_search, k=k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
