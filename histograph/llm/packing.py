"""Best-fit packing: put tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histograph.llm.text import few_rows
from histograph.llm.tokens import word_tokenizer
from histograph.session import materialize

#: Tokens in a sequence, and the id that ends each document.
CAPACITY = 4096
END_ID = 1


class OpenBins:
    """Runs of bins by free space, under a segment tree that finds the tightest that still fits.

    Bins with equally much free space are interchangeable, so a leaf stands for all of
    them and holds runs (first bin, number of bins) instead of single bins.
    """

    def __init__(self, capacity: int):
        self._size = 1 << capacity.bit_length()
        self._used = [False] * (2 * self._size)
        self._runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def put(self, free: int, first: int, count: int) -> None:
        if free and count:
            self._runs[free].append((first, count))
            self._mark(free, True)

    def take(self, free: int) -> tuple[int, int]:
        run = self._runs[free].pop()
        if not self._runs[free]:
            self._mark(free, False)
        return run

    def _mark(self, free: int, used: bool) -> None:
        node = free + self._size
        self._used[node] = used
        while node > 1:
            node //= 2
            self._used[node] = self._used[2 * node] or self._used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest free space of at least ``length`` that an open bin has."""
        node = length + self._size
        while not self._used[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._size:
            node = 2 * node if self._used[2 * node] else 2 * node + 1
        return node - self._size


def plan_bins(lengths: Mapping[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Best-fit decreasing over a histogram of lengths.

    Returns rows (length, first rank, pieces a bin, first bin, offset): the pieces of a
    length, ranked from 0, go to bins in this order.  The outcome is that of placing
    piece by piece, but the work and the plan depend on the number of different lengths,
    not of pieces: a bin visited for one length keeps less than half its free space, so
    a run of bins is visited at most log2(capacity) times.
    """
    bins, rows, opened = OpenBins(capacity), [], 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            free = bins.tightest(length)
            if free is None:
                free, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = bins.take(free)
            each = free // length
            rows.append((length, rank, each, first, capacity - free))
            full = min(count, left // each)
            bins.put(free - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < count and left:
                bins.put(free - left * length, first + full, 1)
                full, left = full + 1, 0
            bins.put(free, first + full, count - full)
    return np.array(rows, np.int64).reshape(-1, 5)


def _pieces(batches: Iterable[pa.RecordBatch], spec: str, capacity: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Tokenise and cut; ``nth`` numbers the pieces of one length within the task (``block``)."""
    words, seen, block = word_tokenizer(spec), Counter(), TaskContext.get().partitionId()
    end = np.array([END_ID], "<u4").tobytes()
    for batch in few_rows(batches):
        rows, kept = [], []
        for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
            ids = words.ids(text or b"") + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start : start + 4 * capacity]
                length = len(part) // 4
                rows.append((row, piece, start // 4, length, zlib.crc32(part), block, seen[length]))
                seen[length] += 1
                if with_ids:
                    kept.append(np.frombuffer(part, "<i4"))
        table = np.array(rows, np.int64).reshape(-1, 7)
        columns = [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1], pa.int32())]
        columns += [pa.array(table[:, i]) for i in range(2, 7)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"]
        if with_ids:
            columns, names = [*columns, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
        yield pa.RecordBatch.from_arrays(columns, names)


def pack(
    docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY, with_ids: bool = False
) -> DataFrame:
    """Tokenise documents and place them in sequences of at most ``capacity`` tokens.

    Every document ends with :data:`END_ID`.  Only documents longer than a sequence are
    cut, into full pieces and a last shorter one.  Returns a row per piece: ``doc_id``,
    ``piece``, ``start`` (tokens of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset`` in the sequence and, if asked for, ``ids``.

    A null or empty text is a piece of one token.  Repeated rows and null ids are packed
    like any others.  Other columns are ignored.  An empty table gives an empty result.

    The driver plans with the histogram of lengths, which has at most ``capacity`` rows
    whatever the input.  Each piece finds its place by its length and its rank among the
    pieces of that length, so no group of equally long pieces meets in one task.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, block long, nth long"
    pieces = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        partial(_pieces, spec=spec, capacity=capacity, with_ids=with_ids), schema + ", ids array<int>" * with_ids
    )
    pieces = materialize(pieces, "pieces").df
    counts = materialize(pieces.groupBy("length", "block").agg(F.count("*").alias("n")), "piece-counts").df
    plan = plan_bins({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        row = plan[np.searchsorted(plan[:, 0] << 48 | plan[:, 1], length << 48 | rank, "right") - 1]
        nth = rank - row[:, 1]
        places = [row[:, 3] + nth // row[:, 2], row[:, 4] + nth % row[:, 2] * row[:, 0]]
        return pa.StructArray.from_arrays([pa.array(x) for x in places], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank"))
    placed = pieces.join(ranks, ["length", "block"]).withColumn("at", place("length", F.col("rank") + F.col("nth")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"]
    return placed.select(*columns, *["ids"] * with_ids)
