"""Importance resampling: draw documents as likely as a target text would contain them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histograph.llm.quality import labelled_sample
from histograph.llm.text import mix, slices, split_words
from histograph.session import materialize

#: Hashed one- and two-word features of both models.
BUCKETS = 1 << 16
#: Labelled documents that describe the target at most, drawn by a hash of their ids.
TARGET_ROWS = 20_000
#: Seed of the draw.
SEED = 17
_BINS = 1024


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and of every two words in a row, and the texts' limits among them."""
    words = split_words(data, offsets)
    hashes = words.hashes()
    pairs = np.concatenate([mix(hashes[:-1] * np.uint64(3) + hashes[1:]), np.zeros(min(1, len(hashes)), np.uint64)])
    ends = words.first[1:][np.diff(words.first) > 0] - 1
    pairs[ends] = hashes[ends]  # the last word of a text begins no pair and counts twice
    grams = np.empty(2 * len(hashes), np.int64)
    grams[::2], grams[1::2] = hashes % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS)
    return grams, 2 * words.first


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts over all of a task's texts: a row per bucket seen."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, data, offsets in slices(batch.column(0)):
            counts += np.bincount(_grams(data, offsets)[0], minlength=BUCKETS)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])


def gram_shares(texts: DataFrame) -> np.ndarray:
    """The log probability of each bucket over all ``text``, with one added to each count."""
    counts = texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    shares = np.ones(BUCKETS)
    for row in counts.collect():  # at most BUCKETS rows
        shares[row.bucket] += row.n
    return np.log(shares / shares.sum())


def log_ratio(text: Column, ratio: np.ndarray) -> Column:
    """Log of how much likelier the target model makes each text than the raw model does."""

    @F.arrow_udf("double")
    def summed(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for _, data, offsets in slices(texts):
            grams, limits = _grams(data, offsets)
            parts.append(np.diff(np.concatenate([[0], np.cumsum(ratio[grams])])[limits]))
        return pa.array(np.concatenate(parts))

    return summed(text)


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The exact ``k``-th largest value of a column without nulls; minus infinity if it has fewer.

    Counts in bins narrow down the value's range until it is a single number, so no
    sorting and no large group is needed.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf") if k <= 0 else float("-inf")
    if rows.count() < k:
        return float("-inf")
    value = F.col(column)
    while low < high:
        edges = np.unique(np.linspace(low, high, _BINS + 1))
        width = (high - low) / _BINS
        place = F.least(F.floor((value - low) / width), F.lit(_BINS - 1)).alias("place")
        bins = rows.where(value.between(low, high)).groupBy(place).agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r.place):  # at most _BINS rows
            if row.n >= k:
                low, high = row.low, row.high
                break
            k -= row.n
        if len(edges) <= 2:  # neighbouring numbers
            return high if rows.where(value == high).count() >= k else low
    return low


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = SEED) -> DataFrame:
    """Draw documents without replacement, with odds by how target-like they are.

    The target are the documents labelled ``quality`` 1 and not ``toxic``; the raw
    model counts all documents.  A document's weight is the ratio of its probabilities under both
    models of hashed one- and two-word features.  Adding Gumbel noise to the log weights and taking the
    largest draws in proportion to the weights.  The noise depends on the seed and the id
    only.  As large a share is drawn as the labels call good.

    Returns ``doc_id``, ``log_weight``, ``score`` (with noise) and ``kept`` for every row.
    Null and empty texts have log weight 0.  Rows with equal scores share their fate.  Without
    any labels all are kept.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    share = labels.where("quality IS NOT NULL").agg(F.avg(good.cast("double"))).first()[0]
    target = labelled_sample(docs, labels.where(good), good, TARGET_ROWS, id_col, text_col)
    ratio = gram_shares(target) - gram_shares(texts) if share else np.zeros(BUCKETS)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    scored = texts.select("doc_id", log_ratio(F.col("text"), ratio).alias("log_weight"), (-F.log(-F.log(uniform))).alias("noise"))
    scored = materialize(scored.select("doc_id", "log_weight", F.expr("log_weight + noise").alias("score")), "importance").df
    wanted = round(scored.count() * (1.0 if share is None else share))
    return scored.withColumn("kept", F.col("score") >= kth_largest(scored, "score", wanted))
