"""Quality rules: fixed limits on repetition and length, and a calibrated n-gram classifier."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histograph.llm.text import Words, mix, slices, span_hashes, split_words
from histograph.session import materialize

#: Labelled documents that the classifier is fitted on at most, drawn by a hash of their ids.
FIT_ROWS = 8_000
#: Hashed features of each kind: words, and runs of four bytes.
BUCKETS = 1 << 13
#: Limits: fewest words, highest percentage of words in repeated three-word windows, and the
#: lowest calibrated probability of good quality.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, probability double"


class Classifier(NamedTuple):
    """Weights of the word and byte-run features, and the calibrated scale and shift of their sum."""

    weights: np.ndarray
    scale: float
    shift: float


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each span of ``values``; empty spans have sum zero."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[np.maximum(ends, starts)] - total[starts]


def _repeats(groups: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by (group, hash, position), and whether each equals the one before it."""
    keys = hashes ^ mix(groups.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys), bool)
    same[1:] = keys[order[1:]] == keys[order[:-1]]
    return order, same


def _features(words: Words, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words, then of all runs of four bytes, and where each text's runs end."""
    word = (words.hashes() % np.uint64(BUCKETS)).astype(np.int32)
    padded = np.concatenate([words.data, np.zeros(3, np.uint8)]).astype(np.uint32)
    runs = padded[:-3] | padded[1:-2] << 8 | padded[2:-1] << 16 | padded[3:] << 24
    run = ((runs * np.uint32(2654435761)) >> np.uint32(32 - 13)).astype(np.int32) + BUCKETS
    return word, run, np.maximum(offsets[1:] - 3, offsets[:-1])


def _measure(data: np.ndarray, offsets: np.ndarray, model: Classifier) -> list[np.ndarray]:
    """The columns of :data:`MEASURES` for a slice of texts."""
    words = split_words(data, offsets)
    first, n_words = words.first, np.diff(words.first)
    text_of_word = np.repeat(np.arange(len(n_words)), n_words)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_chars = _sums(chars[words.ends] - chars[words.starts], first[:-1], first[1:])
    symbols = _sums(_SYMBOLS[data], offsets[:-1], offsets[1:])

    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(breaks + 1, offsets[:-1])
    starts = starts[starts < len(data)]
    text_of_line = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offsets[text_of_line + 1])
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, text_of_line = starts[with_word], ends[with_word], text_of_line[with_word]
    order, same = _repeats(text_of_line, span_hashes(data, starts, ends))
    dup_lines = np.bincount(text_of_line[order[same]], minlength=len(n_words))

    hashes = words.hashes()
    at = np.flatnonzero(text_of_word[2:] == text_of_word[:-2]) if len(hashes) > 2 else np.zeros(0, np.int64)
    order, same = _repeats(text_of_word[at], span_hashes(hashes, at, at + 3))
    same[:-1] |= same[1:]
    covered = np.zeros(len(hashes), bool)
    for i in range(3):
        covered[at[order[same]] + i] = True
    repeat_words = _sums(covered, first[:-1], first[1:])

    word, run, run_ends = _features(words, offsets)
    score = _sums(model.weights[word], first[:-1], first[1:]) / np.maximum(n_words, 1)
    score += _sums(model.weights[run], offsets[:-1], run_ends) / np.maximum(run_ends - offsets[:-1], 1)
    probability = 1 / (1 + np.exp(-np.clip(model.scale * score + model.shift, -500, 500)))
    return [n_words, word_chars, symbols, dup_lines, repeat_words, probability]


def measures(text: Column, model: Classifier) -> Column:
    """A struct of :data:`MEASURES` for each text, computed in Arrow batches; null counts as empty."""

    @F.arrow_udf(f"struct<{MEASURES.replace(', ', ',').replace(' ', ':')}>")
    def measured(texts: pa.Array) -> pa.Array:
        parts = [_measure(data, offsets, model) for _, data, offsets in slices(texts)]
        columns = [np.concatenate(x) for x in zip(*parts)] or [np.zeros(0)] * 6
        types = [*[pa.int64()] * 5, pa.float64()]
        names = [x.split()[0] for x in MEASURES.split(", ")]
        return pa.StructArray.from_arrays([pa.array(c).cast(t) for c, t in zip(columns, types)], names)

    return measured(text)


def base_failed(m: Column) -> Column:
    """Too short, or too much of the text repeats itself."""
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)


#: A sparse vector as Spark's Parquet files hold it, which spares a function from arrays to vectors.
_VECTOR = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def _training_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Relative frequencies of each labelled text's features."""
    for batch in batches:
        for row, data, offsets in slices(batch.column(1)):
            words = split_words(data, offsets)
            word, run, run_ends = _features(words, offsets)
            places, shares = [], []
            for i in range(len(offsets) - 1):
                found = [word[words.first[i] : words.first[i + 1]], run[offsets[i] : run_ends[i]]]
                place, counts = np.unique(np.concatenate(found), return_counts=True)
                places.append(place)
                shares.append(counts / np.where(place < BUCKETS, max(len(found[0]), 1), max(len(found[1]), 1)))
            kind, size = np.zeros(len(places), np.int8), np.full(len(places), 2 * BUCKETS, np.int32)
            columns = [pa.array(kind), pa.array(size), pa.array(places, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float64()))]
            features = pa.StructArray.from_arrays(columns, ["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(places)), features], ["label", "features"])


def labelled_sample(docs: DataFrame, labels: DataFrame, good: Column, rows: int, id_col: str, text_col: str) -> DataFrame:
    """``label`` (1 good, 0 not) and ``text`` of at most ``rows`` labelled documents.

    The sample is drawn by a hash of the id.  Its ids are few enough to be sent to every
    executor, so the documents are filtered where they are read.
    """
    drawn = labels.select(F.col(id_col).alias("_id"), good.cast("double").alias("label")).where("_id IS NOT NULL AND label IS NOT NULL")
    drawn = drawn.dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(drawn), "_id").select("label", "text")


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = FIT_ROWS) -> Classifier:
    """Logistic regression on hashed word and byte-run frequencies, calibrated on held-out rows.

    ``labels`` has the id and ``quality``, 1 or 0.  Three quarters of the sample fit the
    weights; the others fit the scale and shift that turn a score into a probability.
    With labels of one kind only, or none, every text gets probability one.
    """
    from pyspark.ml.classification import LogisticRegression  # workers that only score do without
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.linalg import VectorUDT

    sample = labelled_sample(docs, labels, F.col("quality") == 1, rows, id_col, text_col)
    sample = sample.mapInArrow(_training_rows, f"label double, features {_VECTOR}")
    stored = materialize(sample.withColumn("held_out", F.xxhash64("features.indices") % 4 == 0), "quality-sample")
    kinds = {(r.held_out, r.label) for r in stored.df.select("held_out", "label").distinct().collect()}
    if len({label for _, label in kinds}) < 2:
        return Classifier(np.zeros(2 * BUCKETS), 0.0, 500.0)
    schema = StructType().add("label", "double").add("features", VectorUDT()).add("held_out", "boolean")
    sample = docs.sparkSession.read.schema(schema).parquet(stored.path)
    fitted = LogisticRegression(maxIter=40, regParam=0.01).fit(sample.where("NOT held_out") if len(kinds) == 4 else sample)
    weights = fitted.coefficients.toArray()
    if len(kinds) < 4:  # too few rows to hold any out
        return Classifier(weights, 1.0, float(fitted.intercept))

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array([float(weights[x["indices"]] @ np.array(x["values"])) for x in features.to_pylist()], pa.float64())

    held_out = stored.df.where("held_out").select("label", array_to_vector(F.array(score("features"))).alias("features"))
    calibrated = LogisticRegression(regParam=1e-4).fit(held_out)
    return Classifier(weights, float(calibrated.coefficients[0]), float(calibrated.intercept))


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every document and decide which to keep.

    Words are split at ASCII white space.  Returns ``doc_id``, the measures, ``base_failed``
    and ``kept``, a row per input row.  A null text counts as empty and fails for its length.
    """
    model = fit_classifier(docs, labels, id_col, text_col)
    measured = docs.select(F.col(id_col).alias("doc_id"), measures(F.col(text_col), model).alias("m"))
    failed = base_failed(F.col("m"))
    kept = ~failed & (F.col("m.probability") >= MIN_PROBABILITY)
    return measured.select("doc_id", "m.*", failed.alias("base_failed"), kept.alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`judge` keeps, with all their columns.

    Null and empty texts go, as they are too short.  Repeated rows are judged alike, each for itself.  An
    empty table stays empty, and without labels only the fixed limits decide.
    """
    m = measures(F.col(text_col), fit_classifier(docs, labels, id_col, text_col))
    return docs.where(~base_failed(m) & (m.probability >= MIN_PROBABILITY))
