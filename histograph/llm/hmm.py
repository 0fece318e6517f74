"""A hidden Markov language model, trained by Baum-Welch over all training texts.

Every training word has its own probability in every state.  Texts are dealt into blocks,
and each block knows its distinct words.  A round of training counts words by state within
each block, sums the counts of each word over all blocks, and sends the sums back to the
blocks that have the word.  So no task holds the whole vocabulary, however large it is.

A state's counts are smoothed so that all states together give a word its count plus one,
as single-token counts with one added do, and a word never seen in training one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histograph.llm.text import few_rows, mix, slices, split_words
from histograph.session import materialize, release

#: Latent states and rounds of training.
STATES = 8
ROUNDS = 5
SEED = 5
#: Texts share a block up to about so many tokens.
BLOCK = 1 << 22

#: Stands for the end of a text among the hashes of words.
_END = np.uint64(0)
#: Training holds so many tokens of a text at a time, and about so many of all texts.
_PIECE, _GROUP = 1 << 13, 1 << 18
#: Blocks tell expected counts to such a part of one occurrence, which packs them to less than half.
_PARTS = 1 << 12
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Model(NamedTuple):
    """Probabilities of the first state, of the next state by state, and of symbols (rows) by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class States(NamedTuple):
    """What all blocks share: first states, moves, and the expected number of tokens in each state."""

    start: np.ndarray
    move: np.ndarray
    tokens: np.ndarray


def _pack(values: np.ndarray) -> bytes:
    """An array as its size and its compressed bytes, those of equal weight side by side."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpack(packed: bytes, kind: str) -> np.ndarray:
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _joined(packed: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpack(x, kind) for x in packed.to_pylist())])


def _block(number: int, parts: list[tuple], n_texts: int) -> Iterator[pa.RecordBatch]:
    """A block's texts as places among its distinct words, frequent ones first, then these words with their training counts."""
    lengths = np.concatenate([x[1] for x in parts])
    words, symbols = np.unique(np.concatenate([x[0] for x in parts]), return_inverse=True)
    order = np.argsort(-np.bincount(symbols), kind="stable")  # small numbers pack well
    place = np.empty(len(words), "<u4")
    place[order] = np.arange(len(words))
    words, symbols = words[order], place[symbols]
    held_out = pa.concat_arrays([x[3] for x in parts])
    trained = np.repeat(~held_out.to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(symbols[trained], minlength=len(words))
    texts = [_pack(x) for x in np.split(symbols, np.cumsum(lengths)[:-1])]
    ids = pa.concat_arrays([x[2] for x in parts])
    names = ["block", "doc_id", "held_out", "symbols", "words", "counts"]
    none = pa.nulls(n_texts, pa.binary())
    yield pa.RecordBatch.from_arrays([pa.array(np.full(n_texts, number)), ids, held_out, pa.array(texts, pa.binary()), none, none], names)
    known = [pa.array([_pack(x)], pa.binary()) for x in (words.view("<i8"), counts.astype("<f8"))]
    yield pa.RecordBatch.from_arrays([pa.array([number]), pa.nulls(1, ids.type), pa.nulls(1, pa.bool_()), pa.nulls(1, pa.binary()), *known], names)


def _encode(batches: Iterable[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    """Deal a partition's texts into blocks."""
    number, parts, n_tokens, n_texts = TaskContext.get().partitionId() << 32, [], 0, 0
    for batch in few_rows(batches, 2048):
        for row, data, offsets in slices(batch.column(2)):
            words = split_words(_LOWER[data], offsets)
            hashes, n = np.insert(words.hashes(), words.first[1:], _END).view(np.int64), len(offsets) - 1
            parts.append((hashes, np.diff(words.first) + 1, batch.column(0).slice(row, n), batch.column(1).slice(row, n)))
            n_tokens, n_texts = n_tokens + len(hashes), n_texts + n
            if n_tokens >= block:
                yield from _block(number, parts, n_texts)
                number, parts, n_tokens, n_texts = number + 1, [], 0, 0
    if parts:
        yield from _block(number, parts, n_texts)


def _dealt(block: int, words: np.ndarray, values: np.ndarray, shards: int) -> pa.Table:
    """A block's values by word, cut into ranges of words."""
    order = np.argsort(words)
    words, values = words[order], values[order]
    bounds = np.array([(i << 64) // shards - (1 << 63) for i in range(shards)], np.int64)
    cuts = np.append(np.searchsorted(words, bounds), len(words))
    used = np.flatnonzero(np.diff(cuts))
    spans = [slice(cuts[i], cuts[i + 1]) for i in used]
    columns = [pa.array([_pack(x[at]) for at in spans], pa.binary()) for x in (words, values)]
    return pa.table([pa.array(np.full(len(used), block)), pa.array(used), *columns], ["block", "shard", "words", "values"])


def _deal_counts(batches: Iterable[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches, 1):
        block, words, counts = (x[0].as_py() for x in batch.columns)
        yield from _dealt(block, _unpack(words, "<i8"), _unpack(counts, "<f8"), shards).to_batches()


def _leaning(words: np.ndarray, states: int) -> np.ndarray:
    """How each word's count is first shared among the states: at random, but the same everywhere."""
    salt = mix(np.arange(1, states + 1, dtype=np.uint64) + np.uint64(SEED << 32))
    chance = (mix(words.view(np.uint64)[:, None] ^ salt) >> np.uint64(11)) + 0.5
    shares = -np.log(chance * 2.0**-53)
    return shares / shares.sum(axis=1, keepdims=True)


def _sum_words(table: pa.Table, kind: str, states: int) -> pa.Table:
    """Sum a range's words over all blocks and answer each block; first counts also give totals."""
    parts = [_unpack(x, "<i8") for x in table["words"].to_pylist()]
    words, place = np.unique(np.concatenate(parts), return_inverse=True)
    values = _joined(table["values"], kind).reshape(len(place), -1)
    sums = np.stack([np.bincount(place, x) for x in values.T], axis=1)
    answers = np.split(sums.astype(kind)[place], np.cumsum([len(x) for x in parts])[:-1])
    totals = [None] * len(parts)
    if sums.shape[1] == 1:
        totals[0] = [float((sums > 0).sum()), *(sums * _leaning(words, states)).sum(axis=0).tolist()]
    columns = [table["block"], table["shard"], pa.array([_pack(x) for x in answers], pa.binary()), pa.array(totals, pa.list_(pa.float64()))]
    return pa.table(columns, ["block", "shard", "values", "totals"])


def _answers(table: pa.Table, name: str, kind: str, words: np.ndarray) -> np.ndarray:
    """The ranges' answers in the order of the block's words, a row for each word."""
    sums = _joined(table.sort_by("shard")[name].drop_null(), kind).reshape(len(words), -1)
    ordered = np.empty_like(sums)
    ordered[np.argsort(words)] = sums
    return ordered


def _emissions(table: pa.Table, words: np.ndarray, states: States) -> np.ndarray:
    """For each word of a block and each state, how likely the word is, as a multiple of an unseen word."""
    if table["sums"].null_count < len(table):
        counts = _answers(table, "sums", "<f4", words).astype(float)
    else:
        counts = _answers(table, "counts", "<f8", words) * _leaning(words, len(states.start))
    counts *= states.tokens.sum() / np.maximum(states.tokens, 1e-9)
    counts += 1
    return counts


def _by_time(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequences from long to short, and how many of them have a token at each time."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")


def log10_likelihood(symbols: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """Exact log10 probability of each symbol sequence, by the scaled forward recursion.

    All sequences move on together: one step handles the next token of each.
    """
    order, active = _by_time(np.diff(first))
    begin, result = first[:-1][order], np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    for time, n in enumerate(active):
        state = (state[:n] if not time else state[:n] @ model.move) * model.emit[symbols[begin[:n] + time]]
        scale = state.sum(axis=1)
        result[:n] += np.log10(scale)
        state /= scale[:, None]
    back = np.empty(len(order))
    back[order] = result
    return back


def _count_piece(
    symbols: np.ndarray, begin: np.ndarray, lengths: np.ndarray, model: Model, state: np.ndarray | None, ahead: np.ndarray, total: Model
) -> np.ndarray:
    """Add the Baum-Welch counts of one piece of each text, the longest first, to ``total``.

    ``state`` is where the pieces before ended, None at the start of texts.  ``ahead`` weighs each piece's last state by what comes
    after it.  Returns such weights for the pieces before.
    """
    active = _by_time(lengths)[1]
    base = np.concatenate([[0], np.cumsum(active)])
    seen = np.concatenate([symbols[begin[:n] + time] for time, n in enumerate(active)])
    # a row for each state, so that each operation runs along many tokens
    emitted = np.take(np.ascontiguousarray(model.emit.T), seen, axis=1)
    entry = state = None if state is None else np.ascontiguousarray(state.T)
    forward, scales, onward = np.empty(emitted.shape), np.empty(len(seen)), np.ascontiguousarray(model.move.T)
    for time, n in enumerate(active):
        at = slice(base[time], base[time + 1])
        state = (model.start[:, None] if state is None else onward @ state[:, :n]) * emitted[:, at]
        scales[at] = scale = state.sum(axis=0)
        state /= scale
        forward[:, at] = state
    emitted /= scales
    backward = np.empty(emitted.shape)
    backward[:, base[lengths - 1] + np.arange(len(lengths))] = ahead.T
    moves = np.zeros(model.move.shape)
    for time in range(len(active) - 1, 0, -1):
        n, at = active[time], slice(base[time], base[time + 1])
        coming = emitted[:, at] * backward[:, at]
        before = slice(base[time - 1], base[time - 1] + n)
        moves += forward[:, before] @ coming.T
        backward[:, before] = model.move @ coming
    coming = emitted[:, : len(begin)] * backward[:, : len(begin)]
    backward *= forward
    if entry is None:
        total.start[:] += backward[:, : len(begin)].sum(axis=1)
    else:
        moves += entry @ coming.T
    total.move[:] += moves * model.move
    for s, weights in enumerate(backward):
        total.emit[:, s] += np.bincount(seen, weights, len(model.emit))
    return (model.move @ coming).T


def expected_counts(symbols: np.ndarray, first: np.ndarray, model: Model, piece: int = _PIECE) -> Model:
    """Baum-Welch counts of first states, moves and symbols by state, over several whole texts.

    Long texts are counted piece by piece from their end, each piece from the state that the one before it
    ends in.  So the counts are those of whole texts, but memory holds one piece of each.
    """
    order = np.argsort(first[:-1] - first[1:], kind="stable")
    begin, lengths = first[:-1][order], np.diff(first)[order]
    states: list[np.ndarray | None] = [None]
    for start in range(piece, lengths.max(initial=0), piece):
        n, state = int((lengths > start).sum()), states[-1]
        for time in range(start - piece, start):
            state = (model.start if state is None else state[:n] @ model.move) * model.emit[symbols[begin[:n] + time]]
            state /= state.sum(axis=1)[:, None]
        states.append(state)
    total, after = Model(*map(np.zeros_like, model)), np.ones((0, len(model.start)))
    for i in reversed(range(len(states))):
        left = lengths[lengths > i * piece] - i * piece
        ahead = np.ones((len(left), len(model.start)))
        ahead[: len(after)] = after
        after = _count_piece(symbols, begin[: len(left)] + i * piece, np.minimum(left, piece), model, states[i], ahead, total)
    return total


def _texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a block's texts, and where each text begins."""
    texts = [_unpack(x, "<u4") for x in table["symbols"].drop_null().to_pylist()]
    return np.concatenate([np.zeros(0, "<u4"), *texts]), np.cumsum([0, *map(len, texts)])


def _expect(table: pa.Table, states: States, shards: int) -> pa.Table:
    """A block's expected counts by word and state, and its totals: tokens by state, moves, and starts."""
    symbols, first = _texts(table)
    texts = sorted(np.split(symbols, first[1:])[:-1], key=len)  # texts of like length take the fewest steps together
    symbols, first = np.concatenate([symbols[:0], *texts]), np.cumsum([0, *map(len, texts)])
    held = np.cumsum([0, *(min(len(x), _PIECE) for x in texts)])  # what is in memory at a time
    words = _joined(table["words"].drop_null(), "<i8")
    emit = _emissions(table, words, states)
    total = Model(*(np.zeros(x.shape) for x in (states.start, states.move, emit)))
    place, at = np.zeros(len(emit), np.int64), 0
    while at < len(first) - 1:
        end = max(at + 1, int(np.searchsorted(held, held[at] + _GROUP, "right")) - 1)
        group = symbols[first[at] : first[end]]
        used = np.flatnonzero(np.bincount(group))  # few of the block's words, so that tables stay small
        place[used] = np.arange(len(used))
        part = expected_counts(place[group], first[at : end + 1] - first[at], Model(states.start, states.move, emit[used]))
        total.emit[used] += part.emit
        total.move[:] += part.move
        total.start[:] += part.start
        at = end
    totals = np.concatenate([total.emit.sum(axis=0), total.move.ravel(), total.start]).tolist()
    counts = (np.round(total.emit * _PARTS) / _PARTS).astype("<f4")
    dealt = _dealt(table["block"][0].as_py(), words, counts, shards)
    return dealt.append_column("totals", pa.array([totals] + [None] * (len(dealt) - 1), pa.list_(pa.float64())))


def _totals(rows: DataFrame, n: int) -> np.ndarray:
    """The sums of all rows' ``totals``, place by place."""
    sums = np.zeros(n)
    for place, value in rows.select(F.posexplode("totals").alias("place", "value")).groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    return sums


def _score(table: pa.Table, states: States, kinds: int) -> pa.Table:
    """Each text's tokens, known tokens, and log10 probabilities by single-token counts and by the model."""
    symbols, first = _texts(table)
    words = _joined(table["words"].drop_null(), "<i8")
    counts = _answers(table, "counts", "<f8", words)[:, 0]
    scores = log10_likelihood(symbols, first, Model(states.start, states.move, _emissions(table, words, states)))
    n_tokens, texts = np.diff(first), table.filter(pc.is_valid(table["symbols"]))
    unseen = n_tokens * np.log10(round(states.tokens.sum()) + kinds + 1)
    known, base = (np.add.reduceat(x[symbols], first[:-1]) for x in ((counts > 0).astype(int), np.log10(counts + 1)))
    columns = [texts["doc_id"], texts["held_out"], *map(pa.array, (n_tokens, known, base - unseen, scores - unseen))]
    return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])


@contextmanager
def _brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each job as it ends, so that rounds don't pile them up."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", rounds: int = ROUNDS, block: int = BLOCK
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every text.

    A-Z is lower-cased, words are split at ASCII white space, and every text ends with an
    end token.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single-token counts with one added) and ``score`` (log10 probability
    by the hidden Markov model).  A null text is an end token alone, a null ``held_out`` counts as true, and
    repeated rows count as often as they occur.  Without training rows the model knows nothing but its start.
    """
    spark, n = docs.sparkSession, STATES
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"block long, doc_id {id_type}, held_out boolean, symbols binary, words binary, counts binary"
    encoded = materialize(texts.mapInArrow(partial(_encode, block=block), schema), "encoded-texts").df
    texts, words = encoded.where("symbols IS NOT NULL").select("block", "doc_id", "held_out", "symbols"), encoded.where("words IS NOT NULL")
    shards = max(1, words.count())  # as many ranges of words as blocks, so that both stay small

    dealt, answer = "block long, shard long, words binary, values binary", "block long, shard long, values binary, totals array<double>"
    counts = words.select("block", "words", "counts").mapInArrow(partial(_deal_counts, shards=shards), dealt)
    with _brief_shuffles(spark):
        counts = materialize(counts.groupBy("shard").applyInArrow(lambda table: _sum_words(table, "<f8", n), answer), "word-counts").df
    kinds, *tokens = _totals(counts, 1 + n)
    states = States(np.full(n, 1 / n), np.full((n, n), 0.1 / n) + 0.9 * np.eye(n), np.array(tokens))
    train_tokens = round(sum(tokens))

    words = words.select("block", "words")
    counts = counts.select("block", "shard", F.col("values").alias("counts"))
    no_sums = F.lit(None).cast("binary").alias("sums")
    answers, stored = counts.select("*", no_sums), None
    with _brief_shuffles(spark):
        for _ in range(rounds):
            rows = texts.where("NOT held_out").select("block", "symbols")
            for more in (words, answers):
                rows = rows.unionByName(more, allowMissingColumns=True)
            expected = rows.groupBy("block").applyInArrow(lambda table: _expect(table, states, shards), dealt + ", totals array<double>")
            expected = materialize(expected, "expected-counts")
            release(spark, stored)
            sums = _totals(expected.df, n + n * n + n)
            move, start = sums[n : n + n * n].reshape(n, n) + 0.01, sums[-n:] + 0.01  # no event is impossible
            states = States(start / start.sum(), move / move.sum(axis=1, keepdims=True), sums[:n])
            summed = expected.df.drop("totals").groupBy("shard").applyInArrow(lambda table: _sum_words(table, "<f4", n), answer)
            stored = materialize(summed, "word-states")
            release(spark, expected)
            answers = stored.df.select("block", "shard", F.lit(None).cast("binary").alias("counts"), F.col("values").alias("sums"))

    rows = texts
    for more in (words, counts.select("*", no_sums), *([answers] if rounds else [])):
        rows = rows.unionByName(more, allowMissingColumns=True)
    result = f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = rows.groupBy("block").applyInArrow(lambda table: _score(table, states, int(kinds)), result)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
