"""Remove passages that occur more than once, by parsing all texts into content-defined blocks.

Every document is parsed into blocks whose ends depend on their own words only, so equal
passages are parsed alike wherever they stand.  A block that occurs again is part of a
duplicate passage.  Where a passage begins or ends inside a block, the windows of that
block are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histograph.llm.text import few_rows, slices, span_hashes, split_words
from histograph.session import materialize, release

#: Words in a row that must occur again to be removed, and words in a block's anchor.
WINDOW_WORDS = 35
ANCHOR_WORDS = 10
#: The widest window: a block has at most so many windows that a mask of 64 bits can mark them.
MAX_WINDOW_WORDS = 71


def parse_blocks(hashes: np.ndarray, first: np.ndarray, window: int = WINDOW_WORDS) -> dict[str, np.ndarray]:
    """Parse the word hashes of several texts into blocks.

    Text ``i`` has the hashes ``first[i]`` to ``first[i + 1]``.  The anchor of a window is
    its group of :data:`ANCHOR_WORDS` words with the smallest hash, the leftmost of equals.  A block
    is the run of windows with one anchor.  Equal windows have equal anchors at equal
    places, so they are always in different blocks with equal anchor hashes.
    """
    size = min(ANCHOR_WORDS, window)
    if len(hashes) < window:
        empty = np.zeros(0, np.int64)
        return {"text": empty, "start": empty, "windows": empty, "anchor": empty, "content": empty}
    at = np.arange(len(hashes) - size + 1)
    anchors = span_hashes(hashes, at, at + size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    begin = np.flatnonzero(first[text + 1] - np.arange(len(hashes)) >= window)
    place = begin + sliding_window_view(anchors, window - size + 1)[begin].argmin(axis=1)
    new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(begin, prepend=-2) != 1))
    windows = np.diff(new, append=len(begin))
    start = begin[new]
    return {
        "text": text[start],
        "start": start - first[text[start]],
        "windows": windows,
        "anchor": anchors[place[new]].view(np.int64),
        "content": span_hashes(hashes, start, start + windows - 1 + window).view(np.int64),
    }


def _blocks(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(batch.column(2)):
            words = split_words(data, offsets)
            found = parse_blocks(words.hashes(), words.first, window)
            rows = pa.array(found["text"] + row)
            columns = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found["start"], pa.int32())]
            columns += [pa.array(found["windows"], pa.int8()), pa.array(found["anchor"]), pa.array(found["content"])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "start", "windows", "anchor", "content"])


def _window_hashes(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The hash of each window of the blocks listed beside a text."""
    for batch in batches:
        lists = batch.column(1)
        at = 0
        for row, data, offsets in slices(batch.column(0)):
            words = split_words(data, offsets)
            hashes = words.hashes()
            blocks = lists.slice(row, len(offsets) - 1)
            counts = np.diff(blocks.offsets.to_numpy())
            flat = blocks.flatten()
            start, windows = (flat.field(i).to_numpy().astype(np.int64) for i in range(2))
            start = start + np.repeat(words.first[:-1], counts)
            ends = np.cumsum(windows)
            begin = np.repeat(start - (ends - windows), windows) + np.arange(windows.sum())
            found = pa.array(span_hashes(hashes, begin, begin + window).view(np.int64))
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [flat.field(2), flat.field(3), flat.field(4), pa.ListArray.from_arrays(offsets, found)],
                ["anchor", "content", "copies", "hashes"],
            )


def _same_text(a: DataFrame, b: DataFrame):
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_hash == b.text_hash)


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find every window of words that starts in more than one place.

    ``texts`` has ``doc_id``, ``text_hash`` and ``text``.  Returns a row per text with such
    windows: ``doc_id``, ``text_hash`` and ``repeats``, a list of a start in words and a bit
    mask of the windows repeated from there on.  Counts are added up before each shuffle,
    and a passage in many documents is one block with a count, never a list of pairs.
    """
    if not 0 < window <= MAX_WINDOW_WORDS:
        raise ValueError(f"a window has 1 to {MAX_WINDOW_WORDS} words, not {window}")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, start int, windows tinyint, anchor long, content long"
    spark = texts.sparkSession
    blocks = materialize(texts.select("doc_id", "text_hash", "text").mapInArrow(partial(_blocks, window=window), schema), "blocks")
    contents = blocks.df.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
    repeated = materialize(contents.where("n > 1").select("anchor", F.expr("a <> b").alias("mixed")), "anchors")
    stored = materialize(blocks.df.join(repeated.df, "anchor"), "factors")
    release(spark, blocks)
    release(spark, repeated)
    factors = stored.df

    # Blocks with one anchor but different contents: compare the windows of one of each content.
    place = F.struct("doc_id", "text_hash", "start", "windows")
    variants = factors.where("mixed").groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("at"))
    listed = variants.groupBy("at.doc_id", "at.text_hash").agg(
        F.collect_list(F.struct("at.start", "at.windows", "anchor", "content", "copies")).alias("blocks")
    )
    listed = materialize(listed, "boundary-blocks")
    hashed = (
        texts.join(listed.df, _same_text(texts, listed.df))
        .select("text", "blocks")
        .mapInArrow(partial(_window_hashes, window=window), "anchor long, content long, copies long, hashes array<long>")
    )
    windows = materialize(hashed, "boundary-windows")
    release(spark, listed)
    hashed = windows.df.select("anchor", "content", "copies", F.posexplode("hashes").alias("nth", "hash"))
    again = hashed.groupBy("anchor", "hash").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "hash")
    bit = F.expr("shiftleft(1L, nth)")
    masks = materialize(hashed.join(again, ["anchor", "hash"]).groupBy("anchor", "content").agg(F.bit_or(bit).alias("mask")), "masks")
    release(spark, windows)

    whole = factors.where("NOT mixed").select("doc_id", "text_hash", "start", F.expr("shiftleft(1L, int(windows)) - 1").alias("mask"))
    partly = factors.where("mixed").join(masks.df, ["anchor", "content"]).select("doc_id", "text_hash", "start", "mask")
    found = whole.union(partly).distinct().groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "mask")).alias("repeats"))
    found = materialize(found, "repeats").df
    release(spark, stored)
    release(spark, masks)
    return found


def cut(text: bytes, repeats: list[dict], window: int = WINDOW_WORDS) -> bytes:
    """Cut the words covered by repeated windows, with the white space after each."""
    words = split_words(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    starts = np.array([x["start"] for x in repeats])
    masks = np.array([x["mask"] for x in repeats], np.int64)
    which, bit = np.nonzero(masks[:, None] >> np.arange(64) & 1)
    change = np.zeros(len(words.starts) + window + 1, np.int64)
    np.add.at(change, starts[which] + bit, 1)
    np.add.at(change, starts[which] + bit + window, -1)
    gone = np.concatenate([[0], np.cumsum(change)[: len(words.starts)] > 0, [0]])
    edges = np.flatnonzero(np.diff(gone))
    places = np.append(words.starts, len(text))[edges].tolist()
    kept = zip([0, *places[1::2]], [*places[::2], len(text)])
    return b"".join(text[a:b] for a, b in kept)


def _cut_all(batches: Iterable[pa.RecordBatch], window: int, place: int) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        texts = batch.column(place).cast(pa.binary()).to_pylist()
        repeats = batch.column(batch.num_columns - 1).to_pylist()
        kept = pa.array([cut(t, r, window) if r else t for t, r in zip(texts, repeats)], pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], kept], [*batch.schema.names[:-1], "kept"])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS) -> tuple[DataFrame, str]:
    """Add each text without the words that stand in a repeated window.

    Words are split at ASCII white space and compared unchanged.  A word goes if any
    ``window`` consecutive words that include it also start anywhere else, in another document
    or the same.  All copies go.  Windows are those of the input, not of what is left.

    Returns the documents with one more column, and that column's name, which no input
    column has.  A null text stays null; a text shorter than a window stays as it is.
    """
    name = "kept_text"
    while name in docs.columns:
        name += "_"
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    repeats = repeated_windows(texts, window)
    same = docs[id_col].eqNullSafe(repeats.doc_id) & (F.xxhash64(docs[text_col]) == repeats.text_hash)
    joined = docs.join(repeats, same, "left").select(*[docs[c] for c in docs.columns], repeats.repeats)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    place = docs.columns.index(text_col)
    return joined.mapInArrow(partial(_cut_all, window=window, place=place), f"{schema}, `{name}` string"), name


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their texts (see :func:`cut_repeats`).

    Every row stays, even if nothing is left of its text.  A column ``n_chars`` follows
    the new text.
    """
    kept, name = cut_repeats(docs, id_col, text_col)
    length = {"n_chars": F.length(name).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return kept.withColumns({**length, text_col: F.col(name)}).select(docs.columns)
