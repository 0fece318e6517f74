"""SimHash near-duplicate groups, found by Golay-code fuzzy hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histograph.operators.components import connected_components
from histograph.llm.text import few_rows
from histograph.session import materialize

#: Words in a shingle, seed of its hash, and the bits in which linked fingerprints may differ.
SHINGLE_WORDS = 4
SEED = 42
MAX_BITS = 4

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 generates the binary Golay code of 23 bits.
_GENERATOR = 0b101011100011
_CODE_BITS = 23
#: Rows of the comparison table that one step of a group's search may fill.
_BLOCK = 1 << 20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if more than half the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[min(shingle_words, len(words)) - 1 :]
    bits = np.zeros(64, np.int64)
    for at in range(0, len(ends), _BLOCK // 64):
        spans = zip(starts[at : at + _BLOCK // 64].tolist(), ends[at : at + _BLOCK // 64].tolist())
        part = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(ends), bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        found = [fingerprint(x or b"", shingle_words) for x in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "simhash"])


@lru_cache(maxsize=1)
def golay_index() -> np.ndarray:
    """For each 23-bit number the index of its codeword, which differs in at most 3 bits.

    The code is perfect: every number has exactly one such codeword.
    """
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ (_GENERATOR << shift)])
    bits = [1 << i for i in range(_CODE_BITS)]
    errors = {0} | {a | b | c for a in bits for b in bits for c in bits}
    index = np.empty(1 << _CODE_BITS, np.int16)
    for error in errors:
        index[codewords ^ error] = np.arange(len(codewords))
    return index


def bucket_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Several keys for each fingerprint, so that any two within 4 bits share one.

    Returns the keys and the position of each key's fingerprint.  The 64 bits are four
    quarters.  If a quarter has no error, the other 48 bits have at most four, so one of
    two disjoint 23-bit parts of them has at most two.  Two numbers that differ in at most two
    bits have a number between them, one bit or less from each; so the codewords
    nearest to a part and to its one-bit neighbours include a shared one.  If no
    quarter is free of errors, each has exactly one, and one byte of each is equal.
    """
    prints = prints.astype(np.uint64)
    quarters = [(prints >> np.uint64(16 * i)) & np.uint64(0xFFFF) for i in range(4)]
    index, flips = golay_index(), np.array([0, *(1 << i for i in range(_CODE_BITS))])
    keys, owners, everyone = [], [], np.arange(len(prints))
    for exact in range(4):
        a, b, c = (quarters[i] for i in range(4) if i != exact)
        rest = a | (b << np.uint64(16)) | (c << np.uint64(32))
        for part in range(2):
            number = ((rest >> np.uint64(24 * part)) & np.uint64((1 << _CODE_BITS) - 1)).astype(np.int64)
            near = np.sort(index[number[:, None] ^ flips], axis=1).astype(np.int64)
            new = np.ones(near.shape, bool)
            new[:, 1:] = near[:, 1:] != near[:, :-1]
            owner = np.nonzero(new)[0]
            kind = (exact * 2 + part) << 40
            keys.append(kind | (quarters[exact].astype(np.int64)[owner] << 12) | near[new])
            owners.append(owner)
    for choice in range(16):
        halves = [(quarters[i] >> np.uint64(8 * (choice >> i & 1))) & np.uint64(0xFF) for i in range(4)]
        joined = sum(half.astype(np.int64) << (8 * i) for i, half in enumerate(halves))
        keys.append((8 + choice) << 40 | joined)
        owners.append(everyone)
    return np.concatenate(keys), np.concatenate(owners)


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches, 2048):
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        keys, owners = bucket_keys(prints)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[owners])], ["key", "simhash"])
    golay_index.cache_clear()  # the worker goes on to other tasks


def spanning_links(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that join what any links within ``max_bits`` join, at most one per fingerprint.

    A breadth-first search that compares only with fingerprints not reached yet: a dense
    group is used up in a few steps, and its pairs are never listed.
    """
    links, rest = [], prints.view(np.uint64)
    while len(rest):
        frontier, rest = rest[:1], rest[1:]
        while len(frontier) and len(rest):
            step = max(1, _BLOCK // len(rest))
            now, frontier = frontier[:step], frontier[step:]
            near = np.bitwise_count(now[:, None] ^ rest) <= max_bits
            reached = near.any(axis=0)
            links += zip(rest[reached].view(np.int64).tolist(), now[near.argmax(axis=0)[reached]].view(np.int64).tolist())
            frontier, rest = np.concatenate([frontier, rest[reached]]), rest[~reached]
    return links


def _links(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within the groups of equal keys of a sorted partition; groups may span batches."""

    def found(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
        sizes = np.diff(edges)
        twos = edges[:-1][sizes == 2]
        twos = twos[np.bitwise_count((prints[twos] ^ prints[twos + 1]).view(np.uint64)) <= max_bits]
        links = list(zip(prints[twos].tolist(), prints[twos + 1].tolist()))
        for group in np.flatnonzero(sizes > 2):
            links += spanning_links(prints[edges[group] : edges[group + 1]], max_bits)
        pairs = np.array(sorted(set(links)), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    parts: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            parts.append((keys[:last], prints[:last]))
            yield found(*(np.concatenate(x) for x in zip(*parts)))
            parts = []
        parts.append((keys[last:], prints[last:]))
        if not last and len(parts) > 1 and len(parts[0][0]) and len(keys) and parts[0][0][0] != keys[0]:
            yield found(*(np.concatenate(x) for x in zip(*parts[:-1])))
            parts = parts[-1:]
    if parts and sum(len(x) for x, _ in parts):
        yield found(*(np.concatenate(x) for x in zip(*parts)))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most :data:`MAX_BITS` bits.

    Words are split at ASCII white space and compare without regard to the case of A-Z.
    Returns ``doc_id``, ``simhash`` (long) and ``component_id``, the smallest id of the
    group, for every row.  A null or wordless text has fingerprint zero and is linked like any
    other.  A text of fewer words than a shingle is one shingle.  A null id is never a
    group's smallest, unless the group has no other.  Other columns are ignored.

    Copies have one fingerprint, and only distinct fingerprints are compared, so a large
    group of copies costs no more than one document.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    prints = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            partial(_fingerprints, shingle_words=shingle_words), f"doc_id {id_type}, simhash long"
        ),
        "fingerprints",
    ).df
    distinct = materialize(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints").df
    keyed = distinct.select("simhash").mapInArrow(_keyed, "key long, simhash long")
    links = materialize(
        keyed.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_links, max_bits=MAX_BITS), "a long, b long"), "links"
    ).df
    labels = connected_components(links, src="a", dst="b")
    grouped = distinct.join(labels, distinct.simhash == labels.vid, "left").select(
        "simhash", "first_id", F.coalesce("label", "simhash").alias("label")
    )
    grouped = materialize(grouped, "grouped-fingerprints").df
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = materialize(grouped.join(smallest, "label").select("simhash", "component_id"), "fingerprint-groups").df
    return prints.join(found, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    All columns stay.  Ids are taken to be unique: rows that share an id stay or go
    together, but of rows equal in id and text one stays.  All rows without an id stay.
    """
    gone = near_copies(docs, id_col, text_col).where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct()
    kept = docs.join(gone, id_col, "left_anti").select(docs.columns)
    key = [F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash")]
    again = docs.where(F.col(id_col).isNotNull()).groupBy(*key).count().where("count > 1").select("id", "hash")
    again, metrics, _ = materialize(again, "repeated-rows", {"n": F.count("*")})
    if not metrics["n"]:
        return kept
    same = (kept[id_col] == again.id) & (F.xxhash64(kept[text_col]) == again.hash)
    return kept.join(again, same, "left_anti").unionByName(kept.join(again, same, "left_semi").dropDuplicates([id_col, text_col]))
