"""Find licence notices in texts, even with small spelling errors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histograph.llm.text import few_rows

#: Short notices, as lower-case words, with their label and the edits that still count as a match.
NOTICES = {
    "cc by": ("cc-by", 0),
    "general public license": ("gpl", 2),
    "all rights reserved": ("reserved", 2),
    "apache license": ("apache", 1),
    "the mit license": ("mit", 1),
    "mozilla public license": ("mpl", 2),
    "bsd license": ("bsd", 1),
    "creative commons attribution": ("cc-by", 3),
    "public domain dedication": ("public-domain", 2),
}

_OUTSIDE = [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
#: Lower-cases A-Z and turns what separates words into spaces, byte by byte.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else 32 if b in _OUTSIDE else b for b in range(256))


class Match(NamedTuple):
    """A notice found in a text; positions and lengths count words."""

    notice: str
    label: str
    errors: int
    first_word: int
    n_words: int


@lru_cache(maxsize=1)
def _searcher() -> tuple[ahocorasick.Automaton, dict]:
    """An automaton of exact seeds and a bounded-error pattern for each notice.

    A notice in which ``k`` edits are allowed is split into ``k + 1`` seeds: any match has at
    least one of them unchanged.
    """
    seeds, patterns = ahocorasick.Automaton(), {}
    for notice, (_, edits) in NOTICES.items():
        patterns[notice] = regex.compile(f"(?b) (?:{regex.escape(notice, special_only=True)}){{e<={edits}}} ")
        size = len(notice)
        cuts = [size * i // (edits + 1) for i in range(edits + 2)]
        for start, end in zip(cuts, cuts[1:]):
            seed = notice[start:end]
            seeds.add_word(seed, (*seeds.get(seed, ()), (notice, start, len(seed))))
    seeds.make_automaton()
    return seeds, patterns


def find_notices(text: bytes) -> tuple[int, list[Match]]:
    """Number of words, and all notices in a UTF-8 text, by place; see :func:`scan`."""
    words = text.translate(_WORDS).split()
    joined = f" {b' '.join(words).decode()} "
    seeds, patterns = _searcher()
    found: dict[tuple[str, int], Match] = {}
    at = spaces = 0  # the spaces before a place, counted on from match to match
    for end, owners in seeds.iter(joined):
        for notice, offset, size in owners:
            label, edits = NOTICES[notice]
            start = end + 1 - size - offset
            match = patterns[notice].search(joined, max(0, start - 1 - edits), start + len(notice) + 1 + edits)
            if match:
                place = match.start() + 1
                spaces += joined.count(" ", at, place) - joined.count(" ", place, at)
                at, first = place, spaces - 1
                n_words = len(match.group().split())
                errors = sum(match.fuzzy_counts)
                old = found.get((notice, first))
                if old is None or errors < old.errors:
                    found[notice, first] = Match(notice, label, errors, first, n_words)
    return len(words), sorted(found.values(), key=lambda m: (m.first_word, m.notice))


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"notice": pa.string(), "label": pa.string(), "errors": pa.int32(), "first_word": pa.int64(), "n_words": pa.int32()}))
    for batch in few_rows(batches):
        found = [find_notices(x or b"") for x in batch.column(1).cast(pa.binary()).to_pylist()]
        counts = pa.array([n for n, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), counts, pa.array([[m._asdict() for m in ms] for _, ms in found], kind)], ["doc_id", "n_words", "matches"]
        )


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the licence notices in every text.

    A-Z is lower-cased; words are runs of letters a-z, digits and characters beyond ASCII.
    Returns ``doc_id``, ``n_words`` and ``matches``: notice, label, number of edits, first word and length in
    words, by place.  A notice with edits begins and ends between words.  A null text has
    no words.  Other columns are ignored; repeated rows are scanned like any others.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    match = "struct<notice:string,label:string,errors:int,first_word:long,n_words:int>"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _scan, f"doc_id {id_type}, n_words long, matches array<{match}>"
    )
