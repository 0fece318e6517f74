"""Group spelling variants: pairs of words one edit apart, read off composed automata."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histograph.llm.chat import by_conversation as by_key
from histograph.llm.rows import map_rows
from histograph.session import materialize, release

#: Letters and occurrences that a word needs, and how many times as frequent its usual form has to be.
MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10

#: A run of letters, A to Z and those of Latin-1, long enough to be a word here.
LONG_RUN = f"[A-Za-z\\u00C0-\\u00FF]{{{MIN_LETTERS},}}"


def lower_ascii(word):
    """Lower-case A to Z and nothing else."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def long_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row of ``doc_id`` and ``word`` for each occurrence of a run of at least :data:`MIN_LETTERS` letters."""
    runs = F.explode(F.regexp_extract_all(text_col, F.lit(LONG_RUN), F.lit(0)))
    return docs.select(F.col(id_col).alias("doc_id"), runs.alias("word")).withColumn("word", lower_ascii("word"))


class Acceptors:
    """Minimal automata of sets of words, which share their states.

    A state is the set of its arcs (letter, next state), so states that accept the same endings are one.
    The words of a set are equally long: only the state without arcs accepts.
    """

    def __init__(self) -> None:
        self._states: dict[tuple, int] = {(): 0}
        self.arcs: list[tuple] = [()]
        self._common: dict[tuple[int, int], list[str]] = {}

    def add(self, words: list[str], depth: int = 0) -> int:
        """The initial state for sorted, distinct words."""
        if len(words[0]) == depth:
            return 0
        arcs, start = [], 0
        for at in range(1, len(words) + 1):
            if at == len(words) or words[at][depth] != words[start][depth]:
                arcs.append((words[start][depth], self.add(words[start:at], depth + 1)))
                start = at
        key = tuple(arcs)
        if key not in self._states:
            self._states[key] = len(self.arcs)
            self.arcs.append(key)
        return self._states[key]

    def common(self, a: int, b: int) -> list[str]:
        """The endings that both states accept."""
        if not (a and b):
            return [""] if a == b else []
        key = (a, b) if a < b else (b, a)
        if key not in self._common:
            other = dict(self.arcs[b])
            self._common[key] = [c + rest for c, x in self.arcs[a] if c in other for rest in self.common(x, other[c])]
        return self._common[key]

    def replaced(self, state: int, path: str = "") -> Iterator[tuple[str, str]]:
        """Pairs from ``state`` that differ in one letter: the automaton, one replacement, and the automaton again."""
        arcs = self.arcs[state]
        for i, (a, x) in enumerate(arcs):
            for b, y in arcs[:i]:
                for rest in self.common(x, y):
                    yield path + a + rest, path + b + rest
            yield from self.replaced(x, path + a)

    def inserted(self, short: int, long: int, path: str = "") -> Iterator[tuple[str, str]]:
        """Pairs from two states of which the second word has one letter more.

        In a run of equal letters the last one counts as the new one, so each pair comes once.
        """
        other = dict(self.arcs[long])
        for b, y in other.items():
            for rest in self.common(short, y):
                if not rest.startswith(b):
                    yield path + rest, path + b + rest
        for c, x in self.arcs[short]:
            if c in other:
                yield from self.inserted(x, other[c], path + c)


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Where each word belongs: the half that it shares with others, and the half that may hold the edit."""
    for batch in batches:
        for word, n in zip(*(c.to_pylist() for c in batch.columns)):
            for length in (len(word), len(word) - 1):  # of the shorter word of a pair
                half = length // 2
                extra = len(word) - length
                yield f"{length}<{word[:half]}", extra, word[half:], n
                yield f"{length}>{word[half + extra :]}", extra, word[: half + extra], n


def _near(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """For each word of a group how many others are near, and the most frequent of them."""
    for key, members in by_key(batches):
        sets: tuple[dict[str, int], dict[str, int]] = ({}, {})
        for extra, part, n in members:
            sets[extra][part] = n
        if len(sets[0]) + len(sets[1]) < 2 or not sets[0]:
            continue
        automata = Acceptors()
        short, long = (automata.add(sorted(x)) if x else None for x in sets)
        found: tuple[dict[str, list], dict[str, list]] = ({}, {})

        def note(side: int, part: str, n: int, other: str) -> None:
            best = found[side].setdefault(part, [0, 0, ""])
            best[0] += 1
            if (-n, other) < (-best[1], best[2]):
                best[1:] = n, other

        for a, b in automata.replaced(short):
            note(0, a, sets[0][b], b)
            note(0, b, sets[0][a], a)
        head, shared = key.split("<" if "<" in key else ">")
        first = "<" in key
        if long is not None:
            for a, b in automata.inserted(short, long):
                if first or b[:-1] != a:  # a letter in the middle leaves both halves whole
                    note(0, a, sets[1][b], b)
                    note(1, b, sets[0][a], a)
        for side in found:
            for part, (count, n, other) in side.items():
                word, form = (shared + x if first else x + shared for x in (part, other))
                yield word, count, n, form


def group_variants(words: DataFrame, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Find for each word its usual spelling among the words one edit away.

    ``words`` has a row for each occurrence of a ``word``.  Words of fewer than :data:`MIN_LETTERS` letters or
    ``min_count`` occurrences are left out.  Two words are near if one inserted, deleted or replaced letter
    makes them equal.  Returns ``word``, ``form`` (its most frequent near word, the first in code-point order
    of several, if it is at least ``ratio`` times as frequent, else null), ``root`` (the last form of forms, or the word itself),
    ``n`` (occurrences), ``n_near`` and ``form_n``.  Null words are left out; an empty table gives an empty result.

    Of two near words one half is equal, so words are dealt by each half and the length of the shorter
    word.  A group's other halves make up the automata, and that a group starts from
    the state after its half keeps it small.  Groups return counts and best forms, not pairs.
    """
    counted = words.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= min_count))
    counted = materialize(counted, "words").df
    keyed = map_rows(counted, _keyed, "key string, extra int, part string, n long")
    near = map_rows(keyed.repartition("key").sortWithinPartitions("key"), _near, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best")
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    found = counted.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    usual = -F.col("best.order") >= ratio * F.col("n")
    found = found.select("word", "n", "n_near", F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n"))
    found = materialize(found, "forms").df
    return found.join(_roots(found), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to.  Every round doubles the steps; a form is more frequent than its word, so there is a last."""
    steps, longer, before = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1, None
    while longer:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("later"))
        joined = steps.join(after, "root", "left").select("word", F.coalesce("later", "root").alias("root"), F.isnotnull("later").alias("moved"))
        stored = materialize(joined, "roots", {"longer": F.count_if("moved")})
        release(forms.sparkSession, before)
        steps, longer, before = stored.df.drop("moved"), stored.metrics["longer"], stored
    return steps
