"""Format conversations as training windows with a token budget and a loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from histograph.llm.tokens import WordTokenizer, word_tokenizer

#: Tokens in a window, and how many of them may repeat turns of the window before.
BUDGET = 1024
HISTORY = 256
#: Turns whose text is learned, and the turn that every window begins with.
LEARNED_ROLE = "assistant"
SYSTEM_ROLE = "system"

_OPEN, _CLOSE = "<turn>", "</turn>"
_ESCAPED = re.compile(r"\\([\\!n])")
_MEANING = {"\\": "\\", "!": "", "n": "\n"}
_TURN = re.compile(f"{_OPEN}(.*?)\n(.*?){_CLOSE}\n", re.DOTALL)

WINDOWS = "window int, text string, new_from long, targets array<struct<start:long,end:long>>, n_tokens long"


def escape(text: str) -> str:
    """Mark backslashes and control strings, so that none stands in the result."""
    return text.replace("\\", "\\\\").replace(_OPEN, r"<\!turn>").replace(_CLOSE, r"<\!/turn>")


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return _ESCAPED.sub(lambda m: _MEANING[m[1]], text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


class Turn(NamedTuple):
    """A formatted turn; its text takes the last ``size`` characters before the closing mark."""

    role: str
    text: str
    size: int
    tokens: int


def format_turn(role: str, text: str, words: WordTokenizer) -> Turn:
    """Mark a turn's role, on a line of its own, and its text."""
    body, header = escape(text), escape(role).replace("\n", r"\n")
    formatted = f"{_OPEN}{header}\n{body}{_CLOSE}\n"
    return Turn(role, formatted, len(body), len(words.ids(formatted.encode())) // 4)


def _window(nth: int, system: list[Turn], history: list[Turn], fresh: list[Turn]) -> tuple:
    repeated = [*(system if nth else []), *history]
    ends = list(accumulate((len(t.text) for t in [*repeated, *fresh]), initial=0))
    close = len(_CLOSE) + 1
    targets = [
        {"start": end - close - t.size, "end": end - close} for t, end in zip(fresh, ends[len(repeated) + 1 :]) if t.role == LEARNED_ROLE
    ]
    turns = [*repeated, *fresh]
    return nth, "".join(t.text for t in turns), ends[len(repeated)], targets, sum(t.tokens for t in turns)


def windows(turns: Iterable[Turn], budget: int = BUDGET, history: int = HISTORY) -> Iterator[tuple]:
    """Cut a conversation into windows of whole turns; see :func:`format_conversations`.

    Only the turns of the current window and its history are held, however long the
    conversation is.
    """
    nth, system, past, fresh, total = 0, [], [], [], 0
    for turn in turns:
        if fresh and total + turn.tokens > budget:
            yield _window(nth, system, past, fresh)
            recent = [t for t in [*past, *fresh] if not any(t is x for x in system)]
            sums = list(accumulate((t.tokens for t in reversed(recent)), initial=0))  # tokens from each turn to the end
            room = min(history, budget - turn.tokens - sum(t.tokens for t in system))
            n = sum(x <= room for x in sums[1:])
            nth, past, fresh = nth + 1, recent[len(recent) - n :], []
            total = sum(t.tokens for t in [*system, *past])
        if not nth and not fresh and turn.role == SYSTEM_ROLE:
            system = [turn]
        fresh.append(turn)
        total += turn.tokens
    if fresh:
        yield _window(nth, system, past, fresh)


def by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Group sorted rows by their first column, reading on only as the rows are used."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    row = next(rows, None)

    def group() -> Iterator[tuple]:
        nonlocal row
        key = row[0]
        while row is not None and row[0] == key:
            yield row[1:]
            row = next(rows, None)

    while row is not None:
        members = group()
        yield row[0], members
        for _ in members:
            pass


def _format(batches: Iterable[pa.RecordBatch], spec: str, budget: int, history: int) -> Iterator[pa.RecordBatch]:
    words = word_tokenizer(spec)
    kinds = [pa.int32(), pa.string(), pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})), pa.int64()]
    ids, rows, size, kind = [], [], 0, None

    def block() -> pa.RecordBatch:
        columns = [pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)]
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *columns], ["conv_id", *(x.split()[0] for x in WINDOWS.split(", "))])

    def typed() -> Iterator[pa.RecordBatch]:
        nonlocal kind
        for batch in batches:
            kind = batch.schema.field(0).type
            yield batch

    for conv_id, members in by_conversation(typed()):
        turns = (format_turn(role or "", text or "", words) for _, role, text in members)
        for row in windows(turns, budget, history):
            ids.append(conv_id)
            rows.append(row)
            size += len(row[1])
            if size > 1 << 22:
                yield block()
                ids, rows, size = [], [], 0
    if rows:
        yield block()


def format_conversations(turns: DataFrame, spec: str, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows.

    A window holds whole turns of at most ``budget`` tokens; a longer turn gets a window
    with the system turn alone.  Every window after the first repeats the conversation's opening
    system turn and up to ``history`` tokens of the turns before.  Each turn is new in one
    window, and only new assistant turns are targets, so nothing is learned twice.

    Returns ``conv_id``, ``window``, ``text``, ``new_from`` (where new turns begin), ``targets`` (spans to learn)
    and ``n_tokens``, marks included.  :func:`read_turns` reads the turns back.  Null
    roles and texts count as empty, a null conversation is one of its own, and turns without a number come first.
    Turns of one number are ordered by role and text.

    Rows are sorted, not gathered: a conversation of any length streams through its task.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(partial(_format, spec=spec, budget=budget, history=history), f"conv_id {conv_type}, {WINDOWS}")
