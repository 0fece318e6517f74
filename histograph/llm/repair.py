"""Repair the structure of conversations by aligning their turns to an alternation of user and assistant."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histograph.llm.chat import by_conversation
from histograph.llm.rows import map_rows
from histograph.session import materialize

#: Costs of the edits; keeping a turn is free, and a turn that was cut off adds 1 unless it is deleted.
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1
#: Turns that are aligned at a time.
BLOCK = 24

_SPACE = " \t\n\x0b\f\r"
_NEVER = 1 << 30
_ROLES = {"u": "user", "a": "assistant"}
#: What the roles so far allow: nothing yet, a system turn alone, an open question, or whole exchanges.
_EMPTY, _SYSTEM, _ASKED, _ANSWERED = range(4)
_AFTER = {"s": _SYSTEM, "u": _ASKED, "a": _ANSWERED}


class Repair(NamedTuple):
    """``report`` has a row per conversation, ``turns`` its turns after the repair."""

    report: DataFrame
    turns: DataFrame


def edit_script(rows: str, target: str, bound: int, last: bool) -> tuple[int, str] | None:
    """The cheapest edits from ``rows`` to the roles of ``target``, or None if they cost more than ``bound``.

    ``rows`` has a letter for each turn: its role's initial, in capitals if the turn was cut off, or ``x`` if
    it has to go.  Wagner and Fischer's table is filled only where a path within the bound can pass: leaving
    the diagonal and coming back to the last cell has a price.  Of equally cheap edits the
    first in the order D, I, K, R is taken at each step.  Nothing is inserted after the last turn unless
    these are the ``last`` turns.
    """
    m, n = len(rows), len(target)

    def price(steps: int) -> int:
        return INSERT * steps if steps > 0 else -DELETE * steps

    band = [k for k in range(-m, n + 1) if price(k) + price(n - m - k) <= bound]
    if not band:
        return None
    cost = [[_NEVER] * (n + 2) for _ in range(m + 2)]
    cost[m][n] = 0

    def options(i: int, j: int) -> Iterator[tuple[int, str, int, int]]:
        if i < m:
            yield cost[i + 1][j] + DELETE, "D", i + 1, j
        if j < n:
            if target[j] != "s" and (i < m or last):
                yield cost[i][j + 1] + INSERT, "I", i, j + 1
            if i < m and rows[i] != "x":
                late = CUT_OFF if rows[i].isupper() else 0
                if rows[i].lower() == target[j]:
                    yield cost[i + 1][j + 1] + late, "K", i + 1, j + 1
                elif target[j] != "s":
                    yield cost[i + 1][j + 1] + late + REROLE, "R", i + 1, j + 1

    for i in range(m, -1, -1):
        for j in range(min(n, i + band[-1]), max(0, i + band[0]) - 1, -1):
            if i < m or j < n:
                cost[i][j] = min((x[0] for x in options(i, j)), default=_NEVER)
    if cost[0][0] > min(bound, _NEVER - 1):
        return None
    i, j, audit = 0, 0, []
    while i < m or j < n:
        _, edit, i, j = min(x for x in options(i, j) if x[0] == cost[i][j])
        audit.append(edit)
    return cost[0][0], "".join(audit)


@lru_cache(maxsize=1 << 16)
def alignments(rows: str, state: int, last: bool) -> list[tuple[int, int, str]]:
    """For each state that the roles can end in: that state, the cost and the audit of the best alignment.

    Every feasible length of the alternation is tried, the likeliest first, so that its cost bounds the others.
    """
    found: dict[int, tuple[int, str]] = {}
    likely = sum(row != "x" for row in rows)
    for length in sorted(range(3 * len(rows) + 3), key=lambda x: abs(x - likely)):
        turns = "au" if state == _ASKED else "ua"
        targets = [(turns * length)[:length]]
        if state == _EMPTY and length:
            targets.append("s" + targets[0][:-1])
        for target in targets:
            end = _AFTER[target[-1]] if target else state
            if last and end not in (_EMPTY, _ANSWERED):
                continue
            key = _ANSWERED if last else end  # at the very end all outcomes compete
            script = edit_script(rows, target, found[key][1] if key in found else _NEVER, last)
            if script and (key not in found or script < found[key][1:]):
                found[key] = (end, *script)
    return list(found.values())


def cheapest_audit(rows: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation; of equally cheap ones the first in ASCII order.

    Blocks of turns are aligned one after the other from each state that the block before can end in.
    Audits up to a block's end cover the same turns, so none is the start of another,
    and their order decides whatever follows.
    """
    best, trail = {_EMPTY: (0, 0)}, []
    for start in range(0, len(rows) or 1, BLOCK):
        found: dict[int, tuple[int, int, str, int]] = {}
        for state, (cost, rank) in best.items():
            for end, more, audit in alignments(rows[start : start + BLOCK], state, start + BLOCK >= len(rows)):
                found[end] = min(found.get(end, (_NEVER, 0, "", 0)), (cost + more, rank, audit, state))
        order = sorted(found, key=lambda end: found[end][1:3])
        best = {end: (found[end][0], order.index(end)) for end in found}
        trail.append(found)
    end = min(best, key=best.__getitem__)
    cost, parts = best[end][0], []
    for found in reversed(trail):
        parts.append(found[end][2])
        end = found[end][3]
    return cost, "".join(reversed(parts))


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _audits(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Report on each conversation, from sorted rows of its id, turn, role's initial and fault."""
    for conv_id, members in by_conversation(batches):
        first = turn = before = None
        illegal, distinct, codes, faults = 0, 0, bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0}
        for number, initial, fault in members:
            if number is not None and number != turn:
                first, turn, distinct = number if first is None else first, number, distinct + 1
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before, code = initial, initial if initial in ("s", "u", "a") else "o"
            if fault:
                faults[fault] += 1
                code = code.upper() if fault == "truncated" else "x"
            codes += code.encode()
        gaps = 0 if first is None else turn - first + 1 - distinct
        yield conv_id, gaps, *faults.values(), illegal, *cheapest_audit(codes.decode())


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Edit the turns of each conversation; the row before them holds its audit."""
    for conv_id, members in by_conversation(batches):
        place, expected = 0, "u"
        for edit in next(members)[-1]:
            role, text = ("", "") if edit == "I" else next(members)[1:3]
            if edit != "D":
                role = role if edit == "K" else _ROLES[expected]
                expected = "a" if role.startswith("u") else "u"
                yield conv_id, place, role, text
                place += 1


def repair(turns: DataFrame) -> Repair:
    """Edit conversations so that their roles are an optional system turn and then user and assistant by turns.

    ``turns`` has a row for each ``conv_id`` and ``turn``, with ``role`` and ``text``.  Rows are taken by
    turn, then role and text; nulls come first.  Roles are told by their initials.  A turn's fault is the
    first of: *blank* (no text but white space), *duplicate* (role and text stood earlier in
    the conversation) and *truncated* (the text doesn't end in ``.``, ``!`` or ``?``).  Blank and duplicate turns go.
    The other edits are those of least cost: K keeps a turn, R makes it the user's or the assistant's, D
    deletes it, and I inserts an empty one.

    The report has ``conv_id``, ``gaps`` (missing turn numbers), the number of each fault, ``illegal`` (neighbouring
    roles that can't follow each other before the repair), ``cost`` and ``audit``, the edits in order.
    The repaired turns have ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    A null role or text is an empty one, and a null conversation is one of its own.  An empty
    table gives empty results.  Other columns are ignored.

    Turns are sorted, not gathered.  What a task holds of a conversation is a letter for each turn.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    fields = [F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *fields).repartition("conv_id")
    end = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(copy, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    nth = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = materialize(rows.withColumn("fault", fault).withColumn("nth", nth), "turns").df

    codes = rows.select("conv_id", "nth", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    codes = codes.repartition("conv_id").sortWithinPartitions("conv_id", "nth").drop("nth")
    report = materialize(map_rows(codes, _audits, f"conv_id {conv_type}, {_REPORT}"), "audits").df

    null = F.lit(None).cast("string")
    audits = report.select("conv_id", F.lit(0).alias("nth"), null.alias("role"), null.alias("text"), "audit")
    both = audits.unionByName(rows.select("conv_id", "nth", "role", "text", null.alias("audit")))
    both = both.repartition("conv_id").sortWithinPartitions("conv_id", "nth")
    return Repair(report, map_rows(both, _repaired, f"conv_id {conv_type}, place long, role string, text string"))
