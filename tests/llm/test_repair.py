"""Conversation repair against a plain search over role sequences."""

import itertools

import pytest

from histograph.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns):
    """Cheapest edits by trying them turn by turn; turns are (role, text) in order."""
    seen, faults = set(), []
    for role, text in turns:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    def expected(roles):
        return "a" if roles[-1:] == "u" else "u"

    def inserted(states):
        for _ in range(2):
            for roles, (cost, audit) in list(states.items()):
                longer = roles + expected(roles)
                states[longer] = min(states.get(longer, (9**9, "")), (cost + 2, audit + "I"))
        return states

    states = {"": (0, "")}
    for (role, _), fault in zip(turns, faults):
        after = {}
        for roles, (cost, audit) in inserted(states).items():
            options = [(roles, cost + 3, "D")]
            if fault not in ("blank", "duplicate"):
                late, next_role = fault == "truncated", expected(roles)
                options.append((roles + next_role, cost + late + 2 * (role[:1] != next_role), "K" if role[:1] == next_role else "R"))
                if not roles and role[:1] == "s":
                    options.append(("s", cost + late, "K"))
            for key, price, edit in options:
                after[key] = min(after.get(key, (9**9, "")), (price, audit + edit))
        states = after
    return min(v for roles, v in inserted(states).items() if not roles or roles[-1] == "a")


def test_all_short_role_sequences():
    for n in range(5):
        for turns in itertools.product([("system", "a."), ("user", "b."), ("user", "b"), ("assistant", "c."), ("tool", "d."), ("user", "")], repeat=n):
            turns = [(role, f"{i}{text}" if text else "") for i, (role, text) in enumerate(turns)]
            codes = "".join("x" if not text else (role[0] if role[0] in "sua" else "o") for role, text in turns)
            codes = "".join(c.upper() if text and text[-1] != "." else c for c, (_, text) in zip(codes, turns))
            assert repair.cheapest_audit(codes) == plain_repair(turns)


def test_blocks_give_the_same_as_the_whole(monkeypatch):
    rows = "suauUuaxoasuuaAuaxxauauoa" * 2
    whole = repair.cheapest_audit(rows)
    for size in (1, 3, 7, 100):
        monkeypatch.setattr(repair, "BLOCK", size)
        assert repair.cheapest_audit(rows) == whole


@pytest.fixture(scope="module")
def repaired(spark):
    # made-up conversations with broken structure
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 5, "user", "A?"), (2, 5, "user", "A?"), (2, 9, "user", "B"), (2, None, "user", None),
        (3, 0, None, ""), (None, 0, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame([(*r, "audit", 1) for r in rows], SCHEMA + ", audit string, nth int")
    report, turns = repair.repair(turns)
    return {r.conv_id: tuple(r)[1:] for r in report.collect()}, sorted(((r.conv_id, r.place, r.role, r.text) for r in turns.collect()), key=str)


def test_report(repaired):
    report, _ = repaired
    assert report[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert report[2] == (3, 1, 1, 1, 3, 9, "DKDR")
    assert report[3] == (0, 1, 0, 0, 0, 3, "D")
    assert report[None] == (0, 0, 0, 0, 0, 2, "IK")


def test_repaired_turns(repaired):
    _, turns = repaired
    assert turns == sorted(
        [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (2, 0, "user", "A?"), (2, 1, "assistant", "B"),
         (None, 0, "user", ""), (None, 1, "assistant", "Yes.")], key=str)


def test_long_conversation_and_empty_table(spark):
    turns = [(1, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(3000)]
    report, repaired = repair.repair(spark.createDataFrame(turns, SCHEMA))
    cost, audit = plain_repair([("assistant", "0."), ("user", "1."), ("assistant", "2."), ("user", "3.")])
    assert (report.first().cost, audit) == (cost, "IKKKKI")
    assert report.first().audit == "I" + "K" * 3000 + "I"
    assert repaired.count() == 3002
    report, repaired = repair.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == 0
