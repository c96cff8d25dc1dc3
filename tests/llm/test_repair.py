"""Conversation repair against a plain search. All turns are made up for the tests."""

import hashlib
import random

import pytest

from barline.llm import repair

ROLES = {"s": "system", "u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, role_copy string"


def plain_repair(turns):
    """Cheapest edits of [(role, text, fault)], found by trying all of them: (cost, letters, lines)."""
    best = {}

    def options(i, state, inserted):
        if (i, state, inserted) in best:
            return best[i, state, inserted]
        due = "a" if state == "u" else "u"
        found = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        if inserted < 2:
            found.append(_add(5, "I", (f"{ROLES[due]}:",), options(i, due, inserted + 1)))
        if i < len(turns):
            role, text, fault = turns[i]
            found.append(_add(2, "D", (), options(i + 1, state, 0)))
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                found.append(_add(1 + extra, "R", (f"{ROLES[due]}:{text}",), options(i + 1, due, 0)))
                if role[:1] == due or (role[:1] == "s" and state == ""):
                    found.append(_add(extra, "K", (f"{role}:{text}",), options(i + 1, role[:1], 0)))
        best[i, state, inserted] = min((f for f in found if f), default=None)
        return best[i, state, inserted]
    return options(0, "", 0)


def _add(cost, letter, lines, rest):
    return rest and (cost + rest[0], letter + rest[1], lines + rest[2])


def plain_report(rows):
    rows = sorted((t is not None, t or 0, *(" " if x is None else x for x in (r, text))) for t, r, text in rows)
    seen, turns = set(), []
    for _, _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, lines = plain_repair(turns)
    numbers = {t for dated, t, _, _ in rows if dated}
    count = [sum(f == kind for *_, f in turns) for kind in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *count, illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(n, longest, seed):
    rng = random.Random(seed)
    return {c: [(rng.choice([None, *range(longest)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                 rng.choice(["Yes.", "No!", "Well", "Why?  ", " \n", "", None, "Ça va.", "a b c."]))
                for _ in range(rng.randint(1, longest))] for c in range(n)}


@pytest.mark.parametrize("batch", ["10000", "3"])
def test_reports_equal_a_plain_search(spark, batch):
    made = conversations(120, 9, 3)
    rows = [(c, *t, "x") for c, turns in made.items() for t in turns]
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)  # states go from batch to batch
    try:
        got = {r[0]: tuple(r[1:]) for r in repair.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == {c: plain_report(turns) for c, turns in made.items()}


def test_turns_give_the_repaired_conversation(spark):
    rows = [(1, 0, "user", "Hello.", ""), (1, 1, "user", "Hi there.", ""), (1, 2, "user", "Hi there.", ""),
            (2, 0, "system", "Be kind.", ""), (None, 5, "user", "Who am I?", ""), (None, 6, "assistant", "Nobody.", "")]
    got = repair.repaired_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in got] == [
        (None, 0, "K", "user", "Who am I?"), (None, 1, "K", "assistant", "Nobody."),
        (1, 0, "K", "user", "Hello."), (1, 1, "R", "assistant", "Hi there."), (1, 2, "D", "user", "Hi there."),
        (2, 0, "D", "system", "Be kind.")]


def test_one_long_conversation(spark):
    turns = [(i, "user" if i % 2 else "assistant", f"Line {i}.") for i in range(30_000)]
    rows = spark.createDataFrame([("long", *t, "") for t in turns], SCHEMA.replace("conv_id long", "conv_id string"))
    report = repair.repair_reports(rows).first()
    assert report.conv_id == "long" and report.illegal == 0 and len(report.audit) == 30_000
    # the assistant speaks first and the user last: both turns go
    assert (report.cost, report.audit[0], report.audit[-1]) == (4, "D", "D")


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair_reports(none).collect() == [] and repair.repaired_turns(none).collect() == []
