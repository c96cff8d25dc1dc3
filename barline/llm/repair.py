"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn and then user and assistant turns in
alternation, the assistant speaking last. Of all ways to edit a conversation into one of that
form, the cheapest is taken: keep a turn (0), give it the role that is due (1), delete it (2) or
insert a turn without text (5); a cut-off turn that isn't deleted costs 5 more. Blank turns and
repeats of an earlier turn must go. Among equally cheap ways the one whose edits, written as
the letters D, I, K and R, sort first is taken.

The rows are partitioned by conversation and pass twice through Python, sorted by turn:

1. last turn first: the costs of the four possible states (nothing yet, system, user or
   assistant last) go from turn to turn and from batch to batch, and each turn gets the best
   edit in every state, two bits for each;
2. first turn first: the edits are read off.

Between the passes Spark's sort holds those bits beside the turns and spills them, so a
conversation of any length needs the memory of one batch and of a letter for each edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
CUT_OFF_COST = 5

START, SYSTEM, USER, ASSISTANT = range(4)      # what the repaired turns so far end with
DUE = (USER, USER, ASSISTANT, USER)            # who speaks next
ROLES = ("", "system", "user", "assistant")
SOUND, CUT_OFF, BLANK, REPEATED = range(4)     # a turn's first fault

WHITESPACE = " \t\n\x0b\x0c\r"

_TURNS = "key string, dated boolean, turn long, role string, text string, copy int, fault int, choice int"
_EDITS = "key string, position long, edit string, role string, text string"
_REPORT = ("key string, gaps long, blank long, duplicate long, truncated long, illegal long, "
           "cost long, audit string, repaired_sha256 string")


def _speaker(role: str) -> int:
    return {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1], START)


@lru_cache(maxsize=None)
def _step(after: tuple[int, ...], speaker: int, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs in each state before a turn, given those after it, and the best edits as bits.

    The costs are less the smallest of them, so that only few different ones occur.
    """
    ways = []
    for state in range(4):
        way = {DELETE: after[state] + COST[DELETE]}
        if fault in (SOUND, CUT_OFF):
            extra = CUT_OFF_COST * (fault == CUT_OFF)
            way[REROLE] = after[DUE[state]] + COST[REROLE] + extra
            if speaker == DUE[state] or (speaker == SYSTEM and state == START):
                way[KEEP] = after[speaker] + extra
        ways.append(way)
    best = [min(way.values()) for way in ways]
    for _ in ways:  # turns can be inserted one after the other
        best = [min(best[s], best[DUE[s]] + COST[INSERT]) for s in range(4)]
    choice = 0
    for state, way in enumerate(ways):
        way[INSERT] = best[DUE[state]] + COST[INSERT]
        choice |= min(edit for edit, cost in way.items() if cost == best[state]) << 2 * state
    return tuple(b - min(best) for b in best), choice


AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)


def _choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turns, last one first -> the same with the best edits of every state."""
    key, costs = None, AT_END
    for b in batches:
        choices = np.empty(len(b), np.int32)
        for i, (k, role, fault) in enumerate(zip(b["key"], b["role"], b["fault"])):
            if k != key:
                key, costs = k, AT_END
            costs, choices[i] = _step(costs, _speaker(role), fault)
        yield b.assign(choice=choices)


def _edits(state: int, choice: int) -> Iterator[tuple[int, int]]:
    """(edit, state after it) for one turn, with what is inserted before it."""
    while (edit := choice >> 2 * state & 3) == INSERT:
        state = DUE[state]
        yield INSERT, state
    yield edit, state


def _turns(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """(key, turn or None at the end of a conversation, edits made there)."""
    key, state = None, START

    def closing():
        end = state
        while end in (SYSTEM, USER):
            end = DUE[end]
            yield INSERT, ROLES[end], ""

    for b in batches:
        for row in b.itertuples(index=False):
            if row.key != key:
                if key is not None:
                    yield key, None, list(closing())
                key, state = row.key, START
            done = []
            for edit, state in _edits(state, row.choice):
                if edit == INSERT:
                    done.append((edit, ROLES[state], ""))
                elif edit == DELETE:
                    done.append((edit, row.role, row.text))
                elif edit == REROLE:
                    state = DUE[state]
                    done.append((edit, ROLES[state], row.text))
                else:
                    state = _speaker(row.role)
                    done.append((edit, row.role, row.text))
            yield key, row, done
    if key is not None:
        yield key, None, list(closing())


def _in_parts(rows: Iterator[tuple], columns: str, size: int = 1000) -> Iterator[pd.DataFrame]:
    names, part = [c.split()[0] for c in columns.split(", ")], []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pd.DataFrame(part, columns=names)
            part = []
    if part:
        yield pd.DataFrame(part, columns=names)


def _list_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        position = 0
        for key, turn, edits in _turns(batches):
            for edit, role, text in edits:
                yield key, position, LETTERS[edit], role, text
                position += 1
            if turn is None:
                position = 0
    return _in_parts(rows(), _EDITS)


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def rows():
        fresh = True
        for key, turn, edits in _turns(batches):
            if fresh:
                faults, illegal, cost, audit, digest = [0] * 4, 0, 0, bytearray(), None
                first = last = speaker = None
                distinct, fresh = 0, False
            for edit, role, text in edits:
                audit += LETTERS[edit].encode()
                cost += COST[edit] + CUT_OFF_COST * (
                    edit in (KEEP, REROLE) and turn.fault == CUT_OFF)
                if edit != DELETE:
                    line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                    if digest is None:
                        digest = hashlib.sha256(line)
                    else:
                        digest.update(b"\n" + line)
            if turn is not None:
                faults[turn.fault] += 1
                now = turn.role[:1]
                illegal += speaker is not None and speaker + now not in ("su", "ua", "au")
                speaker = now
                if turn.dated and turn.turn != last:
                    first, last, distinct = turn.turn if first is None else first, turn.turn, distinct + 1
            else:
                gaps = int(last) - int(first) + 1 - distinct if distinct else 0
                yield (key, gaps, faults[BLANK], faults[REPEATED], faults[CUT_OFF], illegal, cost,
                       audit.decode(), (digest or hashlib.sha256()).hexdigest())
                fresh = True
    return _in_parts(rows(), _REPORT)


def _planned(rows: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """The turns in order, each with the best edits of every state."""
    text = F.coalesce(F.col(text_column), F.lit(" "))
    end = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    turns = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(id_column).cast("string")), F.lit("")).alias("key"),
        F.col(turn_column).isNotNull().alias("dated"),
        F.coalesce(F.col(turn_column).cast("long"), F.lit(0)).alias("turn"),
        F.coalesce(F.col(role_column), F.lit(" ")).alias("role"), text.alias("text"))
    same = W.partitionBy("key", "role", "text").orderBy("dated", "turn")
    turns = (turns.repartition("key")
             .withColumn("copy", F.row_number().over(same))
             .withColumn("fault", F.when(end == "", BLANK).when(F.col("copy") > 1, REPEATED)
                         .when(~end.isin(".", "!", "?"), CUT_OFF).otherwise(SOUND))
             .withColumn("choice", F.lit(0)))
    order = ["key", "dated", "turn", "role", "text", "copy"]
    return (turns.sortWithinPartitions(*[F.desc(c) for c in order]).mapInPandas(_choose, _TURNS)
            .sortWithinPartitions(*order))


def _with_id(found: DataFrame, rows: DataFrame, id_column: str) -> DataFrame:
    """The conversation's id in its own type in place of the key."""
    own = F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(rows.schema[id_column].dataType)
    return found.select(own.alias(id_column), *[c for c in found.columns if c != "key"])


def repaired_turns(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text") -> DataFrame:
    """``id, position, edit, role, text``: every edit of every conversation, in order.

    edit is K for a kept turn, R for one with a new role, I for an inserted one and D for one
    that is deleted, which comes with the role and text it had; without the deleted ones, the
    rows are the repaired conversation. Turns without a number come first; turns with one number
    go by role and text. Null roles and texts count as one space. Rows without an id make up one
    conversation. An empty table gives an empty one; other columns aren't read.
    """
    planned = _planned(rows, id_column, turn_column, role_column, text_column)
    return _with_id(planned.mapInPandas(_list_edits, _EDITS), rows, id_column)


def repair_reports(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for each conversation, with its faults and what mending it takes.

    gaps: turn numbers missing between the first and the last; blank, duplicate, truncated: turns
    by their first fault; illegal: turns whose role can't follow the one before; cost and audit:
    price and letters of the edits; repaired_sha256: digest of the repaired ``role:text`` lines.
    Odd input is treated as in ``repaired_turns``.
    """
    planned = _planned(rows, id_column, turn_column, role_column, text_column)
    return _with_id(planned.mapInPandas(_report, _REPORT), rows, id_column)
