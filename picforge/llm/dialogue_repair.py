"""Repair conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation is an optional system message and then pairs of a user's
and an assistant's message.  The least costly edits that make a conversation
sound are found by a generalised LR parse of its roles: every edit that the
grammar allows is followed at once on a graph-structured stack, and equal
stack tops are merged into the one with the least cost and edits.

Grammar, by the first letters of the roles::

    talk  -> pairs | s pairs | nothing
    pairs -> pair | pairs pair
    pair  -> u a
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picforge.llm.tables import column, in_arrow

# Costs of the edits; a truncated message that stays costs one more.
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
SOUND_NEIGHBOURS = {"su", "ua", "au"}
WHITE_SPACE = " \t\n\v\f\r"

# The parser's tables: where a letter leads, which states end a rule (and how
# many symbols it takes off the stack), and where a finished list of pairs leads.
SHIFT = {("start", "s"): "opened", ("start", "u"): "asked", ("opened", "u"): "asked",
         ("paired", "u"): "asked", ("asked", "a"): "answered"}
PAIR_LENGTH = 2
PAIRS_AFTER = {"start": "paired", "opened": "paired"}
SOUND = ("start", "paired")
# Undecided edits kept apart before their common beginning is put away.
UNDECIDED = 256


class Top(NamedTuple):
    """A stack top: the edits that led to it and the node under it."""

    cost: int
    edits: str
    state: str
    below: "Top | None"


def shifted(top: Top, letter: str, cost: int, edit: str) -> Top | None:
    """The stack after one more role, all finished rules applied; None if not allowed."""
    state = SHIFT.get((top.state, letter))
    if state is None:
        return None
    cost, edits = top.cost + cost, top.edits + edit
    if state != "answered":
        return Top(cost, edits, state, top)
    base = top.below                    # pair -> u a: both off the stack
    if base.state == "paired":          # pairs -> pairs pair: the earlier pairs, too
        base = base.below
    return Top(cost, edits, PAIRS_AFTER[base.state], base)


def merged(tops: Iterable[Top | None]) -> dict[str, Top]:
    """One stack top for each state, with all insertions that are worth their cost."""
    best: dict[str, Top] = {}
    waiting = [t for t in tops if t]
    while waiting:
        top = waiting.pop()
        if top.state in best and best[top.state][:2] <= top[:2]:
            continue
        best[top.state] = top
        waiting += [t for t in (shifted(top, letter, INSERT, "I") for letter in ROLES) if t]
    return best


def cheapest_edits(turns: Iterable[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the best edits: Keep, Rerole, Delete and Insert, in order.

    Each turn is its role's first letter, whether it has to go, and whether it
    is truncated.  Of edits that cost the same the first in ASCII order win.
    Before equal costs are compared, the beginning that all stacks share is put
    away, so the comparisons stay short in long conversations.
    """
    decided: list[str] = []
    tops = merged([Top(0, "", "start", None)])
    for letter, has_to_go, truncated in turns:
        after = [t._replace(cost=t.cost + DELETE, edits=t.edits + "D") for t in tops.values()]
        if not has_to_go:
            for top in tops.values():
                after.append(shifted(top, letter, TRUNCATED * truncated, "K"))
                after += [shifted(top, new, RELABEL + TRUNCATED * truncated, "R") for new in ROLES]
        tops = merged(after)
        if len(tops["start"].edits if "start" in tops else next(iter(tops.values())).edits) > UNDECIDED:
            shared = len(os.path.commonprefix([t.edits for t in tops.values()]))
            decided.append(next(iter(tops.values())).edits[:shared])
            tops = {s: t._replace(edits=t.edits[shared:]) for s, t in tops.items()}
    cost, edits = min(tops[s][:2] for s in SOUND if s in tops)
    return cost, "".join(decided) + edits


def edited(turns: list[tuple[str, str]], edits: str) -> Iterator[dict[str, str]]:
    """The messages that the edits leave.  A new role follows from the message before it."""
    rows, last = iter(turns), ""
    for edit in edits:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if last == "u" else "u"]
        last = role[:1]
        yield {"role": role, "text": text}


def repaired(turns: list[tuple[int | None, str, str]]) -> tuple:
    """The values of ``RESULT`` for one conversation's ``(turn, role, text)`` in order."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(WHITE_SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen
                      else "truncated" if not re.match("[.!?]", end) else "")
        seen.add((role, text))
    letters = [role[:1] for _, role, _ in turns]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    cost, edits = cheapest_edits((letter, fault in ("blank", "duplicate"), fault == "truncated")
                                 for letter, fault in zip(letters, faults))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in SOUND_NEIGHBOURS for a, b in zip(letters, letters[1:])),
            cost, edits, list(edited([t[1:] for t in turns], edits)))


MESSAGES = T.ArrayType(T.StructType([T.StructField("role", T.StringType()),
                                     T.StructField("text", T.StringType())]))
RESULT = [*(T.StructField(n, T.LongType())
            for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
          T.StructField("audit", T.StringType()), T.StructField("messages", MESSAGES)]
# Conversations that go back to Spark together.
AT_ONCE = 500


def repaired_conversations(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                           role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the least cost of a repair and its messages after it.

    ``gaps`` counts the turn numbers missing between the first and the last.
    ``blank``, ``duplicate`` and ``truncated`` count each turn's first fault:
    no text; role and text of an earlier turn; no ``.``, ``!`` or ``?`` at the
    end.  ``illegal`` counts neighbours whose roles do not follow each other.
    ``audit`` has a letter for each edit: K(eep), R(elabel), D(elete), I(nsert).

    Turns are taken by number, those without one first, equal numbers by role
    and text.  A null role or text counts as empty; null ids form one
    conversation.  Rows are sorted on the way and read in order, so a task
    holds one conversation at a time.  An empty table gives no rows.
    """
    fields = [rows.schema[conv_id].dataType]
    plain = rows.select(column(conv_id).alias("conv_id"), column(turn).cast("long").alias("turn"),
                        *[F.coalesce(column(c), F.lit("")).alias(n) for n, c in (("role", role), ("text", text))])
    ordered = plain.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    schema = T.StructType([T.StructField("conv_id", fields[0]), *RESULT])

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        from pyspark.sql.pandas.types import to_arrow_type

        types, waiting = [to_arrow_type(f.dataType) for f in schema], []
        for key, talk in groupby(turns(batches), key=lambda row: row[0]):
            waiting.append((key, *repaired([t[1:] for t in talk])))
            if len(waiting) == AT_ONCE:
                yield [pa.array(c, t) for c, t in zip(zip(*waiting), types)]
                waiting = []
        if waiting:
            yield [pa.array(c, t) for c, t in zip(zip(*waiting), types)]

    return in_arrow(ordered, run, schema)
