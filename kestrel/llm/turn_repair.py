"""Cheapest repair of conversations whose turns are blank, repeated or out of order.

A sound conversation is empty, or user and assistant take turns, the user first
and the assistant last, perhaps after one system turn.  Each turn can be kept,
given the other role or deleted, and empty turns can be inserted.

What the rest of a conversation costs is one whole number per state: the cost
stands in its high digits, the edits' letters below it, each at a fixed place,
with zeros behind the last.  So the smallest number is the cheapest repair and, of
equal ones, the first in letter order.  After ``BLOCK`` turns, the letters give
way to their rank among the states, which decides all later comparisons alike;
numbers stay short however long a conversation is.

One task walks a conversation from its last turn to its first to weigh the edits,
and back to carry them out.  It holds one batch of rows at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.shipping import ship_by_value

SPACE = " \t\n\v\f\r"
EDITS = "\0DIKR"  # delete, insert, keep, change role: a letter's index is its digit
DELETE, INSERT, KEEP, CHANGE = 1, 2, 3, 4
COST = {DELETE: 3, INSERT: 2, KEEP: 0, CHANGE: 2}
# States: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = ("user", "user", "assistant", "user")
AFTER = (USER, USER, ASSISTANT, USER)
BLOCK = 64
DIGIT = 3
WIDTH = DIGIT * (3 * BLOCK + 4)
LETTERS = (1 << WIDTH) - 1
STEPS = "conv_id {}, step long, edit string, fault string, turn long, old_role string, role string, text string"
REPORT = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _before(edit: int, rest: int, extra: int = 0) -> int:
    """The weight of ``edit`` followed by the edits of weight ``rest``."""
    return ((rest >> WIDTH) + COST[edit] + extra) << WIDTH | edit << (WIDTH - DIGIT) | (rest & LETTERS) >> DIGIT


# After the last turn, a missing answer (or question and answer) is inserted.
END = [0, _before(INSERT, _before(INSERT, 0)), _before(INSERT, 0), 0]


def _weigh(rest: list[int], initial: str, fault: str | None) -> list[int]:
    """Weights of the best edits from one turn on, per state, given those from the next turn on."""
    own, extra = [], int(fault == "truncated")
    for state in range(4):
        best = _before(DELETE, rest[state])
        if fault not in ("blank", "duplicate"):
            best = min(best, _before(CHANGE, rest[AFTER[state]], extra))
            if initial == EXPECTED[state][0]:
                best = min(best, _before(KEEP, rest[AFTER[state]], extra))
            elif initial == "s" and state == START:
                best = min(best, _before(KEEP, rest[SYSTEM], extra))
        own.append(best)
    once = [min(own[state], _before(INSERT, own[AFTER[state]])) for state in range(4)]
    return [min(own[state], _before(INSERT, once[AFTER[state]])) for state in range(4)]


def _rank(weights: list[int]) -> list[int]:
    """The same weights with the letters replaced by one digit that orders them."""
    order = sorted({weight & LETTERS for weight in weights})
    return [weight >> WIDTH << WIDTH | order.index(weight & LETTERS) + 1 << (WIDTH - DIGIT) for weight in weights]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``plan``: up to three edits for each state.  The turns of a conversation come last one first."""
    known, weights, count = None, END, 0
    for batch in batches:
        plans = []
        for conv_id, role, fault in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "fault"))):
            if (conv_id,) != known:
                known, weights, count = (conv_id,), END, 0
            if count == BLOCK:
                weights, count = _rank(weights), 0
            weights, count = _weigh(weights, role[:1], fault), count + 1
            plan = 0
            for weight in weights:
                plan = plan << 3 * DIGIT | (weight & LETTERS) >> (WIDTH - 3 * DIGIT)
            plans.append(plan)
        yield pa.record_batch([*batch.columns, pa.array(plans, pa.int64())], names=[*batch.schema.names, "plan"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out the planned edits.  The turns of a conversation come in order."""
    names = ("conv_id", "step", "edit", "fault", "turn", "old_role", "role", "text")
    known, state, step, kind, done = None, START, 0, None, []

    def insert() -> None:
        nonlocal state, step
        step += 1
        done.append((known[0], step, "I", None, None, None, EXPECTED[state], ""))
        state = AFTER[state]

    def close() -> None:
        while known and state in (SYSTEM, USER):
            insert()

    def send() -> pa.RecordBatch:
        types = (kind, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
        return pa.record_batch([pa.array(x, y) for x, y in zip(zip(*done), types)], names=names)

    for batch in batches:
        kind = batch.column("conv_id").type
        for conv_id, turn, role, text, fault, plan in zip(*(column.to_pylist() for column in batch.columns)):
            if (conv_id,) != known:
                close()
                known, state, step = (conv_id,), START, 0
            planned = plan >> 3 * DIGIT * (3 - state)
            for place in (2, 1, 0):
                edit = planned >> DIGIT * place & 7
                if edit != INSERT:
                    break
                insert()
            step += 1
            new_role = None if edit == DELETE else role if edit == KEEP else EXPECTED[state]
            done.append((conv_id, step, EDITS[edit], fault, turn, role, new_role, text))
            if edit != DELETE:
                state = SYSTEM if edit == KEEP and role[:1] == "s" else AFTER[state]
        if done:
            yield send()
            done = []
    close()
    if done:
        yield send()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order: a row per turn and per inserted turn.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Turns count in order of
    ``turn``, nulls first, then ``role`` and ``text``; a null role or text is one
    space.  A turn's ``fault`` is ``blank``, ``duplicate`` (the conversation had the
    same role and text before) or ``truncated`` (no end mark), the first that holds.

    ``edit`` is K (keep, free), R (change role, 2), D (delete, 3) or I (insert an
    empty turn, 2).  Blank and duplicate turns must go; a truncated one that stays
    costs 1.  Roles are told by their first letter.  ``old_role`` is null for
    inserted turns, ``role`` for deleted ones.  Null ids form one conversation.
    A conversation's rows stand together and in order, for ``repair_reports``.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    # One shuffle: what follows only sorts within its partitions.
    placed = rows.repartition("conv_id").withColumn(
        "no", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("no")) > 1
    end = F.rtrim("text", F.lit(SPACE))
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    faulty = placed.withColumn("again", again).select("conv_id", "turn", "role", "text", fault.alias("fault"), "no")
    planned = (faulty.sortWithinPartitions("conv_id", F.col("no").desc())
               .mapInArrow(_plan, f"conv_id {kind}, turn long, role string, text string, fault string, no int, plan long"))
    return (planned.sortWithinPartitions("conv_id", "no").select("conv_id", "turn", "role", "text", "fault", "plan")
            .mapInArrow(_edit, STEPS.format(kind)))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    known, found, kind, done = None, {}, None, []

    def close() -> None:
        if known:
            gaps = found["last"] - found["first"] + 1 - found["turns"] if found["turns"] else 0
            done.append((known[0], gaps, found["blank"], found["duplicate"], found["truncated"], found["illegal"], found["cost"],
                         "".join(found["audit"]), found["digest"].hexdigest()))

    def send() -> pa.RecordBatch:
        types = (kind, *[pa.int64()] * 6, pa.string(), pa.string())
        return pa.record_batch([pa.array(x, y) for x, y in zip(zip(*done), types)], names=names)

    for batch in batches:
        kind = batch.column("conv_id").type
        for conv_id, _, edit, fault, turn, old_role, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if (conv_id,) != known:
                close()
                known = (conv_id,)
                found = dict(blank=0, duplicate=0, truncated=0, illegal=0, cost=0, turns=0, first=None, last=None, before=None,
                             audit=[], digest=hashlib.sha256(), empty=True)
            found["audit"].append(edit)
            found["cost"] += COST[EDITS.index(edit)] + (fault == "truncated" and edit != "D")
            if fault:
                found[fault] += 1
            if edit != "I":
                found["illegal"] += found["before"] is not None and found["before"] + old_role[:1] not in ("su", "ua", "au")
                found["before"] = old_role[:1]
                if turn is not None and turn != found["last"]:
                    found["turns"] += 1
                    found["first"], found["last"] = turn if found["first"] is None else found["first"], turn
            if role is not None:
                found["digest"].update(f"{'' if found['empty'] else chr(10)}{role}:{text}".encode())
                found["empty"] = False
        if done:
            yield send()
            done = []
    close()
    if done:
        yield send()


def repair_reports(steps: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair costs: a row per conversation.

    Takes the rows of ``repair_conversations`` as they come; rows that were stored or
    shuffled since must be brought together and sorted by ``step`` again.  ``gaps``
    counts missing turn numbers, ``illegal`` neighbouring roles that can't follow each
    other, ``audit`` lists the edits, and ``repaired_sha256`` is the digest of the
    repaired turns as lines of ``role:text``.
    """
    return steps.mapInArrow(_report, REPORT.format(steps.schema["conv_id"].dataType.simpleString()))


ship_by_value(__name__)
