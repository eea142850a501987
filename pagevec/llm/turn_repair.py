"""Repair of damaged conversations by the cheapest edits.

A good conversation has an optional system turn, then pairs of a user and an
assistant turn. Turns can be kept, given another role or deleted, and empty ones
can be inserted. Conversations are partitioned by id and sorted by turn, and two
passes stream through them in Arrow batches, however long they are:

1. Backwards, carrying the least cost of the rest of the conversation from each of
   four states. Every row gets a byte with the best next edit for each state.
   These bytes stay with their rows, so Spark's sort spills them when it must.
2. Forwards, carrying only the state, and doing what the bytes say.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from pagevec.session import ship_library

#: Edits, in the order in which ties are settled.
DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: An unfinished turn that isn't deleted costs this much more.
UNFINISHED_COST = 1
SPACE = " \t\n\x0b\x0c\r"

# What came last: nothing, a system, a user or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after the turn that each state waits for.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: Least cost of ending in each state, by turns inserted at the end.
_AT_END = (0, 2 * COST[INSERT], COST[INSERT], 0)
#: A row that has to go; other rows have twice their role's state, plus 1 if they are unfinished.
_BAD = -1


@lru_cache(maxsize=None)
def plan_row(after: tuple[int, ...], kind: int) -> tuple[tuple[int, ...], int]:
    """Costs of the rest before a row, from those after it, and the row's byte: two bits for each state.

    Costs are relative to the least of them, so there are few different ones.
    """
    options = []
    for state in range(4):
        costs = {DELETE: COST[DELETE] + after[state]}
        if kind != _BAD:
            role, unfinished = kind >> 1, (kind & 1) * UNFINISHED_COST
            costs[REROLE] = COST[REROLE] + unfinished + after[_NEXT[state]]
            if role == _NEXT[state] or (role == _SYSTEM and state == _START):
                costs[KEEP] = COST[KEEP] + unfinished + after[role]
        options.append(costs)
    before = [min(costs.values()) for costs in options]
    for _ in range(2):  # A third insertion would lead back to the state after the first.
        for state, costs in enumerate(options):
            costs[INSERT] = COST[INSERT] + before[_NEXT[state]]
            before[state] = min(costs.values())
    best = [min(edit for edit, cost in costs.items() if cost == least) for costs, least in zip(options, before)]
    byte = sum(EDITS.index(edit) << 2 * state for state, edit in enumerate(best))
    return tuple(cost - min(before) for cost in before), byte


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The backward pass: adds ``plan`` to rows that come by conversation, last turn first."""
    current, costs = object(), _AT_END
    for batch in batches:
        plans = []
        for conv, kind in zip(batch["conv_id"].to_pylist(), batch["kind"].to_pylist()):
            if conv != current:
                current, costs = conv, _AT_END
            costs, plan = plan_row(costs, kind)
            plans.append(plan)
        yield batch.append_column("plan", pa.array(plans, pa.int16()))


def _follow(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The forward pass: the edits of every conversation, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, place, out = object(), _START, 0, []

        def add(edit, turn=None, given=None, text="", fault=None):
            nonlocal state, place
            if edit in (INSERT, REROLE):
                state = _NEXT[state]
                role = "user" if state == _USER else "assistant"
            else:
                role = given
            place += 1
            out.append((current, place, edit, turn, given, role, text, fault))

        def finish():
            while _AT_END[state]:
                add(INSERT)

        for batch in batches:
            for conv, turn, role, text, fault, kind, plan in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "turn", "role", "text", "fault", "kind", "plan"))):
                if conv != current:
                    finish()
                    current, state, place = conv, _START, 0
                while (edit := EDITS[plan >> 2 * state & 3]) == INSERT:
                    add(INSERT)
                add(edit, turn, role, text, fault)
                if edit == KEEP:
                    state = kind >> 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
            out.clear()
        finish()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    return run


def _with_faults(turns: DataFrame) -> DataFrame:
    """Adds ``copy``, the first fault of each row, and its ``kind`` for the passes."""
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    role = F.substring("role", 1, 1)
    state = F.when(role == "s", _SYSTEM).when(role == "u", _USER).when(role == "a", _ASSISTANT).otherwise(_START)
    return (turns.withColumn("copy", F.row_number().over(copies))
            .withColumn("fault", F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
                        .when(~last.isin(*".!?"), "truncated"))
            .withColumn("kind", F.when(F.col("fault").isin("blank", "duplicate"), _BAD)
                        .otherwise(2 * state + F.col("fault").isNotNull().cast("int"))))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the turns that were inserted.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, place (from 1),
    edit, turn, given_role, role, text and fault. Edits are K (keep), R (another
    role), D (delete) and I (insert an empty turn); all rows but the deleted ones
    make up the repaired conversation. The edits are the cheapest; of equally
    cheap ones, those whose letters come first in the alphabet. A blank turn,
    and one whose role and text came before, is always deleted; one that ends
    without ``.``, ``!`` or ``?`` is ``truncated``, which may be cheaper to keep.
    Only the first letter of a role counts (s, u or a).

    Turns without a number come first. Turns with one number are ordered by role
    and text, so equal rows lie side by side. A null role or text counts as one
    space. Rows without a conv_id are one conversation. An empty table gives an
    empty one; other columns are ignored.

    Rows come out by conversation and place within their partition. The length
    of a conversation is not limited by memory, but one task handles it.
    """
    ship_library(turns.sparkSession)
    blank = F.lit(" ")
    given = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"),
                         F.coalesce("text", blank).alias("text"))
    rows = _with_faults(given.repartition("conv_id"))
    planned = (rows.sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"), F.desc("copy"))
               .mapInArrow(_plan, StructType([*rows.schema]).add("plan", "short")))
    schema = (StructType([rows.schema["conv_id"]]).add("place", "long").add("edit", "string").add("turn", "long")
              .add("given_role", "string").add("role", "string").add("text", "string").add("fault", "string"))
    arrow = turns.sparkSession.createDataFrame([], schema).toArrow().schema
    return (planned.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")
            .mapInArrow(_follow(arrow), schema))


class _Report:
    """Running figures of one conversation."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.role = None
        self.numbers = self.illegal = self.cost = 0
        self.edits, self.digest, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, edit, turn, given, role, text, fault):
        self.edits += edit.encode()
        self.cost += COST[edit]
        if edit != INSERT:
            if fault:
                self.counts[fault] += 1
            if turn is not None and turn != self.last:
                self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
            self.illegal += self.role is not None and self.role + given[:1] not in ("su", "ua", "au")
            self.role = given[:1]
        if edit != DELETE:
            self.cost += UNFINISHED_COST * (fault == "truncated")
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self, conv):
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (conv, gaps, *self.counts.values(), self.illegal, self.cost, self.edits.decode(), self.digest.hexdigest())


_REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose order it relies on.

    ``gaps`` are turn numbers that are missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` count faults, ``illegal`` counts
    given neighbours other than system-user, user-assistant and assistant-user.
    ``cost`` and ``audit`` are the edits' cost and letters, ``repaired_sha256`` is
    the digest of the repaired ``role:text`` lines.
    """
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL(_REPORT)])
    arrow = repaired.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, report, out = None, None, []
        for batch in batches:
            for conv, *row in zip(*(batch[c].to_pylist() for c in (
                    "conv_id", "edit", "turn", "given_role", "role", "text", "fault"))):
                if report is None or conv != current:
                    if report:
                        out.append(report.row(current))
                    current, report = conv, _Report()
                report.add(*row)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                out = []
        if report:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(report.row(current), arrow)],
                                             schema=arrow)

    return repaired.mapInArrow(run, schema)
