"""Repaired conversations against a search through all edits. All turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from pagevec.llm.turn_repair import repair_conversations, repair_reports

TURNS = "conv_id long, turn long, role string, text string, edit int, kind string"
FULL = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, letters and lines of the cheapest edits of (role, text, fault) rows, least letters first."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, last, lines = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, letters, lines
        if (i, last) in seen:
            continue
        seen.add((i, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, letters + "I", i, due, (*lines, f"{FULL[due]}:")))
        if i == len(rows):
            continue
        role, text, fault = rows[i]
        heapq.heappush(heap, (cost + 3, letters + "D", i + 1, last, lines))
        if fault in (None, "truncated"):
            more = fault is not None
            heapq.heappush(heap, (cost + 2 + more, letters + "R", i + 1, due, (*lines, f"{FULL[due]}:{text}")))
            if role[:1] == due or (role[:1] == "s" and not last):
                heapq.heappush(heap, (cost + more, letters + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))


def report_by_hand(turns):
    rows, seen = [], set()
    turns = sorted(((n, r or " " if r is None else r, " " if t is None else t) for n, r, t in turns),
                   key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    for _, role, text in turns:
        seen_before, end = (role, text) in seen, text.strip(" \t\n\x0b\x0c\r")[-1:]
        rows.append((role, text, "blank" if not end else "duplicate" if seen_before else
                     None if end in ".!?" else "truncated"))
        seen.add((role, text))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    cost, letters, lines = cheapest(rows)
    return (gaps, *[sum(f == kind for _, _, f in rows) for kind in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def reports(spark, rows):
    df = spark.createDataFrame([(*r, 1, "taken") for r in rows], TURNS)
    return {r.conv_id: tuple(r)[1:] for r in repair_reports(repair_conversations(df)).collect()}


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_matches_a_search_through_all_edits(spark, batch_rows):
    rng, rows = random.Random(5), []
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why", "so?\n", "", " \t", None, "Ü."]
    for conv in [*range(80), None]:
        rows += [(conv, rng.choice([None, *range(9)]), rng.choice(roles[:3] * 3 + roles), rng.choice(texts))
                 for _ in range(rng.randrange(1, 9))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        got = reports(spark, rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {}
    for conv, *turn in rows:
        want.setdefault(conv, []).append(turn)
    assert got == {conv: report_by_hand(turns) for conv, turns in want.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Anyone?"), (1, 3, "assistant", "")]
    df = spark.createDataFrame([(*r, 1, "taken") for r in rows], TURNS)
    got = [tuple(r)[1:] for r in repair_conversations(df).orderBy("conv_id", "place").collect()]
    assert got == [(1, "K", 0, "system", "system", "Be kind.", None), (2, "K", 1, "user", "user", "Hello.", None),
                   (3, "R", 2, "user", "assistant", "Anyone?", None), (4, "D", 3, "assistant", "assistant", "", "blank")]


def test_long_conversation_streams_through_small_batches(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(30_001)]
    gaps, *_, cost, letters, _ = reports(spark, rows)[1]
    assert (gaps, cost, letters) == (0, 2, "K" * 30_001 + "I")


def test_empty_table(spark):
    assert reports(spark, []) == {}
