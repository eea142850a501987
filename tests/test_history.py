"""Collections through time, against a plain simulation of small made-up logs."""

import datetime as dt
import os
import random

import pytest

from pagevec.operators import history
from pagevec.sources.tables import PAYLOAD_TYPE

WRITES = f"write_id long, written_at timestamp, collection_name string, point_id string, vector array<float>, payload {PAYLOAD_TYPE}"
DELETIONS = "request_id long, collection_name string, document_id string, requested_at timestamp"
REQUESTS = ("query_id long, collection_name string, query_tokens array<array<float>>, k int, filter_document_id string, "
            "filter_file_type string, issued_at timestamp")


def at(hour):
    return None if hour is None else dt.datetime(2027, 1, 1) + dt.timedelta(hours=hour)


def payload(document, page=1, pages=1):
    return (document, f"{document}.pdf", page, pages, "pdf", 4, 2)


def made_up_log(seed, n=120):
    """Few moments, points and documents, so that nearly everything happens at once and again."""
    rng = random.Random(seed)
    names, documents = ["a", "b"], ["", "d", "D", " d", None]
    writes = [(i, at(rng.randrange(60)), rng.choice(names), f"p{rng.randrange(25):02d}", [rng.random(), rng.random()],
               rng.choice([None, *[payload(d, rng.randrange(1, 4), rng.randrange(0, 4)) for d in documents * 2]]))
              for i in range(n)]
    deletions = [(i, rng.choice([*names, "none"]), rng.choice(documents[:4] + ["unknown"]), at(rng.randrange(60)))
                 for i in range(n // 6)]
    return writes, deletions


def held(writes, deletions, moment):
    """The rows that are visible at a moment."""
    last = {}
    for row in sorted(writes, key=lambda w: (w[1], w[0])):
        if row[1] <= moment:
            last[row[2], row[3]] = row
    return [w for w in last.values() if not any(
        w[5] and w[5][0] is not None and (c, d) == (w[2], w[5][0]) and w[1] <= t <= moment for _, c, d, t in deletions)]


@pytest.fixture(params=[1, 2, 3])
def log(request, spark):
    writes, deletions = made_up_log(request.param)
    return writes, deletions, spark.createDataFrame(writes, WRITES), spark.createDataFrame(deletions, DELETIONS)


def test_current_points(log):
    writes, deletions, w, d = log
    assert {r.write_id for r in history.current_points(w, d).collect()} == {r[0] for r in held(writes, deletions, at(999))}


def test_searches_see_their_own_moment(log, spark):
    writes, deletions, w, d = log
    asked = [(hour, "a", [[1.0, 0.5]], 4, None, None, at(hour)) for hour in range(0, 60, 7)] + [
        (100, "a", [[1.0, 0.5]], 4, None, None, None), (101, "a", [[0.0, 0.0]], 4, None, None, at(50))]
    found = history.search_as_of(w, d, spark.createDataFrame(asked, REQUESTS)).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.point_id)
    cosine = lambda v: (v[0] + v[1] / 2) / (v[0] ** 2 + v[1] ** 2) ** 0.5
    for query, _, _, k, _, _, moment in asked[:-2]:
        rows = [r for r in held(writes, deletions, moment) if r[2] == "a" and r[5]]
        assert got.pop(query, []) == [r[3] for r in sorted(rows, key=lambda r: (-cosine(r[4]), r[3]))][:k]
    assert not got


def test_growth_by_day(log):
    writes, deletions, w, d = log
    want = set()
    for name, day in {(r[2], r[1].date()) for r in writes} | {(r[1], r[3].date()) for r in deletions}:
        rows = [r for r in held(writes, deletions, dt.datetime.combine(day, dt.time.max)) if r[2] == name]
        want.add((name, day, len({r[5][0] for r in rows if r[5]} - {None}), len(rows)))
    assert {tuple(r) for r in history.collection_growth(w, d).collect()} == want


def test_receipts(log):
    writes, deletions, w, d = log
    gone, want = set(), {}
    for number, name, document, moment in sorted(deletions, key=lambda r: (r[3], r[0])):
        last = {r[3]: r[0] for r in sorted(writes, key=lambda r: (r[1], r[0])) if r[2] == name and r[1] <= moment}
        hit = {r[0] for r in writes if r[5] and r[5][0] == document and r[0] in last.values()} - gone
        later = [r[1] for r in writes if r[2] == name and r[5] and r[5][0] == document and r[1] > moment]
        gone |= hit
        want[number] = (len(hit), min(later, default=None), f"Document {document} deleted successfully")
    assert {r.request_id: tuple(r)[1:] for r in history.deletion_receipts(w, d).collect()} == want


def test_superseded_copies_go_once_a_newer_one_is_complete(spark):
    rows = [(0, "d", 0, 1, 2), (1, "d", 0, 2, 2), (2, "d", 1, 1, 2), (3, "d", 1, 2, 2), (4, "d", 2, 1, 2),  # newest is incomplete
            (5, "e", 0, 1, 2), (6, "e", 1, 2, 2), (7, "f", 0, 1, 0), (8, "f", 1, 1, 0), (9, None, 0, 1, 1)]
    points = spark.createDataFrame([(i, at(hour), "a", f"p{i}", [1.0], payload(d, page, pages))
                                    for i, d, hour, page, pages in rows], WRITES)
    once = history.without_superseded_copies(points)
    assert {r.write_id for r in once.collect()} == {2, 3, 4, 5, 6, 7, 8, 9}
    assert history.without_superseded_copies(once).count() == 8


def test_replay_again_changes_nothing_and_new_entries_are_taken_up(spark, scratch):
    writes, deletions = made_up_log(4)
    w, d = spark.createDataFrame(writes, WRITES), spark.createDataFrame(deletions, DELETIONS)
    first = history.replay(w, d, scratch)
    files = {f: os.path.getmtime(os.path.join(scratch, f)) for f in os.listdir(scratch)}
    assert sorted(history.replay(w.repartition(5), d, scratch).inputFiles()) == sorted(first.inputFiles())
    assert {f: os.path.getmtime(os.path.join(scratch, f)) for f in os.listdir(scratch)} == files
    added = [*writes, (999, at(70), "a", "new", [1.0, 1.0], payload("new"))]
    later = history.replay(spark.createDataFrame(added, WRITES), d, scratch)
    assert later.count() == first.count() + 1
    assert [r.points for r in history.listed_documents(later).where("document_id = 'new'").collect()] == [1]


def test_empty_log(spark, scratch):
    w, d = spark.createDataFrame([], WRITES), spark.createDataFrame([], DELETIONS)
    assert history.replay(w, d, scratch).count() == 0
    for report in (history.collection_growth, history.deletion_receipts):
        assert report(w, d).count() == 0
