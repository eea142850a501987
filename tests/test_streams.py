"""Streams: equal to batch, restartable, replay-safe, watermarked, as-of."""

import datetime as dt
import os

from pagevec.plans import ingest
from pagevec.sources import store
from pagevec.streaming.deletes import current_version, start_delete_stream
from pagevec.streaming.ingest import start_file_ingest_stream, start_ingest_stream, stream_outcomes
from pagevec.streaming.search import read_answers, search_as_of, start_search_stream
from pagevec.streaming.volume import current_volume, start_volume_stream

UPLOADS = ("upload_id long, path string, filename string, content_type string, document_id string, "
           "received_at timestamp, content binary")
SPECS = "collection_name string, vector_dimension int, distance_metric string"
T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def _rows(ids, hours=0):
    """Uploads made up for the tests; every fifth one is deliberately corrupt (0xFF)."""
    out = []
    for i in ids:
        name = f"f{i}.pdf" if i % 3 else f"f{i}.png"
        body = (f"page text {i} " * (150 * (i % 4 + 1))).encode() if i % 5 else b"\xff"
        out.append((i, f"/in/{name}", name, None, None if i % 2 else f"doc-{i}",
                    T0 + dt.timedelta(hours=hours + i), body))
    return out


def _deliver(spark, inbox, name, rows):
    spark.createDataFrame(rows, UPLOADS).coalesce(1).write.parquet(os.path.join(inbox, name))


def test_stream_ingest_equals_batch_and_survives_restart_and_replay(spark, scratch):
    specs = spark.createDataFrame([("pages-main", 16, "COSINE")], SPECS)
    inbox, root, ckpt = (os.path.join(scratch, x) for x in ("inbox", "store", "ckpt"))
    first, second = _rows(range(1, 8)), _rows(range(8, 13))
    _deliver(spark, inbox, "a", first)

    def run():
        start_ingest_stream(spark, inbox + "/*", spark.createDataFrame(first, UPLOADS).schema,
                            specs, root, ckpt, "s1", files_per_batch=1).awaitTermination()

    run()
    assert stream_outcomes(spark, root).count() == 7
    run()                                                   # nothing new: no new batch
    assert stream_outcomes(spark, root).count() == 7
    _deliver(spark, inbox, "b", second + [first[0]])        # a redelivery arrives later
    run()
    streamed = stream_outcomes(spark, root)
    assert streamed.count() == 12
    batch = ingest.ingest(spark.createDataFrame(first + second, UPLOADS), specs,
                          os.path.join(scratch, "batch"), "s1").select(*ingest.OUTCOME_COLUMNS)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    points = store.read_points(spark, store.collection_url(root, "pages-main"))
    n = points.count()
    assert n == points.select("point_id").distinct().count()
    # Replaying a committed micro-batch writes nothing.
    ingest.ingest(spark.createDataFrame(second, UPLOADS), specs, root, "s1", batch_id="s1-000000001")
    assert store.read_points(spark, store.collection_url(root, "pages-main")).count() == n


POINTS = ("point_id string, collection_name string, vector array<float>, payload struct<document_id:"
          "string,filename:string,page_number:int,total_pages:int,file_type:string,"
          "tokens_per_page:int,embedding_dimension:int>")
REQUESTS = "request_id long, collection_name string, document_id string, requested_at timestamp"


def test_stream_deletes_equal_all_at_once(spark, scratch):
    pts = spark.createDataFrame(
        [(f"p{i}", "c", [1.0, float(i)], (f"d{i % 4}", "f.pdf", 1, 1, "pdf", 1, 2)) for i in range(12)]
        + [("px", "c", [1.0, 0.0], None)], POINTS)
    reqs = [(1, "c", "d1", T0), (2, "c", "nope", T0), (3, "c", "d1", T0), (4, "c", "d3", T0),
            (5, "other", "d2", T0)]
    inbox, coll, ckpt = (os.path.join(scratch, x) for x in ("inbox", "coll", "ckpt"))
    schema = spark.createDataFrame(reqs, REQUESTS).schema
    for k, part in enumerate((reqs[:2], reqs[2:])):
        spark.createDataFrame(part, REQUESTS).coalesce(1).write.parquet(os.path.join(inbox, f"r{k}"))
        start_delete_stream(spark, inbox + "/*", schema, coll, ckpt, files_per_batch=1).awaitTermination()
    survivors = {r.point_id for r in current_version(pts, coll).collect()}
    assert survivors == {"p0", "p2", "p4", "p6", "p8", "p10", "px"}


def test_hourly_volume_drops_rows_behind_the_watermark(spark, scratch):
    inbox, sink, ckpt = (os.path.join(scratch, x) for x in ("inbox", "sink", "ckpt"))
    early = [(1, "/a", "a.pdf", None, None, T0, b"abc"), (2, "/b", "b.pdf", None, None, T0, b"de")]
    later = [(3, "/c", "c.pdf", None, None, T0 + dt.timedelta(days=3), b"f"),
             (2, "/b", "b.pdf", None, None, T0, b"de")]                       # redelivered copy
    late = [(4, "/d", "d.pdf", None, None, T0 + dt.timedelta(hours=1), b"gh")]  # two days behind
    schema = spark.createDataFrame(early, UPLOADS).schema
    for k, part in enumerate((early, later, late)):
        spark.createDataFrame(part, UPLOADS).coalesce(1).write.parquet(os.path.join(inbox, f"u{k}"))
        start_volume_stream(spark, inbox + "/*", schema, sink, ckpt, files_per_batch=1).awaitTermination()
    got = {r.hour_start: (r.uploads, r.bytes) for r in current_volume(spark, sink).collect()}
    assert got[T0] == (2, 5)
    assert got[T0 + dt.timedelta(days=3)] == (1, 1)
    assert T0 + dt.timedelta(hours=1) not in got


SEARCHES = ("query_id long, collection_name string, query_text string, query_tokens array<array<float>>, k int, "
            "filter_document_id string, filter_file_type string, issued_at timestamp")


def test_search_stream_sees_points_and_deletions_written_after_it_began(spark, scratch):
    inbox, home, sink, ckpt = (os.path.join(scratch, x) for x in ("inbox", "home", "sink", "ckpt"))
    schema = spark.createDataFrame([], SEARCHES).schema
    stones = []

    def search(query_id):
        spark.createDataFrame([(query_id, "c", "q", [[1.0, 0.0]], None, None, None, T0)], SEARCHES).write.parquet(
            os.path.join(inbox, f"q{query_id}"))
        stream.processAllAvailable()
        return [r.point_id for r in read_answers(spark, sink).where(f"query_id = {query_id}").orderBy("rank").collect()]

    def add(name, x):
        store.append_batch(spark.createDataFrame([(name, "c", [x, 0.5], (name, "a.pdf", 1, 1, "pdf", 1, 2))], POINTS),
                           home, name)

    add("p1", 1.0)
    os.makedirs(inbox)
    stream = start_search_stream(spark, inbox + "/*", schema, lambda: store.read_points(spark, home),
                                 lambda: spark.createDataFrame(stones, REQUESTS), sink, ckpt, available_now=False)
    try:
        assert search(1) == ["p1"]
        add("p2", 2.0)
        assert search(2) == ["p2", "p1"]
        stones.append((1, "c", "p1", T0))
        assert search(3) == ["p2"]
    finally:
        stream.stop()


def test_search_sees_only_deletions_made_before_the_request(spark):
    pts = spark.createDataFrame([("p1", "c", [1.0, 0.0], ("d1", "a.pdf", 1, 1, "pdf", 1, 2)),
                                 ("p2", "c", [0.9, 0.1], ("d2", "b.pdf", 1, 1, "pdf", 1, 2))], POINTS)
    req_schema = ("query_id long, collection_name string, query_text string, "
                  "query_tokens array<array<float>>, k int, filter_document_id string, "
                  "filter_file_type string, issued_at timestamp")
    requests = spark.createDataFrame(
        [(1, "c", "q", [[1.0, 0.0]], None, None, None, T0),
         (2, "c", "q", [[1.0, 0.0]], None, None, None, T0 + dt.timedelta(hours=2))], req_schema)
    deletions = spark.createDataFrame([(9, "c", "d1", T0 + dt.timedelta(hours=1))], REQUESTS)
    got = {(r.query_id, r.rank): r.point_id for r in search_as_of(pts, requests, deletions).collect()}
    assert got == {(1, 1): "p1", (1, 2): "p2", (2, 1): "p2"}



def test_files_put_into_a_folder_are_stored_once(spark, scratch):
    specs = spark.createDataFrame([("pages-main", 16, "COSINE")], SPECS)
    inbox, root, ckpt = (os.path.join(scratch, x) for x in ("inbox", "store", "ckpt"))
    os.mkdir(inbox)

    def put(name, content):
        with open(os.path.join(inbox, name), "wb") as file:
            file.write(content)

    def run():
        start_file_ingest_stream(spark, inbox, specs, root, ckpt, "files").awaitTermination()
        return {r.filename: (r.status, r.total_pages) for r in stream_outcomes(spark, root).collect()}

    put("two words ü.pdf", b"a" * 2500)
    put("notes.txt", b"text")
    first = run()
    assert first == {"two words ü.pdf": (200, 2), "notes.txt": (400, None)} == run()
    put("late.png", b"picture")
    assert run() == first | {"late.png": (200, 1)}
    points = store.read_points(spark, store.collection_url(root, "pages-main"))
    assert sorted(r.payload.filename for r in points.collect()) == ["late.png", "two words ü.pdf", "two words ü.pdf"]
