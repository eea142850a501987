"""Hand-computed cases and lifecycle behaviour on small rows built here."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagevec.functions import tokens as tk
from pagevec.functions.matrices import page_facts
from pagevec.operators import catalog, collection, search, uploads, vectors
from pagevec.operators.pages import HashEncoder, embed_pages, encode_with_python, explode_pages
from pagevec.plans import ingest
from pagevec.sources import store
from pagevec.sources.tables import PAYLOAD_TYPE

TOKENS = "page_id long, run_id long, document_id string, filename string, file_type string, " \
         "page_number int, total_pages int, tokens array<array<float>>, encoder_id string"
POINTS = f"point_id string, collection_name string, vector array<float>, payload {PAYLOAD_TYPE}"
SPECS = "collection_name string, vector_dimension int, distance_metric string"
UPLOADS = "upload_id long, path string, filename string, content_type string, document_id string, " \
          "content binary"


def _page(pid, tokens, doc="d", page=1, total=1, run=1, name="d.pdf"):
    return (pid, run, doc, name, "pdf", page, total, tokens, "enc")


def test_pooling_and_population_std(spark):
    df = spark.createDataFrame([_page(1, [[1.0, 2.0], [3.0, 6.0]])], TOKENS)
    assert vectors.mean_pool(df).first().vector == [2.0, 4.0]
    s = vectors.page_stats(df).first()
    assert (s["min"], s["max"], s["mean"]) == (1.0, 6.0, 3.0)
    assert s["std"] == pytest.approx(1.870829, abs=1e-6)
    col = tk.cell_stats_columns(df, "tokens").first()
    assert col["std"] == pytest.approx(s["std"], abs=1e-12)


def test_page_facts_agree_with_numpy():
    rng = np.random.default_rng(7)
    mats = [rng.standard_normal((t, 5)).astype(np.float32) for t in (1, 3, 8)]
    facts = page_facts(pa.array([m.tolist() for m in mats], pa.list_(pa.list_(pa.float32()))))
    for i, m in enumerate(mats):
        x = m.astype(np.float64)
        assert facts["mean"][i].as_py() == pytest.approx(x.mean(), abs=1e-12)
        assert facts["std"][i].as_py() == pytest.approx(x.std(), abs=1e-12)
        assert facts["min"][i].as_py() == x.min() and facts["max"][i].as_py() == x.max()


RANK_PAGES = {"A": [[1.0, 0.0], [0.0, 1.0]], "B": [[0.6, 0.8], [0.8, 0.6]],
              "C": [[1.0, 0.0], [1.0, 0.0]], "Z": [[1.0, 0.0], [-1.0, 0.0]]}
REQUESTS = "query_id long, collection_name string, query_text string, " \
           "query_tokens array<array<float>>, k int, filter_document_id string, " \
           "filter_file_type string, issued_at timestamp"


def _requests(spark):
    return spark.createDataFrame(
        [(1, "c", "q", [[1.0, 0.0], [0.0, 1.0]], None, None, None, None)], REQUESTS)


def test_cosine_ranking_leaves_out_zero_vectors(spark):
    pooled = {k: np.mean(np.asarray(v), axis=0).tolist() for k, v in RANK_PAGES.items()}
    points = spark.createDataFrame(
        [(k, "c", v, (k, f"{k}.pdf", 1, 1, "pdf", 2, 2)) for k, v in pooled.items()], POINTS)
    got = [(r.point_id, round(r.score, 6), r.rank)
           for r in search.search_pages(points, _requests(spark)).orderBy("rank").collect()]
    # A and B both score 1 up to rounding of float32 cells; their order follows the exact doubles.
    assert {g[0] for g in got[:2]} == {"A", "B"} and [g[1:] for g in got] == [(1.0, 1), (1.0, 2), (0.707107, 3)]


def test_maxsim_ranking(spark):
    pages = spark.createDataFrame(
        [_page(i, v, doc=k) for i, (k, v) in enumerate(RANK_PAGES.items())], TOKENS)
    got = [(r.document_id, round(r.score, 6))
           for r in search.maxsim_search(pages, _requests(spark)).orderBy("rank").collect()]
    assert got == [("A", 2.0), ("B", 1.6), ("C", 1.0), ("Z", 1.0)]
    reranked = [(r.document_id, round(r.score, 6))
                for r in search.maxsim_rerank(pages, _requests(spark)).orderBy("rank").collect()]
    assert reranked == got


def test_suffix_rules(spark):
    names = ["A.PDF", "a.b.pdf", "a.tif", "a.pdf.txt", "noext", "x.JPEG", "y.webp"]
    df = spark.createDataFrame([(i, f"/in/{n}", n, None, None, b"x") for i, n in enumerate(names)],
                               UPLOADS)
    got = {r.filename: (r.file_type, r.status) for r in uploads.classify_files(df).collect()}
    assert got == {"A.PDF": ("pdf", None), "a.b.pdf": ("pdf", None), "a.tif": (None, 400),
                   "a.pdf.txt": (None, 400), "noext": (None, 400), "x.JPEG": ("image", None),
                   "y.webp": ("image", None)}
    stems = spark.createDataFrame([("a.b.pdf",), (".profile",), ("plain",)], "f string")
    assert [r.s for r in stems.select(F.expr("regexp_replace(f, '(?<=.)\\\\.[^.]+$', '')")
                                      .alias("s")).collect()] == ["a.b", ".profile", "plain"]


def test_ids_keep_supplied_values_and_are_stable(spark):
    df = spark.createDataFrame([(1, "/a", "a.pdf", None, "", b"x"), (2, "/b", "b.pdf", None, None, b"y"),
                                (3, "/c", "c.pdf", None, None, b"z")], UPLOADS)
    first = {r.upload_id: r.document_id for r in uploads.assign_ids(df, "r1").collect()}
    again = {r.upload_id: r.document_id for r in uploads.assign_ids(df, "r1").collect()}
    other = {r.upload_id: r.document_id for r in uploads.assign_ids(df, "r2").collect()}
    assert first[1] == "" and first == again
    assert first[2] != first[3] and first[2] != other[2]


def _specs(spark, dim=16):
    return spark.createDataFrame([("pages-main", dim, "COSINE")], SPECS)


def _uploads(spark):
    # Uploads made up for the tests, including a deliberately corrupt file (leading 0xFF byte).
    text = ("Seite " * 700).encode()     # about 4,200 characters: three pages
    rows = [(1, "/in/a.pdf", "a.pdf", None, "doc-a", text),
            (2, "/in/b.png", "b.png", None, None, b"tiny image"),
            (3, "/in/c.pdf", "c.pdf", None, None, b"\xffbroken"),
            (4, "/in/d.txt", "d.txt", None, None, b"text"),
            (1, "/in/a.pdf", "a.pdf", None, "doc-a", text)]      # a redelivery
    return spark.createDataFrame(rows, UPLOADS)


def test_ingest_outcomes_retries_and_reingest(spark, scratch):
    up, specs = _uploads(spark), _specs(spark)
    out = {r.upload_id: r for r in ingest.ingest(up, specs, scratch, "run-a").collect()}
    assert (out[1].status, out[1].total_pages, out[1].message) == (
        200, 3, "Successfully ingested PDF with 3 pages")
    assert (out[2].status, out[2].message) == (200, "Successfully ingested image")
    assert (out[3].status, out[3].stage) == (500, "render")
    assert (out[4].status, out[4].stage, out[4].file_type) == (400, "classify", None)
    coll = store.collection_url(scratch, "pages-main")
    assert store.read_points(spark, coll).count() == 4
    ingest.ingest(up, specs, scratch, "run-a")                    # a retry adds nothing
    assert store.read_points(spark, coll).count() == 4
    ingest.ingest(up, specs, scratch, "run-b")                    # a new run appends
    points = store.read_points(spark, coll)
    assert points.count() == 8
    listed = catalog.list_documents(points).where(F.col("document_id") == "doc-a").collect()
    assert len(listed) == 1 and listed[0].total_pages == 3


class _BrokenOnSecondPage(HashEncoder):
    """An encoder whose output for page 2 has the wrong width."""

    def encode_pages(self, df, page_col, out_col):
        good = super().encode_pages(df, page_col, out_col)
        return good.withColumn(out_col, F.when(F.col("pos") == 1, F.array(F.array(F.lit(1.0).cast("float"))))
                               .otherwise(F.col(out_col)))


def test_one_bad_page_rejects_the_whole_document(spark, scratch):
    up = _uploads(spark).where(F.col("upload_id") == 1)
    out = ingest.ingest(up, _specs(spark), scratch, "run-x", encoder=_BrokenOnSecondPage(dim=16)).collect()
    assert [(r.status, r.stage) for r in out] == [(500, "store")]
    assert store.read_points(spark, store.collection_url(scratch, "pages-main")).count() == 0
    rejects = store.read_batches(spark, os.path.join(scratch, "rejects"))
    assert rejects.count() == 1


def test_receipt_uses_last_page_and_summary_first_page(spark):
    four = [[0.1] * 3] * 4
    five = [[0.2] * 3] * 5
    df = spark.createDataFrame([_page(1, four, page=1, total=2), _page(2, five, page=2, total=2)], TOKENS)
    assert catalog.ingest_receipts(df).first().tokens_per_page == 5
    s = catalog.embedding_summary(df).first()
    assert (s.first_shape, s.reported_tokens, s.total_tokens) == ([4, 3], 8, 9)


def test_delete_lifecycle_down_to_an_empty_collection(spark):
    pts = spark.createDataFrame(
        [("p1", "pages-main", [1.0, 0.0], ("d1", "a.pdf", 1, 2, "pdf", 1, 2)),
         ("p2", "pages-main", [0.0, 1.0], ("d1", "a.pdf", 2, 2, "pdf", 1, 2)),
         ("p3", "pages-main", [0.5, 0.5], None)], POINTS)
    specs = spark.createDataFrame([("pages-main", 2, "COSINE")], SPECS)
    reqs = "request_id long, collection_name string, document_id string"
    unknown = spark.createDataFrame([(1, "pages-main", "nope")], reqs)
    assert collection.delete_documents(pts, unknown).count() == 3
    gone = collection.delete_documents(pts, spark.createDataFrame([(2, "pages-main", "d1")], reqs))
    assert [r.point_id for r in gone.collect()] == ["p3"]
    assert catalog.list_documents(gone).count() == 0
    stats = catalog.collection_stats(gone.where(F.col("payload").isNotNull()), specs).first()
    assert (stats.total_vectors, stats.vector_dimension) == (0, 2)


def test_listing_has_no_cap_but_the_capped_listing_does(spark):
    rows = spark.range(10_001).select(
        F.format_string("p%05d", "id").alias("point_id"), F.lit("pages-main").alias("collection_name"),
        F.array(F.lit(1.0).cast("float")).alias("vector"),
        F.struct(F.format_string("d%05d", "id").alias("document_id"), F.lit("f.pdf").alias("filename"),
                 F.lit(1).alias("page_number"), F.lit(1).alias("total_pages"),
                 F.lit("pdf").alias("file_type"), F.lit(1).alias("tokens_per_page"),
                 F.lit(1).alias("embedding_dimension")).alias("payload"))
    assert catalog.list_documents(rows).count() == 10_001
    assert catalog.list_documents_capped(rows).count() == 10_000
    page = catalog.scan_points(rows, limit=3, after="p00005").collect()
    assert [r.point_id for r in page] == ["p00006", "p00007", "p00008"]


def test_python_encoder_path_matches_the_jvm_path(spark):
    df = spark.createDataFrame([(1, "/in/a.pdf", "a.pdf", None, None, ("ab" * 1500).encode())], UPLOADS)
    pages = explode_pages(df)
    jvm = {r.page_number: r.tokens for r in embed_pages(pages).collect()}
    enc = HashEncoder(dim=16)
    py = {r.page_number: r.tokens for r in encode_with_python(pages, lambda: enc).collect()}
    assert py == jvm and len(py) == 2


def test_listing_reads_no_vectors_and_pooling_adds_no_shuffle(spark, sf001):
    from pagevec.sources.tables import read_table
    plan = catalog.list_documents(read_table(spark, sf001, "page_vectors"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "vector" not in plan.split("ReadSchema:")[1].split("\n")[0]
    pooled = vectors.mean_pool(read_table(spark, sf001, "page_tokens"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Exchange" not in pooled


def test_lowest_points_sees_past_many_copies(spark):
    rows = [("a", "pages-main", [1.0], ("d1", "f.pdf", 1, 1, "pdf", 1, 1))] * 300 + \
           [("b", "pages-main", [1.0], ("d2", "f.pdf", 1, 1, "pdf", 1, 1)),
            ("c", "pages-main", [1.0], ("d3", "f.pdf", 1, 1, "pdf", 1, 1))]
    pts = spark.createDataFrame(rows, POINTS)
    assert [r.point_id for r in catalog.scan_points(pts, limit=2).collect()] == ["a", "b"]
    assert [r.document_id for r in catalog.list_documents_capped(pts, cap=2).orderBy("document_id")
            .collect()] == ["d1", "d2"]


def test_python_encoder_ingest_matches_and_encodes_each_page_once(spark, scratch):
    from pagevec.operators.pages import PythonPageEncoder
    up, specs = _uploads(spark), _specs(spark)
    counter = spark.sparkContext.accumulator(0)
    enc = PythonPageEncoder(lambda: HashEncoder(dim=16), batch_size=2, counter=counter)
    py = ingest.ingest(up, specs, os.path.join(scratch, "py"), "run-p", encoder=enc)
    jvm = ingest.ingest(up, specs, os.path.join(scratch, "jvm"), "run-p")
    assert sorted(map(tuple, py.collect())) == sorted(map(tuple, jvm.collect()))
    py_points = store.read_points(spark, store.collection_url(os.path.join(scratch, "py"), "pages-main"))
    jvm_points = store.read_points(spark, store.collection_url(os.path.join(scratch, "jvm"), "pages-main"))
    assert sorted(map(tuple, py_points.select("point_id", "vector").collect())) == \
        sorted(map(tuple, jvm_points.select("point_id", "vector").collect()))
    assert counter.value == py_points.count()


def test_read_uploads_from_any_named_bytes(spark):
    df = spark.createDataFrame([("x.pdf", b"abc"), ("x.pdf", b"abc"), ("y.png", b"")],
                               "name string, bytes binary")
    out = uploads.read_uploads(df, filename="name", content="bytes", document_id=None, path=None,
                               upload_id=None).collect()
    assert sorted((r.filename, r.length, r.document_id) for r in out) == [("x.pdf", 3, None), ("y.png", 0, None)]


def test_spreading_pages_changes_nothing_but_placement(spark, scratch):
    up, specs = _uploads(spark), _specs(spark)
    a = ingest.ingest(up, specs, os.path.join(scratch, "a"), "run-s")
    b = ingest.ingest(up, specs, os.path.join(scratch, "b"), "run-s", spread_pages=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_clean_and_quarantine_split_every_page_once(spark, sf001):
    from pagevec.sources.tables import read_table
    pages = read_table(spark, sf001, "page_tokens")
    clean, quarantine = vectors.validate_page_tokens(pages)
    c = {r.page_id for r in clean.select("page_id").collect()}
    q = {r.page_id for r in quarantine.select("page_id").collect()}
    assert not (c & q) and c | q == {r.page_id for r in pages.select("page_id").collect()}
    assert {r.reason for r in quarantine.collect()} <= {
        "null", "empty", "ragged", "dimension", "non_finite", "duplicate"}


def test_lifecycle_ingest_list_stats_delete(spark, scratch):
    from pagevec.streaming.deletes import current_version
    up, specs = _uploads(spark), _specs(spark)
    ingest.ingest(up, specs, scratch, "life")
    coll = store.collection_url(scratch, "pages-main")
    points = store.read_points(spark, coll)
    docs = {r.document_id: r.total_pages for r in catalog.list_documents(points).collect()}
    assert len(docs) == 2 and docs["doc-a"] == 3
    assert catalog.collection_stats(points, specs).first().total_vectors == 4
    reqs = "collection_name string, document_id string, request_id long"
    store.add_tombstones(spark.createDataFrame([("pages-main", "unknown", 1)], reqs), coll, "t1")
    assert current_version(points, coll).count() == 4
    store.add_tombstones(spark.createDataFrame([("pages-main", "doc-a", 2)], reqs), coll, "t2")
    left = current_version(points, coll)
    assert {r.document_id for r in catalog.list_documents(left).collect()} == set(docs) - {"doc-a"}
    last = [d for d in docs if d != "doc-a"][0]
    store.add_tombstones(spark.createDataFrame([("pages-main", last, 3)], reqs), coll, "t3")
    empty = current_version(points, coll)
    assert catalog.list_documents(empty).count() == 0
    stats = catalog.collection_stats(empty, specs).first()
    assert (stats.total_vectors, stats.vector_dimension, stats.distance_metric) == (0, 16, "COSINE")


def test_python_renderer_and_encoder_ingest_like_the_jvm_stand_ins(spark, scratch):
    from pagevec.operators.pages import PythonPageEncoder, PythonRenderer, TextRenderer, npy_image

    class _Codec:
        """Decodes the stand-in rasters (PDF pages as .npy, images as raw bytes)."""

        def __call__(self, payload):
            return npy_image(payload) if payload[:6] == b"\x93NUMPY" else np.frombuffer(
                payload, dtype=np.uint8).reshape(1, -1, 1).repeat(3, axis=2)

    up, specs = _uploads(spark), _specs(spark)
    enc = PythonPageEncoder(lambda: HashEncoder(dim=16), to_image=_Codec())
    py = ingest.ingest(up, specs, os.path.join(scratch, "py"), "run-r",
                       renderer=PythonRenderer(TextRenderer()), encoder=enc)
    jvm = ingest.ingest(up, specs, os.path.join(scratch, "jvm"), "run-r")
    # A Python library's own error text is the message of a file it refuses.
    same = [c for c in py.columns if c != "message"]
    assert sorted(map(tuple, py.select(same).collect())) == sorted(map(tuple, jvm.select(same).collect()))
    assert all(r.message.startswith("Successfully") == (r.status == 200) for r in py.collect())

    def stored(root):
        pts = store.read_points(spark, store.collection_url(os.path.join(scratch, root), "pages-main"))
        return sorted(map(tuple, pts.select("point_id", "vector").collect()))

    assert stored("py") == stored("jvm") and len(stored("py")) == 4


def test_days_are_utc_days_in_any_session_time_zone(spark, sf001):
    from pagevec.sources.tables import read_table
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        shifted = sorted(map(tuple, uploads.ingest_volume_by_day(read_table(spark, sf001, "uploads")).collect()))
        daily = sorted(map(tuple, catalog.encoder_daily_volume(read_table(spark, sf001, "page_tokens")).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert shifted == sorted(map(tuple, uploads.ingest_volume_by_day(read_table(spark, sf001, "uploads")).collect()))
    assert daily == sorted(map(tuple, catalog.encoder_daily_volume(read_table(spark, sf001, "page_tokens")).collect()))


def test_python_rendering_matches_the_jvm_pages(spark):
    from pagevec.operators.pages import TextRenderer, render_with_python
    up = _uploads(spark)
    cols = ["upload_id", "page_number", "total_pages", "width", "height", "data"]
    py = render_with_python(up, TextRenderer())
    good = sorted(map(tuple, py.where("page_number IS NOT NULL").select(*cols).collect()))
    assert good == sorted(map(tuple, explode_pages(up).select(*cols).collect()))
    failed = py.where("page_number IS NULL").collect()
    assert [r.upload_id for r in failed] == [3] and failed[0].detail


def test_conflicting_metadata_lists_the_disagreeing_values(spark):
    pts = spark.createDataFrame(
        [("p1", "pages-main", [1.0], ("d1", "scan.pdf", 1, 3, "pdf", 1, 1)),
         ("p2", "pages-main", [1.0], ("d1", "document.pdf", 2, 4, "pdf", 1, 1)),
         ("p3", "pages-main", [1.0], ("d2", "a.pdf", 1, 2, "pdf", 1, 1)),
         ("p4", "pages-main", [1.0], ("d2", "a.pdf", 2, 2, "pdf", 1, 1)),
         ("p5", "pages-mini", [1.0], ("d3", "x.pdf", 1, 1, "pdf", 1, 1)),
         ("p6", "pages-mini", [1.0], ("d3", "y.pdf", 1, 1, "pdf", 1, 1))], POINTS)
    got = [tuple(r) for r in catalog.conflicting_document_metadata(pts).collect()]
    assert got == [("d1", ["document.pdf", "scan.pdf"], [3, 4], 2)]


def test_created_collection_carries_its_spec(spark, scratch):
    specs = spark.createDataFrame([("pages-main", 128, "COSINE")], SPECS)
    out = {r.collection_name: r.action for r in collection.ensure_collection(
        spark, specs, [("pages-main", 128, "COSINE"), ("pages-new", 64, "COSINE")], scratch).collect()}
    assert out == {"pages-main": "exists", "pages-new": "created"}
    created = store.read_written(spark, os.path.join(scratch, "pages-new", "batch=init"))
    meta = created.schema["vector"].metadata
    assert (meta["vector_dimension"], meta["distance_metric"]) == (64, "COSINE")
    assert store.read_points(spark, store.collection_url(scratch, "pages-new")).count() == 0
    assert not os.path.exists(os.path.join(scratch, "pages-main"))


def test_scroll_over_many_ranges(spark):
    """Pages go on across ranges, copies are one point, and a missing payload still has its place."""
    rows = [(f"p{i:03d}", "pages-main", None, None if i == 7 else ("d", "f", i, 1, "pdf", 1, 1)) for i in range(95)]
    rows += rows[:20] + [("p000x", "pages-other", None, None)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = catalog.scroll_points(spark.createDataFrame(rows, POINTS).repartition(4)).orderBy("point_id").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.page, r.after, r.point_id, r.page_number) for r in got] == [
        (i // 10 + 1, f"p{i // 10 * 10 - 1:03d}" if i > 9 else None, f"p{i:03d}", None if i == 7 else i) for i in range(95)]


def test_page_facts_are_taken_in_bounded_slices():
    """Slices hold whole matrices up to the limit; nulls, empty and larger matrices keep their places."""
    from pagevec.functions.matrices import cell_slices
    small, large = [[1.0, 2.0], [3.0, 6.0]], [[1.0] * 5] * 4
    rows = [small, None, small, small, [], large, small, [[]], None]
    tokens = pa.array([small, *rows], pa.list_(pa.list_(pa.float32()))).slice(1)
    parts = list(cell_slices(tokens, 8))
    assert [rows[s:s + n] for s, n in parts] == [rows[:3], rows[3:5], [large], rows[6:]]
    whole = {k: v.to_pylist() for k, v in page_facts(tokens).items()}
    assert whole == {k: [x for s, n in parts for x in page_facts(tokens.slice(s, n))[k].to_pylist()] for k in whole}
