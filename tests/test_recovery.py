"""Ingests that meet broken pages, real images, crashes and deletions."""

import glob
import os
import struct
import sys
import time
import zlib

import numpy as np
import pytest
from pyspark import cloudpickle

from pagevec.operators import catalog, uploads
from pagevec.operators.collection import compact_stored
from pagevec.operators.pages import PythonDecoder, PythonPageEncoder, PythonRenderer, load_images
from pagevec.plans import ingest
from pagevec.session import job_path
from pagevec.sources import store

UPLOADS = ("upload_id long, path string, filename string, content_type string, document_id string, "
           "received_at timestamp, content binary")
SPECS = "collection_name string, vector_dimension int, distance_metric string"

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Python workers don't import the tests.


def _png(width, height, pixel):
    """A small RGB picture of one colour."""
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress((b"\x00" + bytes(pixel) * width) * height)) + chunk(b"IEND", b""))


class _PngCodec:
    """Reads the pictures that ``_png`` makes."""

    def decode(self, content):
        if content[:4] != b"\x89PNG":
            raise ValueError("not a PNG file")
        width, height = struct.unpack(">II", content[16:24])
        size, = struct.unpack(">I", content[33:37])
        rows = np.frombuffer(zlib.decompress(content[41:41 + size]), np.uint8).reshape(height, 1 + 3 * width)
        return rows[:, 1:].reshape(height, width, 3)


class _LazyPages:
    """One page per letter; "!" is a page that can't be rendered."""

    def __init__(self, text):
        self.text = text

    def __len__(self):
        return len(self.text)

    def __getitem__(self, i):
        if self.text[i] == "!":
            raise ValueError(f"page {i + 1} is damaged")
        return np.full((1, 2, 3), ord(self.text[i]), np.uint8)


class _Renderer:
    def render(self, content, dpi):
        return _LazyPages(content.decode())


class _Encoder:
    """Fails on pages that hold an x."""

    def encode(self, images):
        if any((image == ord("x")).any() for image in images):
            raise RuntimeError("out of range: x")
        return [np.full((2, 4), image.mean(), np.float32) for image in images]


def _rows(spark, files):
    return spark.createDataFrame([(i, f"/in/{n}", n, None, f"d{i}", None, c) for i, (n, c) in enumerate(files, 1)],
                                 UPLOADS)


def test_real_images_are_stored_and_bad_pages_reject_only_their_file(spark, scratch):
    files = _rows(spark, [("a.png", _png(3, 2, (10, 20, 30))), ("b.png", b"made up, no picture"), ("c.pdf", b"abc"),
                          ("d.pdf", b"axc"), ("e.pdf", b"ab!"), ("f.pdf", b""), ("g.txt", b"text")])
    specs = spark.createDataFrame([("pages-main", 4, "COSINE")], SPECS)
    out = ingest.ingest(files, specs, scratch, "r", renderer=PythonRenderer(_Renderer()),
                        decoder=PythonDecoder(_PngCodec()), encoder=PythonPageEncoder(_Encoder))
    assert {r.upload_id: (r.status, r.stage, r.total_pages) for r in out.collect()} == {
        1: (200, None, 1), 2: (500, "decode", None), 3: (200, None, 3), 4: (500, "encode", None),
        5: (500, "render", None), 6: (500, "render", None), 7: (400, "classify", None)}
    detail = {r.upload_id: r.detail for r in store.read_batches(spark, os.path.join(scratch, "rejects")).collect()}
    assert detail == {2: "not a PNG file", 4: "out of range: x", 5: "page 3 is damaged", 6: "no pages",
                      7: "Unsupported file type"}
    points = store.read_points(spark, store.collection_url(scratch, "pages-main"))
    assert sorted((r.payload.document_id, r.payload.page_number, r.vector[0]) for r in points.collect()) == [
        ("d1", 1, 20.0), ("d3", 1, 97.0), ("d3", 2, 98.0), ("d3", 3, 99.0)]
    assert [(r.upload_id, r.width, r.height, bytes(r.data[:3])) for r in
            load_images(files, PythonDecoder(_PngCodec())).collect()] == [(1, 3, 2, bytes([10, 20, 30]))]


class _Numbered:
    """Its matrices tell the worker's process and which build of the encoder made them."""

    def __init__(self):
        self.build = int.from_bytes(os.urandom(2))

    def encode(self, images):
        return [np.array([[os.getpid(), self.build]], np.float32) for _ in images]


def test_a_worker_builds_its_encoder_once(spark):
    pages = spark.range(64).repartition(32).selectExpr("cast(cast(id as string) as binary) as page")
    rows = PythonPageEncoder(_Numbered).encode_pages(pages, "page", "tokens").collect()
    seen = {tuple(r.tokens[0]) for r in rows}
    assert len(rows) == 64 and len(seen) == len({worker for worker, _ in seen}) < 32


def test_an_encoder_that_cannot_be_built_fails_the_job(spark):
    def factory():
        raise OSError("no such model")
    with pytest.raises(Exception, match="no such model"):
        PythonPageEncoder(factory).encode_pages(spark.range(1).selectExpr("cast('a' as binary) as page"), "page",
                                                "tokens").collect()


def test_what_a_crashed_write_left_is_not_read(spark, scratch):
    path = os.path.join(scratch, "table")
    assert store.write_once(spark.range(5), path)
    assert not store.write_once(spark.range(9), path)
    for marker in glob.glob(path + "/**/_SUCCESS", recursive=True):
        os.replace(marker, os.path.join(scratch, "marker"))    # as if the job had died before its commit
    with pytest.raises(FileNotFoundError):
        store.read_written(spark, path)
    assert store.write_once(spark.range(5), path)
    assert store.read_written(spark, path).count() == 5


def test_deleted_documents_are_gone_until_they_are_ingested_again(spark, scratch):
    specs = spark.createDataFrame([("pages-main", 16, "COSINE")], SPECS)
    files = _rows(spark, [("a.pdf", b"one"), ("b.pdf", b"two")])
    home = store.collection_url(scratch, "pages-main")

    def listed():
        return sorted(r.document_id for r in catalog.list_documents(store.read_points(spark, home)).collect())

    ingest.ingest(files, specs, scratch, "r1")
    assert listed() == ["d1", "d2"]
    store.add_tombstones(spark.createDataFrame([("pages-main", "d1", 1), ("other", "d2", 2)],
                                               store.TOMBSTONE_SCHEMA), home, "t1")
    assert listed() == ["d2"]
    ingest.ingest(files.where("upload_id = 1"), specs, scratch, "r2")
    assert listed() == ["d1", "d2"]


def test_compaction_replaces_the_batches_that_readers_see(spark, scratch):
    specs = spark.createDataFrame([("pages-main", 16, "COSINE")], SPECS)
    files = _rows(spark, [("a.pdf", b"one"), ("b.pdf", b"two"), ("c.pdf", b"three")])
    home = store.collection_url(scratch, "pages-main")

    def delete(document_id):
        store.add_tombstones(spark.createDataFrame([("pages-main", document_id, 1)], store.TOMBSTONE_SCHEMA), home,
                             document_id)

    def stored():
        return sorted(r.payload.document_id for r in store.read_points(spark, home).collect())

    compact_stored(spark, home)                                            # nothing there yet
    ingest.ingest(files, specs, scratch, "r1")
    store.append_batch(store.read_points(spark, home), home, "replayed")   # every point twice
    delete("d1")
    assert stored() == ["d2", "d2", "d3", "d3"]
    compact_stored(spark, home)
    assert stored() == ["d2", "d3"]
    delete("d2")
    assert stored() == ["d3"]
    ingest.ingest(files.where("upload_id = 1"), specs, scratch, "r2")
    assert stored() == ["d1", "d3"]
    compact_stored(spark, home)
    assert stored() == ["d1", "d3"]
    newest = store.read_batches(spark, home, prefix="compacted-").schema["vector"].metadata
    assert newest == {"vector_dimension": 16, "distance_metric": "COSINE"}


def test_arrival_audit_takes_many_ranges(spark):
    rows = spark.range(3000).selectExpr("id as upload_id", "timestamp_seconds(if(id % 1000 = 7, 5, id + 10)) as received_at")
    late = uploads.out_of_order_uploads(rows.union(rows.where("upload_id % 500 = 7")), buckets=2000)
    assert sorted(r.upload_id for r in late.collect()) == [7, 1007, 2007]


def test_a_deletion_that_outlasts_a_compaction_stays_in_force(spark, scratch, monkeypatch):
    specs = spark.createDataFrame([("pages-main", 16, "COSINE")], SPECS)
    files, home = _rows(spark, [("a.pdf", b"one"), ("b.pdf", b"two")]), store.collection_url(scratch, "pages-main")
    ingest.ingest(files, specs, scratch, "r1")
    store.append_batch(store.read_points(spark, home), home, "replayed")
    stone = spark.createDataFrame([("pages-main", "d1", 1)], store.TOMBSTONE_SCHEMA)
    began = time.time_ns()                                                 # the deletion starts here ...
    compact_stored(spark, home)
    with monkeypatch.context() as patch:
        patch.setattr(store.time, "time_ns", lambda: began)
        store.add_tombstones(stone, home, "slow")                          # ... and is finished here
    assert [r.payload.document_id for r in store.read_points(spark, home).collect()] == ["d2"]
    compact_stored(spark, home)
    assert [r.payload.document_id for r in store.read_points(spark, home).collect()] == ["d2"]


def test_a_second_run_ingests_what_was_added(spark, scratch):
    """The job over a changed table reports every upload, and stores each once."""
    specs = spark.createDataFrame([("pages-main", 128, "COSINE")], SPECS)
    files = _rows(spark, [("a.pdf", b"one"), ("b.pdf", b"two"), ("c.txt", b"three")])
    specs.write.parquet(f"{scratch}/collection_specs.parquet")
    for ids, stored in (([1], {1}), ([1, 2, 3], {1, 2}), ([1, 2, 3], {1, 2}), ([2, 3], {2})):
        files.where(files.upload_id.isin(ids)).write.mode("overwrite").parquet(f"{scratch}/uploads.parquet")
        assert sorted(r.upload_id for r in ingest.ingest_uploads_job(spark, scratch).collect()) == ids
        assert {r.upload_id for r in ingest.ingest_pdf_uploads_job(spark, scratch).collect()} == stored
    root = job_path(spark, "ingest_uploads", scratch)
    assert store.read_points(spark, store.collection_url(root, "pages-main")).count() == 2
