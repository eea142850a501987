"""Page jobs: render files into pages, decode images, encode pages into tokens.

The renderer, decoder and encoder are injected. Each has two faces:

* a Column face (``page_bytes`` / ``encode_pages``) that Spark evaluates in
  the JVM, used by the text stand-ins below; and
* a Python face (``render`` / ``decode`` / ``encode``) for real libraries,
  run on executors through Arrow batches, page by page, with the model
  built once per Python worker.

The stand-ins make the jobs testable without a PDF renderer or a model:
uploads carry UTF-8 text, a "page" is a run of code points, and the encoder
derives token cells from MD5 digests. Their vectors carry no meaning.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagevec.functions import files as fl
from pagevec.functions.tokens import let
from pagevec.session import ship_library
from pagevec.operators.common import distinct_by_key
from pagevec.operators.uploads import DISTINCT_UPLOADS_SQL, FILE_TYPE_SQL
from pagevec.sources.tables import read_table

def raster_from_bytes(b: Column) -> Column:
    """A 1 × n RGB raster: each byte repeated in the three channels."""
    return F.unhex(F.regexp_replace(F.hex(b), "(..)", "$1$1$1"))


def channel0(data: Column) -> Column:
    """The first channel of an interleaved RGB raster, as bytes."""
    return F.unhex(F.regexp_replace(F.hex(data), "(..)....", "$1"))


class TextRenderer:
    """Stand-in PDF renderer for text uploads.

    The bytes must be non-empty, strictly valid UTF-8; the text is cut into
    consecutive pages of ``chars_per_page`` code points, the last shorter.
    """

    def __init__(self, chars_per_page: int = 2000):
        self.chars_per_page = chars_per_page

    def page_bytes(self, content: Column) -> Column:
        """``array<binary>`` of page payloads; null when the file cannot render."""
        size = self.chars_per_page
        text = fl.utf8_text(content)
        pages = F.ceil(F.char_length(text) / F.lit(size)).cast("int")
        return F.when(text.isNotNull(), F.transform(
            F.sequence(F.lit(0), pages - 1),
            lambda i: F.encode(text.substr(i * size + 1, F.lit(size)), "UTF-8")))

    def render(self, content: bytes, dpi: int = 200) -> list[np.ndarray]:
        text = content.decode("utf-8", errors="strict")
        if not text:
            raise ValueError("empty file")
        size = self.chars_per_page
        return [_raster(text[i:i + size].encode("utf-8")) for i in range(0, len(text), size)]


class TextDecoder:
    """Stand-in image decoder: the whole UTF-8 text is one page."""

    def page_bytes(self, content: Column) -> Column:
        return F.when(fl.is_decodable(content), F.array(content))

    def decode(self, content: bytes) -> np.ndarray:
        if not content:
            raise ValueError("empty file")
        content.decode("utf-8", errors="strict")
        return _raster(content)


def _raster(b: bytes) -> np.ndarray:
    row = np.frombuffer(b, dtype=np.uint8)
    return np.repeat(row[:, None], 3, axis=1)[None, :, :]


class HashEncoder:
    """Stand-in encoder: deterministic token cells from MD5 digests.

    A page of bytes ``b`` gives ``T = 4 + len(b) % 3`` rows of ``dim`` cells;
    with ``h = md5_hex(b)``, cell (t, d) is
    ``(int(md5_hex(f"{h}:{t}:{d}")[:8], 16) % 2001 - 1000) / 1024``, which is
    exact in float32, so sums do not depend on order.
    """

    def __init__(self, dim: int = 16, encoder_id: str = "hash-standin"):
        self.dim = dim
        self.encoder_id = encoder_id

    def tokens(self, page: Column) -> Column:
        """``array<array<float>>`` for a column of page bytes (null stays null)."""
        dim = self.dim

        def matrix(k: Column) -> Column:
            rows = F.lit(4) + k["n"] % 3

            def cell(t: Column, d: Column) -> Column:
                key = F.concat(k["h"], F.lit(":"), t.cast("string"), F.lit(":"), d.cast("string"))
                v = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
                return ((v % 2001 - 1000) / F.lit(1024.0)).cast("float")

            return F.transform(F.sequence(F.lit(0), rows - 1),
                               lambda t: F.transform(F.sequence(F.lit(0), F.lit(dim - 1)),
                                                     lambda d: cell(t, d)))

        key = F.struct(F.md5(page).alias("h"), F.octet_length(page).alias("n"))
        return F.when(page.isNotNull(), let(key, matrix))

    def encode_pages(self, df: DataFrame, page_col: str, out_col: str) -> DataFrame:
        return df.withColumn(out_col, self.tokens(F.col(page_col)))

    def encode(self, images: list[np.ndarray]) -> list[np.ndarray]:
        """Python face: channel 0 of each RGB raster, row-major, as the bytes."""
        out = []
        for img in images:
            b = np.ascontiguousarray(img[..., 0]).tobytes()
            h = hashlib.md5(b).hexdigest()
            rows = 4 + len(b) % 3
            m = np.empty((rows, self.dim), dtype=np.float32)
            for t in range(rows):
                for d in range(self.dim):
                    v = int(hashlib.md5(f"{h}:{t}:{d}".encode()).hexdigest()[:8], 16)
                    m[t, d] = (v % 2001 - 1000) / 1024
            out.append(m)
        return out


# ---------------------------------------------------------------- JVM jobs
def _in_scope(uploads: DataFrame, types: tuple[str, ...]) -> DataFrame:
    u = uploads.select("upload_id", "filename", "content")
    return distinct_by_key(
        u.where(fl.file_type("filename").isin(*types)), "upload_id")


def explode_pages(uploads: DataFrame, renderer: TextRenderer | None = None,
                  dpi: int = 200) -> DataFrame:
    """One RGB page image per PDF page, numbered from 1, with the page count.

    Files the renderer refuses give no rows; see ``route_rejects``.
    """
    renderer = renderer or TextRenderer()
    pdfs = _in_scope(uploads, ("pdf",)).select(
        "upload_id", renderer.page_bytes(F.col("content")).alias("pages"))
    pages = pdfs.select("upload_id", F.array_size("pages").alias("total_pages"),
                        F.posexplode("pages").alias("pos", "b"))
    return pages.select("upload_id", (F.col("pos") + 1).alias("page_number"), "total_pages",
                        F.octet_length("b").alias("width"), F.lit(1).alias("height"),
                        raster_from_bytes(F.col("b")).alias("data"))


def load_images(uploads: DataFrame, decoder: TextDecoder | PythonPages | None = None) -> DataFrame:
    """Each image upload as page 1 of 1 in RGB; undecodable files give no row."""
    if isinstance(decoder, PythonPages):
        return read_rasters(uploads, decoder).where("detail is null").drop("detail")
    decoder = decoder or TextDecoder()
    imgs = _in_scope(uploads, ("image",)).select(
        "upload_id", F.get(decoder.page_bytes(F.col("content")), 0).alias("b"))
    return (imgs.where(F.col("b").isNotNull())
            .select("upload_id", F.lit(1).alias("page_number"), F.lit(1).alias("total_pages"),
                    F.octet_length("b").alias("width"), F.lit(1).alias("height"),
                    raster_from_bytes(F.col("b")).alias("data")))


def embed_pages(page_images: DataFrame, encoder: HashEncoder | None = None) -> DataFrame:
    """A token matrix per page image, computed once per page."""
    encoder = encoder or HashEncoder()
    pages = page_images.select("upload_id", "page_number", channel0(F.col("data")).alias("b"))
    return encoder.encode_pages(pages, "b", "tokens").select("upload_id", "page_number", "tokens")


# ---------------------------------------------------------------- Python path
_ENCODERS: dict[str, object] = {}


def worker_encoder(key: str, factory: Callable[[], object]):
    """The encoder of this Python worker, built by the first task that asks for it."""
    if key not in _ENCODERS:
        _ENCODERS[key] = factory()
    return _ENCODERS[key]


def encode_with_python(page_images: DataFrame, encoder_factory: Callable[[], object],
                       batch_size: int = 8) -> DataFrame:
    """Encode page images with a Python encoder on the executors.

    ``encoder_factory()`` must return an object with ``encode(images)`` that
    maps a list of H × W × 3 uint8 arrays to float32 T × D matrices. The
    encoder is built once per Python worker and fed ``batch_size`` pages at
    a time; a factory that fails fails the job.
    """
    key = uuid.uuid4().hex
    ship_library(page_images.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        enc = worker_encoder(key, encoder_factory)
        for pdf in batches:
            out = []
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size]
                images = [np.frombuffer(d, dtype=np.uint8).reshape(h, w, 3)
                          for d, h, w in zip(chunk["data"], chunk["height"], chunk["width"])]
                mats = enc.encode(images)
                out.append(pd.DataFrame({
                    "upload_id": chunk["upload_id"].to_numpy(),
                    "page_number": chunk["page_number"].to_numpy(),
                    "tokens": [[row.astype(np.float32).tolist() for row in m] for m in mats]}))
            if out:
                yield pd.concat(out, ignore_index=True)

    return (page_images.select("upload_id", "page_number", "width", "height", "data")
            .mapInPandas(run, "upload_id long, page_number int, tokens array<array<float>>"))


def byte_raster(page: bytes) -> np.ndarray:
    """The stand-in page image: a 1 × n RGB raster of the page's bytes."""
    return _raster(page)


def npy_image(page: bytes) -> np.ndarray:
    """A page payload written by ``PythonRenderer`` or ``PythonDecoder``: an ``.npy`` RGB array."""
    return np.load(io.BytesIO(page), allow_pickle=False)


def page_image(page: bytes) -> np.ndarray:
    """A page payload of either kind: an ``.npy`` array, or the stand-in's bytes as a raster."""
    return npy_image(page) if page[:6] == b"\x93NUMPY" else byte_raster(page)


class PythonPages:
    """Files of one type turned into page images by a Python library, on the executors.

    ``load(content)`` returns the rasters (H × W × 3 uint8) of one file, as a
    list or as a sequence that makes each page when it is asked for. Every page
    leaves at once as a row of its own, as ``.npy`` bytes. A file that ``load``
    fails on is left without pages, with the error's text.
    """

    def __init__(self, file_type: str, load: Callable[[bytes], Sequence[np.ndarray]]):
        self.file_type = file_type
        self.load = load

    def read_pages(self, files: DataFrame, content: str) -> DataFrame:
        """``files`` (file_type, the column ``content`` with the bytes, total_pages int, pos int, page_bytes,
        error and any other columns) with each file of this type replaced by its pages."""
        ship_library(files.sparkSession)
        file_type, load = self.file_type, self.load

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mine = np.array([t == file_type for t in batch.column("file_type").to_pylist()], bool)
                if not mine.all():
                    yield batch.filter(pa.array(~mine))
                for row in np.nonzero(mine)[0]:
                    yield from file_pages(batch.slice(int(row), 1), content, load)

        return files.mapInArrow(run, files.schema)


def file_pages(file: pa.RecordBatch, content: str,
               load: Callable[[bytes], Sequence[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The rows of one file's pages, or one row with the error."""
    def row(**values) -> pa.RecordBatch:
        values = {content: None, "total_pages": None, "pos": None, "page_bytes": None, "error": None} | values
        return pa.RecordBatch.from_arrays(
            [pa.array([values[f.name]], f.type) if f.name in values else file.column(f.name) for f in file.schema],
            schema=file.schema)

    try:
        images = load(file.column(content)[0].as_py() or b"")
        if not len(images):
            raise ValueError("no pages")
        for at in range(len(images)):
            payload = io.BytesIO()
            np.save(payload, np.ascontiguousarray(images[at], dtype=np.uint8), allow_pickle=False)
            yield row(total_pages=len(images), pos=at, page_bytes=payload.getvalue())
    except Exception as exc:  # The file is rejected, the others go on.
        yield row(error=str(exc) or type(exc).__name__)


class PythonRenderer(PythonPages):
    """PDF pages from a Python renderer whose ``render(content, dpi)`` returns the rasters."""

    def __init__(self, renderer, dpi: int = 200):
        super().__init__("pdf", lambda content: renderer.render(content, dpi))


class PythonDecoder(PythonPages):
    """Images from a Python codec whose ``decode(content)`` returns one raster."""

    def __init__(self, decoder):
        super().__init__("image", lambda content: [decoder.decode(content)])


class PythonPageEncoder:
    """Give a Python encoder the ``encode_pages`` face used by the ingest plan.

    ``encoder_factory()`` builds the encoder once per Python worker; one that
    fails fails the job. Its ``encode(images)`` maps RGB arrays to float32
    T × D matrices. Page payloads become images through ``to_image``. Pages go
    through in batches of ``batch_size``; every other column passes through
    untouched. If a batch fails, its pages are tried one by one, and a page that
    fails has no matrix, and the error's text in the column ``error`` if there
    is one. ``counter``, a Spark accumulator, if given, counts encoded pages.
    """

    def __init__(self, encoder_factory: Callable[[], object], batch_size: int = 8,
                 to_image: Callable[[bytes], np.ndarray] = page_image, counter=None):
        self.encoder_factory = encoder_factory
        self.batch_size = batch_size
        self.to_image = to_image
        self.counter = counter
        self.key = uuid.uuid4().hex

    def encode_pages(self, df: DataFrame, page_col: str, out_col: str) -> DataFrame:
        ship_library(df.sparkSession)
        key, factory, size, to_image, counter = (self.key, self.encoder_factory, self.batch_size,
                                                 self.to_image, self.counter)
        fields = [f for f in df.schema.fields if f.name != out_col]
        names = [f.name for f in fields]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            enc = worker_encoder(key, factory)
            for batch in batches:
                pages = batch.column(page_col).to_pylist()
                matrices, errors = encode_each(enc, pages, to_image, size)
                if counter is not None:
                    counter.add(sum(m is not None for m in matrices))
                columns = {n: batch.column(n) for n in names}
                if "error" in columns:
                    columns["error"] = pa.array([new or old for new, old in zip(errors, columns["error"].to_pylist())],
                                                pa.string())
                columns[out_col] = pa.array(matrices, pa.list_(pa.list_(pa.float32())))
                yield pa.RecordBatch.from_pydict(columns)

        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        return df.mapInArrow(run, f"{ddl}, `{out_col}` array<array<float>>")


def encode_each(encoder, pages: list[bytes | None], to_image: Callable[[bytes], np.ndarray],
                size: int) -> tuple[list, list]:
    """Each page's matrix and error; both None for a page without a payload."""
    matrices, errors = [None] * len(pages), [None] * len(pages)

    def encode(some: list[int]) -> None:
        for i, m in zip(some, encoder.encode([to_image(pages[i]) for i in some]), strict=True):
            matrices[i] = np.asarray(m, dtype=np.float32).tolist()

    todo = [i for i, page in enumerate(pages) if page is not None]
    for start in range(0, len(todo), size):
        chunk = todo[start:start + size]
        try:
            encode(chunk)
        except Exception:  # One page may spoil the batch: find out which.
            for i in chunk:
                try:
                    encode([i])
                except Exception as exc:
                    matrices[i], errors[i] = None, str(exc) or type(exc).__name__
    return matrices, errors


def read_rasters(uploads: DataFrame, reader: PythonPages) -> DataFrame:
    """Page images of the uploads of ``reader``'s type, made on the executors.

    Every page leaves as soon as it is made, so a long PDF never sits whole in
    a batch. A file that fails has a row with the error in ``detail``
    and no page number.
    """
    ship_library(uploads.sparkSession)
    load = reader.load

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for files in batches:
            for upload, content in zip(files["upload_id"], files["content"]):
                row = dict.fromkeys(("page_number", "total_pages", "width", "height", "data", "detail"))
                try:
                    images = load(bytes(content or b""))
                    if not len(images):
                        raise ValueError("no pages")
                    for at in range(len(images)):
                        image = np.ascontiguousarray(images[at], dtype=np.uint8)
                        yield pd.DataFrame([{"upload_id": upload, **row, "page_number": at + 1,
                                             "total_pages": len(images), "width": image.shape[1],
                                             "height": image.shape[0], "data": image.tobytes()}])
                except Exception as exc:  # A bad file rejects only itself.
                    yield pd.DataFrame([{"upload_id": upload, **row, "detail": str(exc) or type(exc).__name__}])

    return (_in_scope(uploads, (reader.file_type,)).select("upload_id", "content")
            .mapInPandas(run, "upload_id long, page_number int, total_pages int, width int, height int, "
                              "data binary, detail string"))


def render_with_python(uploads: DataFrame, renderer, dpi: int = 200) -> DataFrame:
    """Render PDF uploads with a Python renderer, whose ``render(content, dpi)`` returns the rasters."""
    return read_rasters(uploads, PythonRenderer(renderer, dpi))


# ---------------------------------------------------------------- DuckDB SQL
# DuckDB: the stand-in renderer's pages of each decodable PDF upload.
TEXT_PAGES_SQL = f"""
    SELECT upload_id, txt, ceil(length(txt) / 2000)::INT AS total_pages,
           unnest(range(0, ceil(length(txt) / 2000)::INT)) AS i
    FROM (SELECT upload_id, TRY(decode(content)) AS txt
          FROM ({DISTINCT_UPLOADS_SQL}) WHERE {FILE_TYPE_SQL} = 'pdf' AND octet_length(content) > 0)
    WHERE txt IS NOT NULL"""

EXPLODE_PAGES_SQL = f"""
SELECT upload_id, (i + 1)::INT AS page_number, total_pages,
       strlen(substr(txt, i * 2000 + 1, 2000))::INT AS width, 1 AS height,
       unhex(regexp_replace(hex(encode(substr(txt, i * 2000 + 1, 2000))), '(..)', '\\1\\1\\1', 'g')) AS data
FROM ({TEXT_PAGES_SQL})"""

IMAGE_PAGES_SQL = f"""
    SELECT upload_id, TRY(decode(content)) AS txt
    FROM ({DISTINCT_UPLOADS_SQL}) WHERE {FILE_TYPE_SQL} = 'image' AND octet_length(content) > 0"""

LOAD_IMAGES_SQL = f"""
SELECT upload_id, 1 AS page_number, 1 AS total_pages, strlen(txt)::INT AS width, 1 AS height,
       unhex(regexp_replace(hex(encode(txt)), '(..)', '\\1\\1\\1', 'g')) AS data
FROM ({IMAGE_PAGES_SQL}) WHERE txt IS NOT NULL"""


def hash_tokens_sql(text: str, dim: int) -> str:
    """DuckDB expression of the stand-in encoder over a page's text."""
    h = f"md5({text})"
    cell = (f"((('0x' || substr(md5({h} || ':' || t || ':' || d), 1, 8))::BIGINT % 2001 - 1000)"
            f" / 1024)::FLOAT")
    return (f"list_transform(range(4 + strlen({text}) % 3), lambda t: "
            f"list_transform(range({dim}), lambda d: {cell}))")


EMBED_PAGES_SQL = f"""
SELECT upload_id, (i + 1)::INT AS page_number, {hash_tokens_sql("substr(txt, i * 2000 + 1, 2000)", 16)} AS tokens
FROM ({TEXT_PAGES_SQL})
UNION ALL
SELECT upload_id, 1 AS page_number, {hash_tokens_sql("txt", 16)} AS tokens
FROM ({IMAGE_PAGES_SQL}) WHERE txt IS NOT NULL"""


# ---------------------------------------------------------------- jobs
def explode_pages_job(spark, tables_dir: str) -> DataFrame:
    """One RGB page image per PDF page, numbered from 1, with the page count. Reads ``uploads``
    from ``tables_dir``."""
    return explode_pages(read_table(spark, tables_dir, "uploads"))


def load_images_job(spark, tables_dir: str) -> DataFrame:
    """Each image upload as page 1 of 1 in RGB; undecodable files give no row. Reads
    ``uploads`` from ``tables_dir``."""
    return load_images(read_table(spark, tables_dir, "uploads"))


def embed_pages_job(spark, tables_dir: str) -> DataFrame:
    """A token matrix per page image, computed once per page. Reads ``uploads`` from
    ``tables_dir``."""
    uploads = read_table(spark, tables_dir, "uploads")
    pages = explode_pages(uploads).unionByName(load_images(uploads))
    return embed_pages(pages, HashEncoder(dim=16))
