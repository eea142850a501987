"""Token counts of texts, where no text is encoded twice.

Counts are kept in a cache: Parquet batches under a folder named by a digest of
the tokenizer, each row with a digest of the content and its count. A run joins
the digests of its texts to the cache, encodes one copy of each text that is
missing there, and appends their counts as a new batch. Another tokenizer, or
another version of its library, has another digest and so a cache of its own.
"""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagevec.operators.common import materialize
from pagevec.session import run_path, ship_library
from pagevec.sources.store import read_batches, write_once
from pagevec.sources.tables import read_table

#: Characters given to the tokenizer at a time.
SLICE_CHARS = 1_000_000
#: Up to this many missing digests (some 20 MB) are sent to the texts; with more, the texts move.
FEW_DIGESTS = 200_000
#: Texts with more tokens than this do not fit into a training context.
CONTEXT_TOKENS = 512

_COUNTS = "digest binary, n_tokens long"
_GAP = re.compile("[a-z] [a-z]")


def as_given(text: Column) -> Column:
    """The text itself; null counts as empty."""
    return F.coalesce(text, F.lit(""))


def tokenizer_digest(name: str, data: bytes) -> str:
    """Names a tokenizer by its file's content and the version of the library that reads it."""
    library = "sentencepiece" if name.endswith(".model") else "tokenizers"
    return hashlib.sha256(f"{library} {version(library)} ".encode() + data).hexdigest()


def load_counter(name: str, data: bytes) -> Callable[[list[str]], list[int]]:
    """Function from texts to their numbers of tokens, for a ``.json`` or ``.model`` tokenizer file.

    Nothing is added, cut off or padded; the strings of special tokens inside a
    text are treated as the library does by default.
    """
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=data)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core.
    from tokenizers import Tokenizer
    model = Tokenizer.from_buffer(data)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]


def can_be_cut(name: str, data: bytes) -> bool:
    """True if the tokenizer always starts a new token at a space between two letters."""
    if name.endswith(".model"):
        return False
    settings = json.loads(data)
    split = settings["pre_tokenizer"] or {}
    return (settings["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex", False)
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in settings["added_tokens"]))


def cut_text(text: str, size: int) -> Iterator[str]:
    """Parts of at least ``size`` characters, cut before a space between two letters."""
    start = 0
    while (gap := _GAP.search(text, start + size)) is not None:
        yield text[start:gap.start() + 1]
        start = gap.start() + 1
    yield text[start:]


def _slices(parts: Iterator[tuple[int, str]]) -> Iterator[list[tuple[int, str]]]:
    held, size = [], 0
    for row, part in parts:
        held.append((row, part))
        size += len(part)
        if size >= SLICE_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(texts: DataFrame, name: str, data: bytes) -> DataFrame:
    """(digest, n_tokens) for rows of (digest, text).

    The tokenizer's file travels with the job, so workers need no copy of it.
    It gets a bounded number of characters at a time; where its rules allow, a
    very long text is cut, so that its tokens are never held all at once.
    """
    shipped = texts.sparkSession.sparkContext.broadcast(data)
    cut = can_be_cut(name, data)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(name, shipped.value)
        for batch in batches:
            totals = [0] * len(batch)
            rows = enumerate(value.as_py() for value in batch.column("text"))
            parts = ((i, part) for i, text in rows for part in (cut_text(text, SLICE_CHARS) if cut else [text]))
            for held in _slices(parts):
                for (i, _), n in zip(held, count([part for _, part in held])):
                    totals[i] += n
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(totals, pa.int64())],
                                             names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, _COUNTS)


def cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(digest, n_tokens) of the finished batches; two runs at once may both have added a text."""
    return read_batches(spark, folder, _COUNTS).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str,
                 normalise: Callable[[Column], Column] = as_given) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, which has doc_id and text.

    ``tokenizer`` is a tokenizer file on the driver, ``cache`` a folder on
    shared storage. ``normalise`` is applied before texts are compared and
    encoded; it must not give null. ``n_bytes`` is the length of the text as
    given, in UTF-8. A null text counts as empty, and an empty one has no
    tokens. Rows without a doc_id and repeated rows are counted like others;
    an empty table gives an empty one. Other columns are ignored.

    Copies are merged where they are read, so one text that fills a third of
    the corpus moves once per task and is encoded once.
    """
    spark = docs.sparkSession
    ship_library(spark)
    with open(tokenizer, "rb") as file:
        data = file.read()
    folder = posixpath.join(cache, f"tokenizer={tokenizer_digest(tokenizer, data)}")
    content = normalise(F.col("text"))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    keyed = materialize(docs.select("doc_id", F.octet_length(as_given(F.col("text"))).cast("long").alias("n_bytes"),
                                    digest))
    missing = materialize(keyed.select("digest").distinct().join(cached_counts(spark, folder), "digest", "left_anti"))
    n_missing = missing.count()
    if n_missing:
        texts = docs.select(digest, content.alias("text"))
        if n_missing <= FEW_DIGESTS:
            texts = texts.join(F.broadcast(missing), "digest", "left_semi")
        once = texts.groupBy("digest").agg(F.first("text").alias("text")).join(missing, "digest", "left_semi")
        write_once(encode_texts(once, tokenizer, data), posixpath.join(folder, f"batch={uuid.uuid4().hex}"))
    return (keyed.join(cached_counts(spark, folder), "digest", "left")
            .select("doc_id", "n_bytes", "n_tokens"))


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None,
                          cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a training context.

    The tokenizer is a 50,000-token byte-level one in the folder that
    TOKENIZER_DIR names, unless given. Name a ``cache`` folder on shared storage
    to have later runs encode new texts only; without one, a run begins with an
    empty cache of its own.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = cache or run_path(spark, "token_counts")
    return (count_tokens(read_table(spark, tables_dir, "documents"), tokenizer, cache)
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))
