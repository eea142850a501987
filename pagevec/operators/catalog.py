"""Catalog, receipts, manifests and audit reports.

Every report first reduces each page or point to a few scalars in the scan's
stage, then groups. Matrices and vectors never enter a shuffle here, and all
aggregates are partial (map-side) so a hot document or collection is
combined before it moves.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagevec.functions import files as fl
from pagevec.functions import tokens as tk
from pagevec.functions.matrices import with_page_facts
from pagevec.operators.common import bounded_broadcast, latest_writes, materialize
from pagevec.sources.tables import PAYLOAD_FIELDS, read_table
from pagevec.operators.vectors import VALID_MATRIX_SQL

MAIN_COLLECTION = "pages-main"
LISTING_CAP = 10_000
SCROLL_PAGE = 10

# DuckDB: valid pages keeping the highest page_id per (run, document, page).
LATEST_VALID_PAGES_SQL = f"""
    SELECT * FROM page_tokens WHERE {VALID_MATRIX_SQL}
    QUALIFY page_id = max(page_id) OVER (PARTITION BY run_id, document_id, page_number)"""


# ---------------------------------------------------------------- listing
def _listable(points: DataFrame, collection: str) -> DataFrame:
    return points.where((F.col("collection_name") == collection)
                        & F.col("payload").isNotNull()
                        & F.col("payload.document_id").isNotNull())


def _first_point_per_document(points: DataFrame) -> DataFrame:
    first = F.min_by(F.struct(F.col("payload.filename").alias("filename"),
                              F.col("payload.total_pages").alias("total_pages"),
                              F.col("payload.embedding_dimension").alias("embedding_dimension")),
                     F.col("point_id"))
    return (points.groupBy(F.col("payload.document_id").alias("document_id"))
            .agg(first.alias("f"))
            .select("document_id", "f.filename", "f.total_pages", "f.embedding_dimension"))


def list_documents(page_vectors: DataFrame, collection: str = MAIN_COLLECTION) -> DataFrame:
    """One catalog entry per document id, over the whole collection.

    Fields come from the document's lowest point id, so the result does not
    depend on scan order. Vectors are never read.
    """
    return _first_point_per_document(_listable(page_vectors, collection))


LIST_DOCUMENTS_SQL = """
WITH p AS (SELECT point_id, payload FROM page_vectors
           WHERE collection_name = 'pages-main' AND payload IS NOT NULL AND payload.document_id IS NOT NULL),
m AS (SELECT payload.document_id AS document_id, min(point_id) AS first_id FROM p GROUP BY 1)
SELECT DISTINCT m.document_id, p.payload.filename AS filename, p.payload.total_pages AS total_pages,
       p.payload.embedding_dimension AS embedding_dimension
FROM m JOIN p ON p.point_id = m.first_id"""


def conflicting_document_metadata(page_vectors: DataFrame,
                                  collection: str = MAIN_COLLECTION) -> DataFrame:
    """Documents whose stored points disagree on file name or page count.

    These are the entries where the catalog has to choose (it takes the
    lowest point id); the distinct values are listed so the disagreement can
    be resolved. Sets are built with partial aggregates and hold only the
    distinct values, however many points a document has.
    """
    pts = _listable(page_vectors, collection)
    return (pts.groupBy(F.col("payload.document_id").alias("document_id"))
            .agg(F.array_sort(F.collect_set("payload.filename")).alias("filenames"),
                 F.array_sort(F.collect_set("payload.total_pages")).alias("page_counts"),
                 F.count_distinct("point_id").alias("points"))
            .where((F.array_size("filenames") > 1) | (F.array_size("page_counts") > 1)))


CONFLICTING_DOCUMENT_METADATA_SQL = """
WITH p AS (SELECT point_id, payload FROM page_vectors
           WHERE collection_name = 'pages-main' AND payload IS NOT NULL AND payload.document_id IS NOT NULL),
d AS (SELECT payload.document_id AS document_id,
             list_sort(list(DISTINCT payload.filename) FILTER (WHERE payload.filename IS NOT NULL)) AS filenames,
             list_sort(list(DISTINCT payload.total_pages) FILTER (WHERE payload.total_pages IS NOT NULL))
               AS page_counts,
             count(DISTINCT point_id)::BIGINT AS points
      FROM p GROUP BY 1)
SELECT * FROM d WHERE len(filenames) > 1 OR len(page_counts) > 1"""


def lowest_points(points: DataFrame, limit: int, after: str | None = None) -> DataFrame:
    """The ``limit`` lowest distinct point ids (binary text order) above ``after``.

    A distributed top-m (each task keeps its lowest m rows, one merge of at
    most m per task) is taken with a margin for replayed copies; one small
    aggregate checks that the m rows hold ``limit`` distinct ids or are all
    there is, and m doubles otherwise. The result is exact, and no task ever
    holds more than m rows of the collection.
    """
    if after is not None:
        points = points.where(F.col("point_id") > F.lit(after))
    m = limit + max(100, limit // 10)
    while True:
        top = points.orderBy("point_id").limit(m)
        seen = top.agg(F.count("*").alias("rows"), F.count_distinct("point_id").alias("ids")).first()
        if seen["ids"] >= limit or seen["rows"] < m:
            break
        m *= 2
    return top.dropDuplicates(["point_id"]).orderBy("point_id").limit(limit)


def scan_points(page_vectors: DataFrame, collection: str = MAIN_COLLECTION,
                limit: int = LISTING_CAP, after: str | None = None,
                with_vectors: bool = False) -> DataFrame:
    """One page of a scroll: point ids above ``after`` in ascending order."""
    cols = [F.col("point_id")]
    if with_vectors:
        cols.append(F.col("vector"))
    cols += [F.col(f"payload.{f}").alias(f) for f in
             ("document_id", "filename", "page_number", "total_pages", "file_type",
              "tokens_per_page", "embedding_dimension")]
    pts = page_vectors.where(F.col("collection_name") == collection).select(*cols)
    return lowest_points(pts, limit, after).orderBy("point_id")


SCAN_POINTS_SQL = """
SELECT DISTINCT point_id, payload.document_id AS document_id, payload.filename AS filename,
       payload.page_number AS page_number, payload.total_pages AS total_pages,
       payload.file_type AS file_type, payload.tokens_per_page AS tokens_per_page,
       payload.embedding_dimension AS embedding_dimension
FROM page_vectors
WHERE collection_name = 'pages-main'
  AND point_id IN (SELECT DISTINCT point_id FROM page_vectors WHERE collection_name = 'pages-main'
                   ORDER BY point_id LIMIT 10000)"""


def scroll_points(page_vectors: DataFrame, collection: str = MAIN_COLLECTION, page_size: int = SCROLL_PAGE) -> DataFrame:
    """The whole scroll: every point with its page, from 1, and the point id after which that page begins.

    Points are sorted in ranges of ids, one per task. Only the ranges' sizes
    come to the driver, where they add up to each range's first position. Every
    page then gets the last id of the page before it. Copies of a point are one point.
    """
    spark = page_vectors.sparkSession
    payload = [F.col(f"payload.{f}").alias(f) for f in PAYLOAD_FIELDS]
    points = (page_vectors.where(F.col("collection_name") == collection).select("point_id", *payload)
              .repartitionByRange("point_id").dropDuplicates(["point_id"]).sortWithinPartitions("point_id"))
    # The id that Spark makes holds the range's number in its upper bits and the row's place in the lower 33.
    made = materialize(points.withColumn("made", F.monotonically_increasing_id()))
    placed = made.withColumn("range", F.shiftright("made", 33)).withColumn("place", F.col("made").bitwiseAND((1 << 33) - 1))
    sizes = sorted(placed.groupBy("range").count().collect())
    firsts = accumulate((n for _, n in sizes), initial=0)
    ranges = spark.createDataFrame([(r, first) for (r, _), first in zip(sizes, firsts)], "range long, first long")
    position = F.col("first") + F.col("place")
    row = F.struct("point_id", *PAYLOAD_FIELDS)
    ends = F.when(position % page_size == page_size - 1, F.col("point_id"))
    page = (F.floor(position / page_size) + 1).alias("page")
    rows = placed.join(F.broadcast(ranges), "range").select(page, ends.alias("last"), row.alias("row"))
    own = F.struct("page", "row", F.lit(None).cast("string").alias("after"))
    next_page = F.struct((F.col("page") + 1).alias("page"), F.lit(None).cast(rows.schema["row"].dataType).alias("row"),
                         F.col("last").alias("after"))
    entries = rows.select(F.inline(F.when(F.col("last").isNull(), F.array(own)).otherwise(F.array(own, next_page))))
    return (entries.withColumn("after", F.max("after").over(Window.partitionBy("page"))).where("row is not null")
            .select("page", "after", "row.*"))


SCROLL_POINTS_SQL = f"""
WITH c AS (SELECT DISTINCT point_id, payload FROM page_vectors WHERE collection_name = 'pages-main'),
n AS (SELECT *, (row_number() OVER (ORDER BY point_id) - 1) // {SCROLL_PAGE} + 1 AS page FROM c),
e AS (SELECT page + 1 AS page, max(point_id) AS after FROM n GROUP BY 1)
SELECT n.page, e.after, n.point_id, {", ".join(f"payload.{f} AS {f}" for f in PAYLOAD_FIELDS)}
FROM n LEFT JOIN e USING (page)"""


def list_documents_capped(page_vectors: DataFrame, collection: str = MAIN_COLLECTION,
                          cap: int = LISTING_CAP) -> DataFrame:
    """The listing as the upload service produced it: only the first ``cap``
    points in id order are read, so later documents are left out."""
    first = lowest_points(page_vectors.where(F.col("collection_name") == collection)
                          .select("point_id", "collection_name", "payload"), cap)
    return _first_point_per_document(_listable(first, collection))


LIST_DOCUMENTS_CAPPED_SQL = """
WITH c AS (SELECT DISTINCT point_id, payload FROM page_vectors
           WHERE collection_name = 'pages-main'
             AND point_id IN (SELECT DISTINCT point_id FROM page_vectors WHERE collection_name = 'pages-main'
                              ORDER BY point_id LIMIT 10000)),
p AS (SELECT * FROM c WHERE payload IS NOT NULL AND payload.document_id IS NOT NULL),
m AS (SELECT payload.document_id AS document_id, min(point_id) AS first_id FROM p GROUP BY 1)
SELECT DISTINCT m.document_id, p.payload.filename AS filename, p.payload.total_pages AS total_pages,
       p.payload.embedding_dimension AS embedding_dimension
FROM m JOIN p ON p.point_id = m.first_id"""


def collection_stats(page_vectors: DataFrame, specs: DataFrame) -> DataFrame:
    """Per configured collection: distinct stored points, dimension, metric."""
    counts = (page_vectors.select("collection_name", "point_id")
              .groupBy("collection_name")
              .agg(F.count_distinct("point_id").alias("total_vectors")))
    return (specs.select("collection_name", "vector_dimension", "distance_metric")
            .join(counts, "collection_name", "left")
            .select("collection_name",
                    F.coalesce("total_vectors", F.lit(0)).cast("long").alias("total_vectors"),
                    "vector_dimension", "distance_metric"))


COLLECTION_STATS_SQL = """
SELECT s.collection_name, count(DISTINCT p.point_id)::BIGINT AS total_vectors,
       s.vector_dimension, s.distance_metric
FROM collection_specs s LEFT JOIN page_vectors p USING (collection_name)
GROUP BY s.collection_name, s.vector_dimension, s.distance_metric"""


def approx_distinct_documents(page_vectors: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct documents and points per collection (HLL sketches).

    Each task builds a DataSketches HLL sketch with 2^lg_k buckets (relative
    standard error about 1.04 / sqrt(2^lg_k), 0.8% at the default), the
    sketches are merged after a shuffle of one sketch per task and group,
    and the estimate is read from the merged sketch. Sketches can also be
    kept per batch and merged later with ``hll_union_agg``.
    """
    return (page_vectors.groupBy("collection_name")
            .agg(F.hll_sketch_agg(F.col("payload.document_id"), lg_k).alias("d"),
                 F.hll_sketch_agg("point_id", lg_k).alias("p"))
            .select("collection_name",
                    F.hll_sketch_estimate("d").alias("documents"),
                    F.hll_sketch_estimate("p").alias("points")))


# ---------------------------------------------------------------- ingest reports
def _page_facts(page_tokens: DataFrame) -> DataFrame:
    """Valid pages reduced to scalars: shape and cell statistics, no matrix."""
    facts = with_page_facts(page_tokens.select(
        "page_id", "run_id", "document_id", "page_number", "filename", "total_pages",
        "file_type", "encoder_id", "tokens"), "tokens")
    return facts.where(F.col("valid")).drop("valid", "rectangular", "finite")


def ingest_receipts(page_tokens: DataFrame) -> DataFrame:
    """One receipt per (run, document); fields come from the last page."""
    pages = latest_writes(_page_facts(page_tokens))
    last = F.max_by(F.struct("filename", "total_pages", "cols", "rows", "file_type"),
                    F.col("page_number"))
    return (pages.groupBy("run_id", "document_id").agg(last.alias("l"))
            .select("run_id", "document_id", "l.filename", "l.total_pages",
                    F.col("l.cols").alias("embedding_dimension"),
                    F.col("l.rows").alias("tokens_per_page"),
                    F.when(F.col("l.file_type") == "pdf",
                           F.format_string("Successfully ingested PDF with %d pages",
                                           F.col("l.total_pages")))
                    .otherwise(F.lit("Successfully ingested image")).alias("message")))


INGEST_RECEIPTS_SQL = f"""
WITH p AS ({LATEST_VALID_PAGES_SQL})
SELECT run_id, document_id, filename, total_pages, len(tokens[1])::INT AS embedding_dimension,
       len(tokens)::INT AS tokens_per_page,
       CASE WHEN file_type = 'pdf' THEN 'Successfully ingested PDF with ' || total_pages || ' pages'
            ELSE 'Successfully ingested image' END AS message
FROM p
QUALIFY page_number = max(page_number) OVER (PARTITION BY run_id, document_id)"""


def embedding_summary(page_tokens: DataFrame) -> DataFrame:
    """Per (run, document): pages, first page's shape, reported and true tokens.

    The reported figure multiplies the page count by the first page's token
    count, as the batch export prints it; the true total adds every page.
    """
    pages = latest_writes(_page_facts(page_tokens))
    first = F.min_by(F.struct("rows", "cols"), F.col("page_number"))
    return (pages.groupBy("run_id", "document_id")
            .agg(F.count("*").cast("int").alias("pages"), first.alias("f"),
                 F.sum("rows").cast("long").alias("total_tokens"))
            .select("run_id", "document_id", "pages",
                    F.array(F.col("f.rows"), F.col("f.cols")).alias("first_shape"),
                    (F.col("pages").cast("long") * F.col("f.rows")).alias("reported_tokens"),
                    "total_tokens"))


EMBEDDING_SUMMARY_SQL = f"""
WITH p AS ({LATEST_VALID_PAGES_SQL})
SELECT run_id, document_id, count(*)::INT AS pages,
       [arg_min(len(tokens), page_number), arg_min(len(tokens[1]), page_number)]::INT[] AS first_shape,
       (count(*) * arg_min(len(tokens), page_number))::BIGINT AS reported_tokens,
       sum(len(tokens))::BIGINT AS total_tokens
FROM p GROUP BY run_id, document_id"""


def build_manifests(page_tokens: DataFrame, runs: DataFrame) -> DataFrame:
    """Per PDF and run: the export manifest with per-page cell statistics.

    Statistics are computed per page in the scan's stage; only four doubles
    per page are grouped, and a group holds one document's pages of one run.
    """
    stats = _page_facts(page_tokens.where(F.col("file_type") == "pdf"))
    pages = latest_writes(stats)
    first = F.min_by(F.struct("filename", "rows", "cols"), F.col("page_number"))
    page_entry = F.struct(F.col("page_number").alias("page"),
                          F.struct("min", "max", "mean", "std").alias("stats"))
    grouped = (pages.groupBy("run_id", "document_id")
               .agg(F.count("*").cast("int").alias("total_pages"), first.alias("f"),
                    F.array_sort(F.collect_list(page_entry)).alias("pages")))
    devices = bounded_broadcast(runs.select("run_id", "device"), cheap=True)
    return (grouped.join(devices, "run_id", "left")
            .select("run_id", "document_id", fl.stem(F.col("f.filename")).alias("pdf_name"),
                    "total_pages", F.array(F.col("f.rows"), F.col("f.cols")).alias("embedding_shape"),
                    "device", "pages"))


BUILD_MANIFESTS_SQL = f"""
WITH p AS (SELECT * FROM ({LATEST_VALID_PAGES_SQL}) WHERE file_type = 'pdf'),
s AS (SELECT *, list_transform(flatten(tokens), lambda x: x::DOUBLE) AS cells FROM p),
m AS (SELECT *, list_sum(cells) / len(cells) AS mean FROM s),
st AS (SELECT run_id, document_id, page_number, filename, len(tokens) AS rows, len(tokens[1]) AS cols,
              {{'min': list_min(cells), 'max': list_max(cells), 'mean': mean,
               'std': sqrt(list_sum(list_transform(cells, lambda x: (x - mean) * (x - mean))) / len(cells))}} AS stats
       FROM m)
SELECT st.run_id, document_id,
       regexp_replace(arg_min(filename, page_number), '(.)\\.[^.]+$', '\\1') AS pdf_name,
       count(*)::INT AS total_pages,
       [arg_min(rows, page_number), arg_min(cols, page_number)]::INT[] AS embedding_shape,
       any_value(r.device) AS device,
       list({{'page': page_number, 'stats': stats}} ORDER BY page_number) AS pages
FROM st LEFT JOIN ingest_runs r USING (run_id)
GROUP BY st.run_id, document_id"""


def encoder_usage(page_tokens: DataFrame) -> DataFrame:
    """Per encoder: pages, documents, row lengths seen, mean tokens per page."""
    pages = page_tokens.where(F.col("tokens").isNotNull() & (F.array_size("tokens") > 0))
    return (pages.select("encoder_id", "document_id",
                         tk.token_count("tokens").alias("rows"),
                         tk.row_length("tokens").alias("cols"))
            .groupBy("encoder_id")
            .agg(F.count("*").alias("pages"),
                 F.count_distinct("document_id").alias("documents"),
                 F.array_sort(F.collect_set("cols")).alias("dimensions"),
                 F.avg("rows").alias("mean_tokens")))


ENCODER_USAGE_SQL = """
SELECT encoder_id, count(*)::BIGINT AS pages, count(DISTINCT document_id)::BIGINT AS documents,
       list_sort(list(DISTINCT len(tokens[1])))::INT[] AS dimensions, avg(len(tokens)) AS mean_tokens
FROM page_tokens WHERE tokens IS NOT NULL AND len(tokens) > 0 GROUP BY encoder_id"""


def token_count_histogram(page_tokens: DataFrame) -> DataFrame:
    """Pages per (encoder, tokens per page)."""
    return (page_tokens.where(F.col("tokens").isNotNull())
            .select("encoder_id", tk.token_count("tokens").alias("tokens_per_page"))
            .groupBy("encoder_id", "tokens_per_page").agg(F.count("*").alias("pages")))


TOKEN_COUNT_HISTOGRAM_SQL = """
SELECT encoder_id, len(tokens)::INT AS tokens_per_page, count(*)::BIGINT AS pages
FROM page_tokens WHERE tokens IS NOT NULL GROUP BY ALL"""


def approx_token_quantiles(page_tokens: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of tokens per page for each encoder.

    ``percentile_approx`` keeps a mergeable sketch per task; with the given
    accuracy the rank error is at most 1/accuracy of the page count.
    """
    rows = (page_tokens.where(F.col("tokens").isNotNull() & (F.array_size("tokens") > 0))
            .select("encoder_id", tk.token_count("tokens").alias("t")))
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("encoder_id").agg(q.alias("q"))
            .select("encoder_id", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def run_summary(runs: DataFrame, page_tokens: DataFrame) -> DataFrame:
    """Per encode run: documents, pages, valid pages, tokens, duration, rate."""
    per_run = (with_page_facts(page_tokens.select("run_id", "document_id", "tokens"), "tokens")
               .select("run_id", "document_id", F.col("valid").alias("ok"), "rows")
               .groupBy("run_id")
               .agg(F.count_distinct("document_id").alias("documents"),
                    F.count("*").alias("pages"),
                    F.count(F.when(F.col("ok"), 1)).alias("valid_pages"),
                    F.sum(F.when(F.col("ok"), F.col("rows"))).alias("tokens")))
    duration = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    out = (runs.join(per_run, "run_id", "left")
           .select("run_id", "encoder_id", "device", "status",
                   *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                     for c in ("documents", "pages", "valid_pages", "tokens")],
                   duration.alias("duration_seconds")))
    return out.withColumn(
        "pages_per_second",
        F.when(F.col("duration_seconds") != 0, F.col("valid_pages") / F.col("duration_seconds")))


RUN_SUMMARY_SQL = f"""
WITH p AS (SELECT run_id, count(DISTINCT document_id) AS documents, count(*) AS pages,
                  count(*) FILTER (WHERE {VALID_MATRIX_SQL}) AS valid_pages,
                  sum(len(tokens)) FILTER (WHERE {VALID_MATRIX_SQL}) AS tokens
           FROM page_tokens GROUP BY run_id),
r AS (SELECT r.run_id, encoder_id, device, status,
             COALESCE(documents, 0)::BIGINT AS documents, COALESCE(pages, 0)::BIGINT AS pages,
             COALESCE(valid_pages, 0)::BIGINT AS valid_pages, COALESCE(tokens, 0)::BIGINT AS tokens,
             (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
      FROM ingest_runs r LEFT JOIN p USING (run_id))
SELECT *, CASE WHEN duration_seconds <> 0 THEN valid_pages / duration_seconds END AS pages_per_second FROM r"""


def page_stats_by_document(page_tokens: DataFrame) -> DataFrame:
    """Cell statistics over all valid pages of each document, all runs.

    Each page is reduced where it is read to its cell count, mean, spread
    and extremes (Arrow batches, NumPy). Pages are then merged per document:
    first counts, sums and extremes (partial aggregates, so a hot document
    is combined in every task that holds its pages), then the squared
    deviations around the document mean, ``sum(M2_i + n_i (mean_i - mean)^2)``,
    which stays accurate when the mean is large next to the spread.
    """
    pages = (with_page_facts(page_tokens.select("document_id", "tokens"), "tokens")
             .where(F.col("valid"))
             .select("document_id", (F.col("rows") * F.col("cols")).cast("long").alias("n"),
                     "mean", "std", "min", "max"))
    docs = (pages.groupBy("document_id")
            .agg(F.count("*").alias("pages"), F.sum("n").alias("cells"),
                 F.min("min").alias("min"), F.max("max").alias("max"),
                 (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("doc_mean")))
    spread = (pages.join(bounded_broadcast(docs.select("document_id", "doc_mean")), "document_id")
              .groupBy("document_id")
              .agg(F.sum(F.col("n") * F.col("std") * F.col("std")
                         + F.col("n") * (F.col("mean") - F.col("doc_mean"))
                         * (F.col("mean") - F.col("doc_mean"))).alias("m2")))
    return (docs.join(spread, "document_id")
            .select("document_id", "pages", "cells", "min", "max",
                    F.col("doc_mean").alias("mean"), F.sqrt(F.col("m2") / F.col("cells")).alias("std")))


PAGE_STATS_BY_DOCUMENT_SQL = f"""
WITH p AS (SELECT document_id, tokens FROM page_tokens WHERE {VALID_MATRIX_SQL}),
c AS (SELECT document_id, unnest(flatten(tokens))::DOUBLE AS x FROM p),
a AS (SELECT document_id, count(*)::BIGINT AS cells, min(x) AS min, max(x) AS max, avg(x) AS mean,
             stddev_pop(x) AS std FROM c GROUP BY document_id)
SELECT a.document_id, n.pages, cells, min, max, mean, std
FROM a JOIN (SELECT document_id, count(*)::BIGINT AS pages FROM p GROUP BY 1) n USING (document_id)"""


def encoder_daily_volume(page_tokens: DataFrame) -> DataFrame:
    """Pages, valid pages and token rows per encoder and UTC day of writing.

    A capacity view: how much each encoder produced per day, and how much of
    it is usable. Matrices are reduced to shape and validity where read.
    """
    facts = with_page_facts(page_tokens.select("encoder_id", "written_at", "tokens"), "tokens")
    return (facts.select("encoder_id", fl.utc_day("written_at").alias("day"), "valid", "rows")
            .groupBy("encoder_id", "day")
            .agg(F.count("*").alias("pages"),
                 F.count(F.when(F.col("valid"), 1)).alias("valid_pages"),
                 F.coalesce(F.sum(F.when(F.col("valid"), F.col("rows"))), F.lit(0))
                 .cast("long").alias("tokens")))


ENCODER_DAILY_VOLUME_SQL = f"""
SELECT encoder_id, (written_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS pages,
       count(*) FILTER (WHERE {VALID_MATRIX_SQL})::BIGINT AS valid_pages,
       COALESCE(sum(len(tokens)) FILTER (WHERE {VALID_MATRIX_SQL}), 0)::BIGINT AS tokens
FROM page_tokens GROUP BY ALL"""


# ---------------------------------------------------------------- health
def _distinct_main_points(page_vectors: DataFrame, collection: str) -> DataFrame:
    return (page_vectors
            .where((F.col("collection_name") == collection) & F.col("payload").isNotNull()
                   & F.col("payload.document_id").isNotNull())
            .select("point_id", F.col("payload.document_id").alias("document_id"),
                    F.col("payload.page_number").alias("page_number"),
                    F.col("payload.total_pages").alias("total_pages"))
            .dropDuplicates(["point_id"]))


def reingested_documents(page_vectors: DataFrame, collection: str = MAIN_COLLECTION) -> DataFrame:
    """Documents whose pages are stored more than once (the id was ingested again)."""
    pts = _distinct_main_points(page_vectors, collection)
    per_page = pts.groupBy("document_id", "page_number").agg(F.count("*").alias("copies"))
    return (per_page.groupBy("document_id")
            .agg(F.max("copies").cast("int").alias("ingests"),
                 F.sum("copies").cast("long").alias("points"))
            .where(F.col("ingests") >= 2))


REINGESTED_DOCUMENTS_SQL = """
WITH p AS (SELECT DISTINCT point_id, payload.document_id AS document_id, payload.page_number AS page_number
           FROM page_vectors WHERE collection_name = 'pages-main' AND payload IS NOT NULL
             AND payload.document_id IS NOT NULL),
c AS (SELECT document_id, page_number, count(*) AS copies FROM p GROUP BY ALL)
SELECT document_id, max(copies)::INT AS ingests, sum(copies)::BIGINT AS points
FROM c GROUP BY document_id HAVING max(copies) >= 2"""


def incomplete_documents(page_vectors: DataFrame, collection: str = MAIN_COLLECTION) -> DataFrame:
    """Documents with fewer stored page numbers than their stored page count."""
    pts = (_distinct_main_points(page_vectors, collection)
           .where(F.col("page_number").isNotNull() & F.col("total_pages").isNotNull()))
    per_doc = (pts.groupBy("document_id")
               .agg(F.max("total_pages").alias("total_pages"),
                    F.collect_set("page_number").alias("numbers")))
    present = F.filter("numbers", lambda n: (n >= 1) & (n <= F.col("total_pages")))
    return (per_doc
            .select("document_id", F.array_size(present).alias("pages_stored"), "total_pages",
                    F.when(F.col("total_pages") >= 1,
                           F.array_except(F.sequence(F.lit(1), F.col("total_pages")), "numbers"))
                    .otherwise(F.array().cast("array<int>")).alias("missing"))
            .where(F.col("pages_stored") < F.col("total_pages")))


INCOMPLETE_DOCUMENTS_SQL = """
WITH p AS (SELECT DISTINCT point_id, payload.document_id AS document_id, payload.page_number AS page_number,
                  payload.total_pages AS total_pages
           FROM page_vectors WHERE collection_name = 'pages-main' AND payload IS NOT NULL
             AND payload.document_id IS NOT NULL AND payload.page_number IS NOT NULL
             AND payload.total_pages IS NOT NULL),
d AS (SELECT document_id, max(total_pages) AS total_pages, list(DISTINCT page_number) AS numbers
      FROM p GROUP BY document_id)
SELECT document_id,
       len(list_filter(numbers, lambda n: n >= 1 AND n <= total_pages))::INT AS pages_stored,
       total_pages::INT AS total_pages,
       list_filter(range(1, total_pages + 1), lambda n: NOT list_contains(numbers, n))::INT[] AS missing
FROM d WHERE len(list_filter(numbers, lambda n: n >= 1 AND n <= total_pages)) < total_pages"""


def duplicate_page_writes(page_tokens: DataFrame) -> DataFrame:
    """Pages written more than once by the same run, with their ids."""
    return (page_tokens.select("run_id", "document_id", "page_number", "page_id")
            .groupBy("run_id", "document_id", "page_number")
            .agg(F.count("*").cast("int").alias("copies"),
                 F.array_sort(F.collect_list("page_id")).alias("page_ids"))
            .where(F.col("copies") >= 2))


DUPLICATE_PAGE_WRITES_SQL = """
SELECT run_id, document_id, page_number, count(*)::INT AS copies, list_sort(list(page_id)) AS page_ids
FROM page_tokens GROUP BY ALL HAVING count(*) >= 2"""


def stem_collisions(page_tokens: DataFrame) -> DataFrame:
    """(run, stem) pairs used by two or more documents in that run."""
    return (page_tokens.select("run_id", fl.stem("filename").alias("stem"), "document_id")
            .distinct()
            .groupBy("run_id", "stem")
            .agg(F.array_sort(F.collect_list("document_id")).alias("document_ids"))
            .where(F.array_size("document_ids") >= 2))


STEM_COLLISIONS_SQL = """
WITH s AS (SELECT DISTINCT run_id, regexp_replace(filename, '(.)\\.[^.]+$', '\\1') AS stem, document_id
           FROM page_tokens)
SELECT run_id, stem, list_sort(list(document_id)) AS document_ids
FROM s GROUP BY run_id, stem HAVING count(*) >= 2"""


def restart_stopped_runs(page_tokens: DataFrame, runs: DataFrame) -> DataFrame:
    """Documents whose latest run did not store all their pages."""
    run_info = bounded_broadcast(runs.select("run_id", "started_at", "status"), cheap=True)
    facts = (with_page_facts(page_tokens.select("document_id", "run_id", "page_number",
                                                "total_pages", "tokens"), "tokens")
             .select("document_id", "run_id", "page_number", "total_pages",
                     F.col("valid").alias("ok"))
             .join(run_info, "run_id"))
    per_run = (facts.groupBy("document_id", "run_id", "started_at", "status")
               .agg(F.count_distinct(F.when(F.col("ok"), F.col("page_number"))).cast("int")
                    .alias("pages_present"),
                    F.max("total_pages").alias("total_pages")))
    latest = Window.partitionBy("document_id").orderBy(F.col("started_at").desc(),
                                                       F.col("run_id").desc())
    return (per_run.withColumn("__r", F.row_number().over(latest)).where(F.col("__r") == 1)
            .where((F.col("status") != "finished") | (F.col("pages_present") < F.col("total_pages")))
            .select("document_id", "run_id", "status", "pages_present", "total_pages"))


RESTART_STOPPED_RUNS_SQL = """
WITH f AS (SELECT p.document_id, p.run_id, r.started_at, r.status, p.page_number, p.total_pages,
                  tokens IS NOT NULL AND len(tokens) > 0 AND len(tokens[1]) > 0
                  AND len(list_filter(tokens, lambda x: len(x) <> len(tokens[1]))) = 0
                  AND len(list_filter(flatten(tokens), lambda x: NOT isfinite(x))) = 0 AS ok
           FROM page_tokens p JOIN ingest_runs r USING (run_id)),
g AS (SELECT document_id, run_id, started_at, status,
             count(DISTINCT page_number) FILTER (WHERE ok)::INT AS pages_present,
             max(total_pages)::INT AS total_pages
      FROM f GROUP BY document_id, run_id, started_at, status
      QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY started_at DESC, run_id DESC) = 1)
SELECT document_id, run_id, status, pages_present, total_pages FROM g
WHERE status <> 'finished' OR pages_present < total_pages"""


# ---------------------------------------------------------------- jobs
def _t(spark, d, name):
    return read_table(spark, d, name)


def list_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog entry per document id, over the whole collection. Reads ``page_vectors``
    from ``tables_dir``."""
    return list_documents(_t(spark, tables_dir, "page_vectors"))


def scroll_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scroll through all of pages-main, page by page. Reads ``page_vectors`` from ``tables_dir``."""
    return scroll_points(read_table(spark, tables_dir, "page_vectors"))


def list_documents_capped_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing as the upload service produced it: only the first ``cap`` points in id order
    are read, so later documents are left out. Reads ``page_vectors`` from ``tables_dir``."""
    return list_documents_capped(_t(spark, tables_dir, "page_vectors"))


def scan_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One page of a scroll: point ids above ``after`` in ascending order. Reads
    ``page_vectors`` from ``tables_dir``."""
    return scan_points(_t(spark, tables_dir, "page_vectors"))


def collection_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured collection: distinct stored points, dimension, metric. Reads
    ``page_vectors``, ``collection_specs`` from ``tables_dir``."""
    return collection_stats(_t(spark, tables_dir, "page_vectors"),
                            _t(spark, tables_dir, "collection_specs"))


def approx_distinct_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct documents and points per collection (HLL sketches). Reads
    ``page_vectors`` from ``tables_dir``."""
    return approx_distinct_documents(_t(spark, tables_dir, "page_vectors"))


def ingest_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One receipt per (run, document); fields come from the last page. Reads ``page_tokens``
    from ``tables_dir``."""
    return ingest_receipts(_t(spark, tables_dir, "page_tokens"))


def embedding_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, document): pages, first page's shape, reported and true tokens. Reads
    ``page_tokens`` from ``tables_dir``."""
    return embedding_summary(_t(spark, tables_dir, "page_tokens"))


def build_manifests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per PDF and run: the export manifest with per-page cell statistics. Reads
    ``page_tokens``, ``ingest_runs`` from ``tables_dir``."""
    return build_manifests(_t(spark, tables_dir, "page_tokens"), _t(spark, tables_dir, "ingest_runs"))


def encoder_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encoder: pages, documents, row lengths seen, mean tokens per page. Reads
    ``page_tokens`` from ``tables_dir``."""
    return encoder_usage(_t(spark, tables_dir, "page_tokens"))


def token_count_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per (encoder, tokens per page). Reads ``page_tokens`` from ``tables_dir``."""
    return token_count_histogram(_t(spark, tables_dir, "page_tokens"))


def approx_token_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of tokens per page for each encoder. Reads ``page_tokens``
    from ``tables_dir``."""
    return approx_token_quantiles(_t(spark, tables_dir, "page_tokens"))


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encode run: documents, pages, valid pages, tokens, duration, rate. Reads
    ``ingest_runs``, ``page_tokens`` from ``tables_dir``."""
    return run_summary(_t(spark, tables_dir, "ingest_runs"), _t(spark, tables_dir, "page_tokens"))


def page_stats_by_document_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell statistics over all valid pages of each document, all runs. Reads ``page_tokens``
    from ``tables_dir``."""
    return page_stats_by_document(_t(spark, tables_dir, "page_tokens"))


def reingested_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose pages are stored more than once (the id was ingested again). Reads
    ``page_vectors`` from ``tables_dir``."""
    return reingested_documents(_t(spark, tables_dir, "page_vectors"))


def incomplete_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with fewer stored page numbers than their stored page count. Reads
    ``page_vectors`` from ``tables_dir``."""
    return incomplete_documents(_t(spark, tables_dir, "page_vectors"))


def duplicate_page_writes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written more than once by the same run, with their ids. Reads ``page_tokens`` from
    ``tables_dir``."""
    return duplicate_page_writes(_t(spark, tables_dir, "page_tokens"))


def stem_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(run, stem) pairs used by two or more documents in that run. Reads ``page_tokens`` from
    ``tables_dir``."""
    return stem_collisions(_t(spark, tables_dir, "page_tokens"))


def conflicting_document_metadata_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of pages-main whose points disagree on file name or page count. Reads
    ``page_vectors`` from ``tables_dir``."""
    return conflicting_document_metadata(_t(spark, tables_dir, "page_vectors"))


def encoder_daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages, valid pages and token rows per encoder and UTC day of writing. Reads
    ``page_tokens`` from ``tables_dir``."""
    return encoder_daily_volume(_t(spark, tables_dir, "page_tokens"))


def restart_stopped_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose latest run did not store all their pages. Reads ``page_tokens``,
    ``ingest_runs`` from ``tables_dir``."""
    return restart_stopped_runs(_t(spark, tables_dir, "page_tokens"), _t(spark, tables_dir, "ingest_runs"))
