"""Collections through time, from the log of their writes and deletions.

Every written point is valid for one span of time: from when it was written
until its point is written again or its document is deleted. ``valid_spans``
finds these spans. What a collection holds now, what it held when a search was
issued, how it grew, and what a deletion removed all follow from them.

Vectors stay where they are read. Spans end for few points, so the ends are
worked out from ids and times, and joined back by write id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagevec.functions.files import utc_day
from pagevec.operators.common import bounded_broadcast, materialize
from pagevec.operators.ranking import NEVER_ASKED, NEVER_GONE
from pagevec.operators.search import QUERY_VECTORS_SQL, candidate_points, max_k, nearest_in_chunks, query_vectors, top_k
from pagevec.session import job_path, run_path
from pagevec.sources import store
from pagevec.sources.tables import read_table

_DOCUMENT = ["collection_name", "document_id"]
_POINT = ["collection_name", "point_id"]


def first_after(moments: DataFrame, events: DataFrame, key: list[str], strictly: bool = False) -> DataFrame:
    """Adds ``event`` to the distinct (key, moment) rows of ``moments``: the first event of that key from then on.

    ``events`` has the key, ``moment`` (microseconds) and ``event``; of events at
    one moment the least comes first. ``strictly`` leaves out the moment itself.
    Both sides are merged in one sorted pass, however many there are per key.
    """
    ahead = (Window.partitionBy(*key).orderBy("backwards")
             .rangeBetween(Window.unboundedPreceding, -1 if strictly else 0))
    asked = moments.select(*key, "moment").distinct().select("*", F.lit(None).cast(events.schema["event"].dataType)
                                                             .alias("event"))
    both = asked.withColumn("asked", F.lit(True)).unionByName(
        events.select(*key, "moment", "event").withColumn("asked", F.lit(False)))
    found = F.min(F.when(~F.col("asked"), F.struct("moment", "event"))).over(ahead)
    return (both.withColumn("backwards", -F.col("moment")).withColumn("found", found).where("asked")
            .select(*key, "moment", F.col("found.event").alias("event"), F.col("found.moment").alias("happened")))


def valid_spans(writes: DataFrame, deletions: DataFrame) -> DataFrame:
    """``writes`` with the span in which each row is its point's content, in microseconds.

    ``valid_from`` is when the row was written. From ``gone_at`` on it is gone:
    replaced by the point's next write (of writes at one moment the highest
    write_id stays), or deleted by the first request, at or after its writing,
    that names its collection and exactly its document id. ``deleted_by`` is
    that request, if it came before the replacement. ``gone_at`` is
    ``NEVER_GONE`` for what the collection still holds. Rows and requests
    without a time are left out.
    """
    rows = writes.withColumn("valid_from", F.unix_micros("written_at")).where("valid_from is not null")
    order = Window.partitionBy(*_POINT).orderBy("valid_from", "write_id")
    replaced = (rows.select(*_POINT, "write_id", "valid_from")
                .withColumn("replaced_at", F.lead("valid_from").over(order)).where("replaced_at is not null")
                .select("write_id", "replaced_at"))
    requests = deletions.select(*_DOCUMENT, F.unix_micros("requested_at").alias("moment"),
                                F.col("request_id").alias("event")).where("moment is not null")
    ingests = rows.select("collection_name", F.col("payload.document_id").alias("document_id"),
                          F.col("valid_from").alias("moment")).where("document_id is not null")
    deleted = (first_after(ingests, requests, _DOCUMENT).where("event is not null")
               .select(F.col("collection_name").alias("__c"), F.col("document_id").alias("__d"),
                       F.col("moment").alias("__m"), F.col("happened").alias("deleted_at"), F.col("event").alias("request")))
    found = (rows.join(bounded_broadcast(replaced), "write_id", "left")
             .join(bounded_broadcast(deleted), (F.col("collection_name") == F.col("__c")) & (F.col("valid_from") == F.col("__m"))
                   & (F.col("payload.document_id") == F.col("__d")), "left"))
    came_first = F.col("deleted_at") < F.coalesce("replaced_at", F.lit(NEVER_GONE))
    return found.select(*writes.columns, "valid_from",
                        F.coalesce(F.least("replaced_at", "deleted_at"), F.lit(NEVER_GONE)).alias("gone_at"),
                        F.when(came_first, F.col("request")).alias("deleted_by"))


def current_points(writes: DataFrame, deletions: DataFrame) -> DataFrame:
    """The writes that the collections still hold, one per point, with all their columns."""
    return valid_spans(writes, deletions).where(F.col("gone_at") == NEVER_GONE).select(*writes.columns)


# ---------------------------------------------------------------- replay
def log_fingerprint(writes: DataFrame, deletions: DataFrame) -> str:
    """A name for the state of the log, whatever the order of its rows."""
    def digest(rows: DataFrame, *columns: str) -> str:
        n, mixed = rows.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64(*columns)), F.lit(0))).first()
        return f"{n}-{mixed & (1 << 64) - 1:016x}"
    return (f"{digest(writes, 'write_id', 'written_at', *_POINT)}-"
            f"{digest(deletions, 'request_id', 'requested_at', *_DOCUMENT)}")


def replay(writes: DataFrame, deletions: DataFrame, root: str) -> DataFrame:
    """Bring the collections under ``root`` up to date with the log, and return their points.

    A version is named by the log's state. Replaying the same log again finds its
    version and writes nothing; new writes or deletions give a new version.
    """
    path = f"{root}/version={log_fingerprint(writes, deletions)}"
    spark = writes.sparkSession
    if not store.is_committed(spark, path):
        store.write_once(current_points(writes, deletions).select(*_POINT, "vector", "payload"), path)
    return store.read_written(spark, path)


def listed_documents(points: DataFrame) -> DataFrame:
    """The documents of all collections: points, and the fields of the one with the lowest point id."""
    fields = ["filename", "total_pages", "embedding_dimension"]
    first = F.min_by(F.struct(*[F.col(f"payload.{f}").alias(f) for f in fields]), "point_id")
    return (points.where(F.col("payload.document_id").isNotNull())
            .groupBy("collection_name", F.col("payload.document_id").alias("document_id"))
            .agg(F.count("*").alias("points"), first.alias("first")).select(*_DOCUMENT, "points", "first.*"))


CURRENT_POINTS_SQL = """
WITH last AS (SELECT * FROM point_writes
              QUALIFY row_number() OVER (PARTITION BY collection_name, point_id ORDER BY written_at DESC, write_id DESC) = 1)
SELECT * FROM last w WHERE NOT EXISTS (
  SELECT 1 FROM delete_requests d WHERE d.collection_name = w.collection_name
    AND d.document_id = w.payload.document_id AND d.requested_at >= w.written_at)"""

REPLAY_COLLECTION_SQL = f"""
SELECT collection_name, payload.document_id AS document_id, count(*) AS points,
       arg_min(payload, point_id).filename AS filename, arg_min(payload, point_id).total_pages AS total_pages,
       arg_min(payload, point_id).embedding_dimension AS embedding_dimension
FROM ({CURRENT_POINTS_SQL}) WHERE payload.document_id IS NOT NULL GROUP BY 1, 2"""


# ---------------------------------------------------------------- search
def search_as_of(writes: DataFrame, deletions: DataFrame, requests: DataFrame) -> DataFrame:
    """Exact cosine top-k per request, each over its collection as it stood at ``issued_at``.

    Spans travel with the vectors, and every batch is scored against all
    requests at once, so only its best rows per request leave it. Requests
    without a time see the collections as they were before the first write.
    """
    moments = requests.select("query_id", F.coalesce(F.unix_micros("issued_at"), F.lit(NEVER_ASKED)).alias("as_of"))
    queries = query_vectors(requests).join(moments, "query_id")
    spans = valid_spans(writes, deletions).where("valid_from < gone_at")
    points = candidate_points(spans, "valid_from", "gone_at").withColumnRenamed("point_id", "id")
    limit = max_k(queries)
    found = nearest_in_chunks(points, queries, limit).withColumnRenamed("id", "point_id")
    return (top_k(found, [F.desc("score"), F.col("point_id")], limit, "point_id")
            .select("query_id", F.col("rank").cast("int"), "point_id", "document_id", "page_number", "score"))


SEARCH_AS_OF_SQL = f"""
WITH q AS (SELECT v.*, r.issued_at, sqrt(list_sum(list_transform(qv, lambda x: x * x))) AS qn
           FROM ({QUERY_VECTORS_SQL}) v JOIN search_requests r USING (query_id)),
seen AS (SELECT q.query_id, q.k, q.qv, q.qn, q.issued_at, q.filter_document_id, q.filter_file_type, w.*
         FROM q JOIN point_writes w ON w.collection_name = q.collection_name AND w.written_at <= q.issued_at WHERE q.qn > 0
         QUALIFY row_number() OVER (PARTITION BY q.query_id, w.point_id ORDER BY w.written_at DESC, w.write_id DESC) = 1),
scored AS (SELECT query_id, k, point_id, payload.document_id AS document_id, payload.page_number AS page_number,
                  list_sum(list_transform(range(1, len(qv) + 1), lambda i: qv[i] * vector[i]::DOUBLE))
                    / (qn * sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE)))) AS score
           FROM seen s
           WHERE payload IS NOT NULL AND vector IS NOT NULL AND len(vector) = len(qv)
             AND len(list_filter(vector, lambda x: NOT isfinite(x))) = 0 AND len(list_filter(vector, lambda x: x <> 0)) > 0
             AND (filter_document_id IS NULL OR payload.document_id = filter_document_id)
             AND (filter_file_type IS NULL OR payload.file_type = filter_file_type)
             AND NOT EXISTS (SELECT 1 FROM delete_requests d WHERE d.collection_name = s.collection_name
                               AND d.document_id = s.payload.document_id AND d.requested_at BETWEEN s.written_at AND s.issued_at))
SELECT query_id, rank::INT AS rank, point_id, document_id, page_number, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, point_id) AS rank FROM scored) WHERE rank <= k"""


# ---------------------------------------------------------------- reports
def collection_growth(writes: DataFrame, deletions: DataFrame) -> DataFrame:
    """Documents and points of each collection at the end of every UTC day on which it changed.

    A span adds one on the day it begins and takes one away on the day it ends.
    Changes are summed per document and day first, so running sums only go over days.
    """
    spans = valid_spans(writes, deletions).select(
        "collection_name", F.col("payload.document_id").alias("document_id"), utc_day("written_at").alias("day"),
        F.when(F.col("gone_at") < NEVER_GONE, utc_day(F.timestamp_micros("gone_at"))).alias("last"))
    changes = spans.select(*_DOCUMENT, F.inline(F.array(F.struct("day", F.lit(1).alias("change")),
                                                        F.struct(F.col("last").alias("day"), F.lit(-1).alias("change")))))
    daily = materialize(changes.where("day is not null").groupBy(*_DOCUMENT, "day").agg(F.sum("change").alias("change")))
    held = F.sum("change").over(Window.partitionBy(*_DOCUMENT).orderBy("day"))
    before = F.col("held") - F.col("change")
    documents = (daily.where("document_id is not null").withColumn("held", held)
                 .select("collection_name", "day", F.lit(0).alias("points"),
                         ((F.col("held") > 0).cast("int") - (before > 0).cast("int")).alias("documents")))
    days = deletions.select("collection_name", utc_day("requested_at").alias("day")).where("day is not null")
    every = (daily.select("collection_name", "day", F.col("change").alias("points"), F.lit(0).alias("documents"))
             .unionByName(documents).unionByName(days.select("*", F.lit(0).alias("points"), F.lit(0).alias("documents"))))
    so_far = Window.partitionBy("collection_name").orderBy("day")
    return (every.groupBy("collection_name", "day").agg(F.sum("documents").alias("documents"), F.sum("points").alias("points"))
            .select("collection_name", "day", *[F.sum(c).over(so_far).alias(c) for c in ("documents", "points")]))


COLLECTION_GROWTH_SQL = """
WITH days AS (SELECT collection_name, written_at::DATE AS day FROM point_writes
              UNION SELECT collection_name, requested_at::DATE FROM delete_requests),
held AS (SELECT d.day, w.* FROM days d JOIN point_writes w ON w.collection_name = d.collection_name AND w.written_at::DATE <= d.day
         QUALIFY row_number() OVER (PARTITION BY d.day, w.collection_name, w.point_id
                                    ORDER BY w.written_at DESC, w.write_id DESC) = 1),
kept AS (SELECT * FROM held h WHERE NOT EXISTS (
           SELECT 1 FROM delete_requests r WHERE r.collection_name = h.collection_name
             AND r.document_id = h.payload.document_id AND r.requested_at >= h.written_at AND r.requested_at::DATE <= h.day))
SELECT d.collection_name, d.day, count(DISTINCT k.payload.document_id) AS documents, count(k.point_id) AS points
FROM days d LEFT JOIN kept k ON k.collection_name = d.collection_name AND k.day = d.day GROUP BY 1, 2"""


def deletion_receipts(writes: DataFrame, deletions: DataFrame) -> DataFrame:
    """Per deletion request: the points it removed, and when its document was stored again.

    A point is removed by the first request that applies to it; later ones find it gone.
    """
    removed = (valid_spans(writes, deletions).where("deleted_by is not null")
               .groupBy(F.col("deleted_by").alias("request_id")).agg(F.count("*").alias("points_removed")))
    stored = writes.select("collection_name", F.col("payload.document_id").alias("document_id"),
                           F.unix_micros("written_at").alias("moment")).distinct()
    requests = deletions.withColumn("moment", F.unix_micros("requested_at"))
    again = first_after(requests, stored.withColumn("event", F.lit(0)), _DOCUMENT, strictly=True)
    return (requests.join(removed, "request_id", "left").join(again, [*_DOCUMENT, "moment"], "left")
            .select("request_id", F.coalesce("points_removed", F.lit(0)).alias("points_removed"),
                    F.timestamp_micros("happened").alias("stored_again_at"),
                    F.concat(F.lit("Document "), "document_id", F.lit(" deleted successfully")).alias("message")))


DELETION_RECEIPTS_SQL = """
WITH seen AS (SELECT r.request_id, r.requested_at, r.document_id, w.point_id, w.write_id, w.written_at, w.payload
              FROM delete_requests r JOIN point_writes w ON w.collection_name = r.collection_name AND w.written_at <= r.requested_at
              QUALIFY row_number() OVER (PARTITION BY r.request_id, w.point_id ORDER BY w.written_at DESC, w.write_id DESC) = 1),
hit AS (SELECT * FROM seen WHERE payload.document_id = document_id
        QUALIFY row_number() OVER (PARTITION BY write_id ORDER BY requested_at, request_id) = 1)
SELECT r.request_id, (SELECT count(*) FROM hit h WHERE h.request_id = r.request_id) AS points_removed,
       (SELECT min(w.written_at) FROM point_writes w WHERE w.collection_name = r.collection_name
          AND w.payload.document_id = r.document_id AND w.written_at > r.requested_at) AS stored_again_at,
       'Document ' || r.document_id || ' deleted successfully' AS message
FROM delete_requests r"""


def without_superseded_copies(points: DataFrame) -> DataFrame:
    """Drops the points of a document that are older than its newest complete copy.

    Points of a document that were written at one moment are a copy. It is complete
    if it has every page from 1 to its largest page count. Incomplete copies that
    are newer stay, as do points without a document id.
    """
    copy = [*_DOCUMENT, "written_at"]
    pages = (points.where(F.col("payload.document_id").isNotNull())
             .groupBy("collection_name", F.col("payload.document_id").alias("document_id"), "written_at",
                      F.col("payload.page_number").alias("page")).agg(F.max("payload.total_pages").alias("pages"))
             .withColumn("pages", F.max("pages").over(Window.partitionBy(*copy))))
    newest = (pages.where(F.col("page").between(1, F.col("pages"))).groupBy(*copy, "pages").agg(F.count("*").alias("found"))
              .where(F.col("found") == F.col("pages"))
              .groupBy(F.col("collection_name").alias("__c"), F.col("document_id").alias("__d"))
              .agg(F.max("written_at").alias("__newest")))
    return points.join(bounded_broadcast(newest), (F.col("collection_name") == F.col("__c")) & (F.col("written_at") < F.col("__newest"))
                       & (F.col("payload.document_id") == F.col("__d")), "left_anti")


DROP_SUPERSEDED_COPIES_SQL = f"""
WITH live AS ({CURRENT_POINTS_SQL}),
copies AS (SELECT collection_name, payload.document_id AS document_id, written_at, max(payload.total_pages) AS pages,
                  list(DISTINCT payload.page_number) AS found
           FROM live WHERE payload.document_id IS NOT NULL GROUP BY ALL),
newest AS (SELECT collection_name, document_id, max(written_at) AS newest FROM copies
           WHERE pages >= 1 AND len(list_filter(found, lambda p: p BETWEEN 1 AND pages)) = pages GROUP BY ALL)
SELECT l.collection_name, l.point_id, l.payload.document_id AS document_id, l.payload.page_number AS page_number, l.written_at
FROM live l LEFT JOIN newest n ON n.collection_name = l.collection_name AND n.document_id = l.payload.document_id
WHERE n.newest IS NULL OR l.written_at >= n.newest"""


# ---------------------------------------------------------------- jobs
def _log(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "point_writes"), read_table(spark, tables_dir, "delete_requests")


def replay_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the collections as the log leaves them, then list their documents."""
    return listed_documents(replay(*_log(spark, tables_dir), job_path(spark, "replay", tables_dir)))


def search_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each of ``search_requests`` from its collection as it stood when it was issued."""
    return search_as_of(*_log(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def collection_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write how many documents and points each collection held after each day of changes; later counts read that."""
    return store.write_version(collection_growth(*_log(spark, tables_dir)), run_path(spark, "collection_growth"))


def deletion_receipts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of ``delete_requests`` removed, and whether its document is back."""
    return deletion_receipts(*_log(spark, tables_dir))


def drop_superseded_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the collections without pages that a newer complete copy replaces, and name what is left."""
    kept = without_superseded_copies(current_points(*_log(spark, tables_dir)))
    return (store.write_version(kept, run_path(spark, "without_superseded_copies"))
            .select(*_POINT, "payload.document_id", "payload.page_number", "written_at"))
