"""Search requests answered as they arrive, against a changing collection.

Each request is answered as of the moment it was issued: a document counts
as deleted for it when a deletion request for that collection and document
was made at or before ``issued_at``. The answer therefore does not depend
on how requests and deletions are grouped into micro-batches. Each
micro-batch's answers are written to a folder named by its id, so a replayed
micro-batch writes nothing new.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagevec.operators.common import bounded_broadcast
from pagevec.operators.ranking import NEVER_ASKED, NEVER_GONE
from pagevec.operators.search import candidate_points, max_k, nearest_in_chunks, query_vectors, top_k
from pagevec.sources import store


def search_as_of(points: DataFrame, requests: DataFrame, deletions: DataFrame) -> DataFrame:
    """Exact cosine top-k per request over points not deleted before it."""
    asked = requests.select("query_id", F.coalesce(F.unix_micros("issued_at"), F.lit(NEVER_ASKED)).alias("as_of"))
    queries = query_vectors(requests).join(asked.groupBy("query_id").agg(F.max("as_of").alias("as_of")), "query_id")
    gone = (deletions.where("requested_at is not null")
            .groupBy(F.col("collection_name").alias("__c"), F.col("document_id").alias("__d"))
            .agg(F.min(F.unix_micros("requested_at")).alias("__gone")))
    cands = candidate_points(points).withColumnRenamed("point_id", "id")
    cands = (cands.join(bounded_broadcast(gone), (F.col("collection_name") == F.col("__c"))
                        & (F.col("document_id") == F.col("__d")), "left")
             .withColumn("gone_at", F.coalesce("__gone", F.lit(NEVER_GONE))).drop("__c", "__d", "__gone"))
    limit = max_k(queries)
    found = nearest_in_chunks(cands, queries, limit).withColumnRenamed("id", "point_id")
    best = top_k(found, [F.col("score").desc(), F.col("point_id")], limit, "point_id")
    return best.select("query_id", F.col("rank").cast("int"), "point_id", "document_id",
                       "page_number", "score")


def start_search_stream(spark: SparkSession, requests_inbox: str, schema, points: Callable[[], DataFrame],
                        deletions: Callable[[], DataFrame], sink: str, checkpoint: str,
                        files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start answering arriving search requests into ``sink``.

    ``points`` and ``deletions`` are called for every micro-batch and read the
    collection as it is then, so later points and deletions are seen.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    requests = reader.parquet(requests_inbox)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        answers = search_as_of(points(), batch, deletions())
        store.write_once(answers, posixpath.join(sink, f"batch={batch_id:09d}"))

    writer = (requests.writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    return store.read_batches(spark, sink)
