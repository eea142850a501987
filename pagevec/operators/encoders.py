"""What a change of encoder does to similarity: each page's nearest pages under both.

All pages are compared with all others, in pairs of bounded blocks. Only the best
of each block leave a group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagevec.functions import tokens as tk
from pagevec.operators.common import materialize
from pagevec.operators.ranking import PAIRS, SCORES, SLACK, best_rows
from pagevec.operators.shortlists import pair_cosines
from pagevec.operators.vectors import COLUMN_MEAN_SQL, VALID_MATRIX_SQL
from pagevec.session import ship_library
from pagevec.sources.tables import read_table

OLD_ENCODER, NEW_ENCODER = "pagevlm-1.2", "pagevlm-1.3"
DIMENSION, NEIGHBOURS = 128, 10
#: Pages in a block; a task holds two, with two vectors a page.
BLOCK_ROWS = 16_384

PAGE = ["document_id", "page_number"]


def vectors_of_both(pages: DataFrame, old: str, new: str, dimension: int) -> DataFrame:
    """(document_id, page_number, old, new) for pages with a usable vector from either encoder, the latest of each."""
    pooled = (pages.where(F.col("encoder_id").isin(old, new) & tk.is_valid_matrix("tokens")
                          & (tk.row_length("tokens") == dimension))
              .select(*PAGE, "encoder_id", F.struct("written_at", "page_id").alias("moment"),
                      tk.column_mean("tokens").alias("vector"))
              .where(F.exists("vector", lambda x: x != 0)))
    latest = [F.max_by("vector", F.when(F.col("encoder_id") == encoder, F.col("moment"))).alias(name)
              for name, encoder in (("old", old), ("new", new))]
    return pooled.groupBy(*PAGE).agg(*latest).where("old is not null and new is not null")


def nearest_rows(a: np.ndarray, b: np.ndarray, limit: int, same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of a, row of b, cosine) of the ``limit`` nearest rows of b to each row of a, of equally near ones the first.

    With ``same``, b is a, and no row is its own neighbour. Matrix products narrow
    the choice; what is left is scored pair by pair, so equal vectors tie.
    """
    limit = min(limit, len(b) - same)
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    units = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b)]
    step = max(1, SCORES // max(1, len(b)))
    for at in range(0, len(a) if limit > 0 else 0, step):
        scores = units[0][at:at + step] @ units[1].T
        if same:
            scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        least = np.partition(scores, -limit, axis=1)[:, -limit]
        i, j = np.nonzero(scores >= least[:, None] - SLACK)
        i += at
        exact = np.concatenate([pair_cosines(a[i[s:s + PAIRS]], b[j[s:s + PAIRS]]) for s in range(0, len(i), PAIRS)])
        best = best_rows(i, j, exact, limit)
        found.append((i[best], j[best], exact[best]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _nearest_in_blocks(limit: int):
    """Grouped function over two blocks: each page's nearest in the other block, under both encoders."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        group = group.sort_values(PAGE)
        sides = [group[group["block"] == block] for block in (low, high)]
        found = []
        for left, right in [sides] if low == high else [sides, sides[::-1]]:
            if not len(left) or not len(right):
                continue
            for encoder in ("old", "new"):
                i, j, score = nearest_rows(np.stack(left[encoder]), np.stack(right[encoder]), limit, low == high)
                found.append(pd.DataFrame({
                    "document_id": left["document_id"].to_numpy()[i], "page_number": left["page_number"].to_numpy()[i],
                    "encoder": encoder, "near_document": right["document_id"].to_numpy()[j],
                    "near_page": right["page_number"].to_numpy()[j], "score": score}))
        return pd.concat(found) if found else pd.DataFrame(columns=_NEAR_COLUMNS)
    return run


_NEAR = "document_id string, page_number int, encoder string, near_document string, near_page int, score double"
_NEAR_COLUMNS = [field.split()[0] for field in _NEAR.split(", ")]


def compare_encoders(pages: DataFrame, old: str = OLD_ENCODER, new: str = NEW_ENCODER, dimension: int = DIMENSION,
                     neighbours: int = NEIGHBOURS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(document_id, page_number, neighbours, shared, overlap) for every page that both encoders have encoded.

    ``shared`` of a page's ``neighbours`` nearest pages are the same under both
    encoders. A low ``overlap`` tells that searches will answer differently. It is
    null for a page without any other to compare with.
    """
    ship_library(pages.sparkSession)
    both = materialize(vectors_of_both(pages, old, new, dimension))
    blocks = max(1, math.ceil(both.count() / block_rows))
    block, other = F.col("block"), F.col("other")
    near = (both.withColumn("block", F.pmod(F.xxhash64(*PAGE), F.lit(blocks)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .withColumn("low", F.least(block, other)).withColumn("high", F.greatest(block, other)).drop("other")
            .groupBy("low", "high").applyInPandas(_nearest_in_blocks(neighbours), _NEAR))
    order = Window.partitionBy(*PAGE, "encoder").orderBy(F.desc("score"), "near_document", "near_page")
    best = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    lists = [F.collect_list(F.when(F.col("encoder") == e, F.struct("near_document", "near_page"))) for e in ("old", "new")]
    counted = best.groupBy(*PAGE).agg(F.size(lists[0]).alias("neighbours"),
                                      F.size(F.array_intersect(*lists)).alias("shared"))
    return (both.select(*PAGE).join(counted, PAGE, "left").na.fill(0, ["neighbours", "shared"])
            .withColumn("overlap", F.try_divide("shared", "neighbours")))


COMPARE_ENCODERS_SQL = f"""
WITH v AS (SELECT document_id, page_number, encoder_id, written_at, page_id, {COLUMN_MEAN_SQL} AS v FROM page_tokens
           WHERE {VALID_MATRIX_SQL} AND len(tokens[1]) = {DIMENSION}),
u AS (SELECT * FROM v WHERE len(list_filter(v, lambda x: x <> 0)) > 0
      QUALIFY row_number() OVER (PARTITION BY document_id, page_number, encoder_id ORDER BY written_at DESC, page_id DESC) = 1),
p AS (SELECT a.document_id AS d, a.page_number AS n, a.v AS old, b.v AS new
      FROM u a JOIN u b ON a.document_id = b.document_id AND a.page_number = b.page_number
      WHERE a.encoder_id = '{OLD_ENCODER}' AND b.encoder_id = '{NEW_ENCODER}'),
s AS (SELECT p.d, p.n,
             row_number() OVER (PARTITION BY p.d, p.n ORDER BY list_cosine_similarity(p.old, q.old) DESC, q.d, q.n) AS r_old,
             row_number() OVER (PARTITION BY p.d, p.n ORDER BY list_cosine_similarity(p.new, q.new) DESC, q.d, q.n) AS r_new
      FROM p JOIN p q ON p.d <> q.d OR p.n <> q.n),
c AS (SELECT p.d, p.n, count(*) FILTER (r_old <= {NEIGHBOURS})::INT AS neighbours,
             count(*) FILTER (r_old <= {NEIGHBOURS} AND r_new <= {NEIGHBOURS})::INT AS shared
      FROM p LEFT JOIN s ON p.d = s.d AND p.n = s.n GROUP BY ALL)
SELECT d AS document_id, n AS page_number, neighbours, shared,
       CASE WHEN neighbours > 0 THEN shared / neighbours END AS overlap FROM c"""


def compare_encoders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the new encoder changes which pages are similar, page by page. Reads ``page_tokens``."""
    return compare_encoders(read_table(spark, tables_dir, "page_tokens"))
