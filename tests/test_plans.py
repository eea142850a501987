"""Physical plans keep the properties the operators promise at scale."""

import re

from oracle import tables_dir
from pagevec.operators import catalog, collection, search, vectors
from pagevec.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*)", plan)


def test_listing_prunes_vectors_and_shuffles_once(spark):
    plan = _plan(catalog.list_documents(read_table(spark, tables_dir(), "page_vectors")))
    assert all("vector" not in s for s in _read_schemas(plan))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_pooling_and_statistics_stay_in_the_scan_stage(spark):
    pages = read_table(spark, tables_dir(), "page_tokens")
    for df in (vectors.mean_pool(pages), vectors.page_stats(pages), vectors.token_shape(pages)):
        assert "Exchange" not in _plan(df)


def test_search_limits_each_batch_and_task_before_the_shuffle(spark):
    path = tables_dir()
    plan = _plan(search.search_pages(read_table(spark, path, "page_vectors"),
                                     read_table(spark, path, "search_requests")))
    assert "MapInArrow" in plan.split("Exchange hashpartitioning", 1)[1]
    assert plan.count("WindowGroupLimit") >= 2
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_deletion_broadcasts_the_requests_and_never_moves_points(spark):
    path = tables_dir()
    plan = _plan(collection.delete_documents(read_table(spark, path, "page_vectors"),
                                             read_table(spark, path, "delete_requests")))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    points_side = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in points_side


def test_scroll_is_a_bounded_top_k(spark):
    plan = _plan(catalog.scan_points(read_table(spark, tables_dir(), "page_vectors"), limit=50))
    assert "TakeOrderedAndProject" in plan
    assert "Window" not in plan


def test_ingest_moves_file_bytes_only_for_redelivered_uploads(spark):
    from pagevec.plans import ingest
    plan = _plan(ingest.page_rows(read_table(spark, tables_dir(), "uploads"), "r", 128))
    exchanges = re.findall(r"Exchange hashpartitioning", plan)
    assert len(exchanges) == 1
    below = plan.split("Exchange hashpartitioning", 1)[1]
    assert "LeftSemi" in below and "LeftAnti" in plan.split("Exchange hashpartitioning", 1)[0]
