"""Each query against its DuckDB SQL over the same tables."""

import pytest

from oracle import assert_same, duck_connection, tables_dir
from pagevec.operators import catalog as C
from pagevec.operators import collection as K
from pagevec.operators import duplicates as D
from pagevec.operators import encoders as N
from pagevec.operators import history as H
from pagevec.operators import pages as P
from pagevec.operators import search as S
from pagevec.operators import shortlists as L
from pagevec.plans import ingest as I
from pagevec.plans import migrate as M
from pagevec.operators import uploads as U
from pagevec.operators import vectors as V

CASES = [
    ("token_shape", V.token_shape_job, V.TOKEN_SHAPE_SQL),
    ("mean_pool", V.mean_pool_job, V.MEAN_POOL_SQL),
    ("page_stats", V.page_stats_job, V.PAGE_STATS_SQL),
    ("preview_embeddings", V.preview_embeddings_job, V.PREVIEW_EMBEDDINGS_SQL),
    ("check_dimension", V.check_dimension_job, V.CHECK_DIMENSION_SQL),
    ("validate_points", V.validate_points_job, V.VALIDATE_POINTS_SQL),
    ("validate_page_tokens", V.validate_page_tokens_job, V.VALIDATE_PAGE_TOKENS_SQL),
    ("normalize_vectors", V.normalize_vectors_job, V.NORMALIZE_VECTORS_SQL),
    ("vector_norm_summary", V.vector_norm_summary_job, V.VECTOR_NORM_SUMMARY_SQL),
    ("collection_centroid", V.collection_centroid_job, V.COLLECTION_CENTROID_SQL),
    ("document_vectors", V.document_vectors_job, V.DOCUMENT_VECTORS_SQL),
    ("list_documents", C.list_documents_job, C.LIST_DOCUMENTS_SQL),
    ("list_documents_capped", C.list_documents_capped_job, C.LIST_DOCUMENTS_CAPPED_SQL),
    ("scan_points", C.scan_points_job, C.SCAN_POINTS_SQL),
    ("scroll_points", C.scroll_points_job, C.SCROLL_POINTS_SQL),
    ("collection_stats", C.collection_stats_job, C.COLLECTION_STATS_SQL),
    ("ingest_receipts", C.ingest_receipts_job, C.INGEST_RECEIPTS_SQL),
    ("embedding_summary", C.embedding_summary_job, C.EMBEDDING_SUMMARY_SQL),
    ("build_manifests", C.build_manifests_job, C.BUILD_MANIFESTS_SQL),
    ("encoder_usage", C.encoder_usage_job, C.ENCODER_USAGE_SQL),
    ("token_count_histogram", C.token_count_histogram_job, C.TOKEN_COUNT_HISTOGRAM_SQL),
    ("run_summary", C.run_summary_job, C.RUN_SUMMARY_SQL),
    ("page_stats_by_document", C.page_stats_by_document_job, C.PAGE_STATS_BY_DOCUMENT_SQL),
    ("reingested_documents", C.reingested_documents_job, C.REINGESTED_DOCUMENTS_SQL),
    ("incomplete_documents", C.incomplete_documents_job, C.INCOMPLETE_DOCUMENTS_SQL),
    ("duplicate_page_writes", C.duplicate_page_writes_job, C.DUPLICATE_PAGE_WRITES_SQL),
    ("stem_collisions", C.stem_collisions_job, C.STEM_COLLISIONS_SQL),
    ("restart_stopped_runs", C.restart_stopped_runs_job, C.RESTART_STOPPED_RUNS_SQL),
    ("encoder_daily_volume", C.encoder_daily_volume_job, C.ENCODER_DAILY_VOLUME_SQL),
    ("conflicting_document_metadata", C.conflicting_document_metadata_job,
     C.CONFLICTING_DOCUMENT_METADATA_SQL),
    ("search_candidate_counts", S.search_candidate_counts_job, S.SEARCH_CANDIDATE_COUNTS_SQL),
    ("read_uploads", U.read_uploads_job, U.READ_UPLOADS_SQL),
    ("dedupe_uploads", U.dedupe_uploads_job, U.DEDUPE_UPLOADS_SQL),
    ("classify_files", U.classify_files_job, U.CLASSIFY_FILES_SQL),
    ("assign_ids", U.assign_ids_job, U.ASSIGN_IDS_SQL),
    ("route_rejects", U.route_rejects_job, U.ROUTE_REJECTS_SQL),
    ("reject_summary", U.reject_summary_job, U.REJECT_SUMMARY_SQL),
    ("late_uploads", U.late_uploads_job, U.LATE_UPLOADS_SQL),
    ("out_of_order_uploads", U.out_of_order_uploads_job, U.OUT_OF_ORDER_UPLOADS_SQL),
    ("ingest_volume_by_day", U.ingest_volume_by_day_job, U.INGEST_VOLUME_BY_DAY_SQL),
    ("duplicate_uploads_by_content", U.duplicate_uploads_by_content_job,
     U.DUPLICATE_UPLOADS_BY_CONTENT_SQL),
    ("scan_files", U.scan_files_job, U.SCAN_FILES_SQL),
    ("explode_pages", P.explode_pages_job, P.EXPLODE_PAGES_SQL),
    ("load_images", P.load_images_job, P.LOAD_IMAGES_SQL),
    ("embed_pages", P.embed_pages_job, P.EMBED_PAGES_SQL),
    ("ensure_collection", K.ensure_collection_job, K.ENSURE_COLLECTION_SQL),
    ("delete_documents", K.delete_documents_job, K.DELETE_DOCUMENTS_SQL),
    ("compact_collection", K.compact_collection_job, K.COMPACT_COLLECTION_SQL),
    ("upsert_points", K.upsert_points_job, K.UPSERT_POINTS_SQL),
    ("replace_documents", K.replace_documents_job, K.REPLACE_DOCUMENTS_SQL),
    ("ingest_uploads", I.ingest_uploads_job, I.INGEST_UPLOADS_SQL),
    ("ingest_pdf_uploads", I.ingest_pdf_uploads_job, I.INGEST_PDF_UPLOADS_SQL),
    ("ingest_image_uploads", I.ingest_image_uploads_job, I.INGEST_IMAGE_UPLOADS_SQL),
    ("replay_collection", H.replay_collection_job, H.REPLAY_COLLECTION_SQL),
    ("search_as_of", H.search_as_of_job, H.SEARCH_AS_OF_SQL),
    ("collection_growth", H.collection_growth_job, H.COLLECTION_GROWTH_SQL),
    ("deletion_receipts", H.deletion_receipts_job, H.DELETION_RECEIPTS_SQL),
    ("drop_superseded_copies", H.drop_superseded_copies_job, H.DROP_SUPERSEDED_COPIES_SQL),
    ("search_pages", S.search_pages_job, S.SEARCH_PAGES_SQL),
    ("search_documents", S.search_documents_job, S.SEARCH_DOCUMENTS_SQL),
    ("maxsim_search", S.maxsim_search_job, S.MAXSIM_SEARCH_SQL),
    ("maxsim_rerank", S.maxsim_rerank_job, S.MAXSIM_RERANK_SQL),
    ("rerank_shortlist_size", L.rerank_shortlist_size_job, L.RERANK_SHORTLIST_SIZE_SQL),
    ("migrate_encoder", M.migrate_encoder_job, M.MIGRATE_ENCODER_SQL),
    ("compare_encoders", N.compare_encoders_job, N.COMPARE_ENCODERS_SQL),
    ("similar_documents", S.similar_documents_job, S.SIMILAR_DOCUMENTS_SQL),
    ("near_duplicate_pages", D.near_duplicate_pages_job, D.NEAR_DUPLICATE_PAGES_SQL),
    ("duplicate_page_groups", D.duplicate_page_groups_job, D.DUPLICATE_PAGE_GROUPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, scale, name, job, sql):
    path = tables_dir(scale)
    df = job(spark, path)
    assert_same(df, duck_connection(path), sql)
