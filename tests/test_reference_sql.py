"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledgerlens.plans import enrichment, loading, maintenance
from tests.oracle import assert_same_rows

WRITING = [
    (maintenance.standardize_labels, maintenance.STANDARDIZE_LABELS_SQL),
    (loading.incremental_insert, loading.INCREMENTAL_INSERT_SQL),
    (loading.etl_load_analytics, loading.ETL_LOAD_ANALYTICS_SQL),
    (loading.partitioned_layout, loading.PARTITIONED_LAYOUT_SQL),
    (enrichment.update_embeddings, enrichment.UPDATE_EMBEDDINGS_SQL),
    (enrichment.resume_vector_update, enrichment.RESUME_VECTOR_UPDATE_SQL),
    (enrichment.merge_predictions, enrichment.MERGE_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", WRITING, ids=[q.__name__ for q, _ in WRITING])
def test_writing_job_matches_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), small_dir, sql)
