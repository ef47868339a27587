"""Jobs over the shared documents table: known sizes and DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_rows, rows_of
from termweights.jobs import corpus_jobs as cj


def test_documents_sizes_at_sf001(spark):
    base = data_dir("sf0.01")
    counts = cj.documents_term_counts(spark, base)
    assert counts.count() == 220_433
    assert counts.agg({"f": "sum"}).collect()[0][0] == 339_016
    assert cj.documents_top_terms(spark, base).count() == 4_970
    assert cj.documents_tfidf(spark, base).count() == 220_433
    assert dict(cj.documents_term_counts(spark, base).dtypes)["doc_id"] == "bigint"


@pytest.mark.parametrize(
    "job,sql",
    [
        (cj.documents_term_counts, cj.DOCUMENTS_TERM_COUNTS_SQL),
        (cj.documents_top_terms, cj.DOCUMENTS_TOP_TERMS_SQL),
        (cj.documents_tfidf, cj.DOCUMENTS_TFIDF_SQL),
    ],
)
def test_documents_match_sql(spark, job, sql):
    base = data_dir("sf0.001")
    assert rows_of(job(spark, base)) == duck_rows(base, sql)
