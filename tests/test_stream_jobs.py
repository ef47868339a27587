"""Streaming jobs drained over the landed table match their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_rows, rows_of
from termweights.jobs import stream_jobs as st

CASES = [
    ("stream_term_counts", st.stream_term_counts, st.STREAM_TERM_COUNTS_SQL),
    ("stream_hourly_term_counts", st.stream_hourly_term_counts, st.STREAM_HOURLY_TERM_COUNTS_SQL),
    ("stream_sliding_top_terms", st.stream_sliding_top_terms, st.STREAM_SLIDING_TOP_TERMS_SQL),
    ("stream_new_terms", st.stream_new_terms, st.STREAM_NEW_TERMS_SQL),
    ("stream_score_with_saved_idf", st.stream_score_with_saved_idf, st.STREAM_SCORE_WITH_SAVED_IDF_SQL),
    ("stream_current_doc_totals", st.stream_current_doc_totals, st.STREAM_CURRENT_DOC_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    have = rows_of(job(spark, base))
    want = duck_rows(base, sql)
    assert len(have) == len(want)
    assert have == want


@pytest.mark.parametrize("name", [
    "stream_current_doc_totals", "stream_hourly_term_counts", "stream_new_terms",
    "stream_score_with_saved_idf", "stream_sliding_top_terms", "stream_term_counts",
])
def test_table_may_be_a_folder_of_files(spark, scratch, name):
    base, job = data_dir("sf0.001"), {c[0]: c[1] for c in CASES}[name]
    for table in ("corpus_lines", "stage_lines"):
        spark.read.parquet(f"{base}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    assert rows_of(job(spark, scratch)) == rows_of(job(spark, base))
