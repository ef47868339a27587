"""Saved-stage readers, stage jobs and batch-run jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_rows, rows_of
from termweights.jobs import run_jobs as rj
from termweights.jobs import saved_jobs as sj

CASES = [
    ("read_saved_counts", sj.read_saved_counts, sj.READ_SAVED_COUNTS_SQL),
    ("read_saved_totals", sj.read_saved_totals, sj.READ_SAVED_TOTALS_SQL),
    ("read_saved_tf", sj.read_saved_tf, sj.READ_SAVED_TF_SQL),
    ("read_saved_tfidf", sj.read_saved_tfidf, sj.READ_SAVED_TFIDF_SQL),
    ("read_saved_idf", sj.read_saved_idf, sj.READ_SAVED_IDF_SQL),
    ("read_saved_top_terms", sj.read_saved_top_terms, sj.READ_SAVED_TOP_TERMS_SQL),
    ("tf_job_from_saved_counts", sj.tf_job_from_saved_counts, sj.TF_JOB_FROM_SAVED_COUNTS_SQL),
    ("idf_job_from_saved_tf", sj.idf_job_from_saved_tf, sj.IDF_JOB_FROM_SAVED_TF_SQL),
    ("tfidf_job_from_saved", sj.tfidf_job_from_saved, sj.TFIDF_JOB_FROM_SAVED_SQL),
    ("top_n_job_from_saved_counts", sj.top_n_job_from_saved_counts, sj.TOP_N_JOB_FROM_SAVED_COUNTS_SQL),
    ("saved_runs_inventory", sj.saved_runs_inventory, sj.SAVED_RUNS_INVENTORY_SQL),
    ("saved_lines_quarantine", sj.saved_lines_quarantine, sj.SAVED_LINES_QUARANTINE_SQL),
    ("score_with_saved_idf", sj.score_with_saved_idf, sj.SCORE_WITH_SAVED_IDF_SQL),
    ("idf_drift_vs_saved", sj.idf_drift_vs_saved, sj.IDF_DRIFT_VS_SAVED_SQL),
    ("tfidf_full_run", rj.tfidf_full_run, rj.TFIDF_FULL_RUN_SQL),
    ("term_count_job", rj.term_count_job, rj.TERM_COUNT_JOB_SQL),
    ("export_counts_and_totals_tsv", rj.export_counts_and_totals_tsv, rj.EXPORT_COUNTS_AND_TOTALS_TSV_SQL),
    ("export_top_terms_tsv", rj.export_top_terms_tsv, rj.EXPORT_TOP_TERMS_TSV_SQL),
    ("rebuild_runs_from_saved_counts", sj.rebuild_runs_from_saved_counts, sj.REBUILD_RUNS_FROM_SAVED_COUNTS_SQL),
    ("rerun_into_same_folder", rj.rerun_into_same_folder, rj.RERUN_INTO_SAME_FOLDER_SQL),
    ("persist_idf_for_reuse", rj.persist_idf_for_reuse, rj.PERSIST_IDF_FOR_REUSE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    have = rows_of(job(spark, base))
    want = duck_rows(base, sql)
    assert len(have) == len(want)
    assert have == want


def test_saved_idf_scores_a_corpus_and_spares_its_neighbours(spark, scratch):
    base = data_dir("sf0.001")
    rj.export_top_terms_tsv(spark, base, 3, out=scratch)
    before = rows_of(spark.read.text(f"{scratch}/top3_freq"))
    for _ in range(2):
        rj.persist_idf_for_reuse(spark, base, out=scratch)
    scored = sj.score_with_saved_idf(spark, base, f"{scratch}/step3_idf")
    assert rows_of(scored) == duck_rows(base, rj.TFIDF_FULL_RUN_SQL)
    assert rows_of(spark.read.text(f"{scratch}/top3_freq")) == before


@pytest.mark.parametrize("job", [rj.tfidf_full_run, rj.rerun_into_same_folder, rj.export_tfidf_tsv], ids=lambda job: job.__name__)
def test_saved_tables_are_compressed(spark, scratch, job):
    job(spark, data_dir("sf0.001"), out=scratch)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(scratch).select("path").collect()
    assert files and all(file["path"].endswith(".txt.gz") for file in files)
