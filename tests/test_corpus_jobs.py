"""Corpus jobs against their DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_rows, rows_of
from termweights.jobs import corpus_jobs as cj

CASES = [
    ("read_corpus", cj.read_corpus, cj.READ_CORPUS_SQL),
    ("raw_tokens", cj.raw_tokens, cj.RAW_TOKENS_SQL),
    ("content_tokens", cj.content_tokens, cj.CONTENT_TOKENS_SQL),
    ("term_counts", cj.term_counts, cj.TERM_COUNTS_SQL),
    ("doc_totals", cj.doc_totals, cj.DOC_TOTALS_SQL),
    ("corpus_size", cj.corpus_size, cj.CORPUS_SIZE_SQL),
    ("tf_weights", cj.tf_weights, cj.TF_WEIGHTS_SQL),
    ("idf_weights", cj.idf_weights, cj.IDF_WEIGHTS_SQL),
    ("tfidf_weights", cj.tfidf_weights, cj.TFIDF_WEIGHTS_SQL),
    ("top_terms_by_count", cj.top_terms_by_count, cj.TOP_TERMS_BY_COUNT_SQL),
    ("top_terms_by_tfidf", cj.top_terms_by_tfidf, cj.TOP_TERMS_BY_TFIDF_SQL),
    ("keep_stopwords_counts", cj.keep_stopwords_counts, cj.KEEP_STOPWORDS_COUNTS_SQL),
    ("min_length_counts", cj.min_length_counts, cj.MIN_LENGTH_COUNTS_SQL),
    ("stopword_set_counts", cj.stopword_set_counts, cj.STOPWORD_SET_COUNTS_SQL),
    ("document_frequency", cj.document_frequency, cj.DOCUMENT_FREQUENCY_SQL),
    ("vocabulary_stats", cj.vocabulary_stats, cj.VOCABULARY_STATS_SQL),
    ("corpus_summary", cj.corpus_summary, cj.CORPUS_SUMMARY_SQL),
    ("global_top_terms", cj.global_top_terms, cj.GLOBAL_TOP_TERMS_SQL),
    ("hapax_terms", cj.hapax_terms, cj.HAPAX_TERMS_SQL),
    ("doc_profile", cj.doc_profile, cj.DOC_PROFILE_SQL),
    ("doc_vector_norms", cj.doc_vector_norms, cj.DOC_VECTOR_NORMS_SQL),
    ("top_weighted_pairs", cj.top_weighted_pairs, cj.TOP_WEIGHTED_PAIRS_SQL),
    ("non_ascii_loss_per_doc", cj.non_ascii_loss_per_doc, cj.NON_ASCII_LOSS_PER_DOC_SQL),
    ("sorted_tfidf_report", cj.sorted_tfidf_report, cj.SORTED_TFIDF_REPORT_SQL),
    ("sorted_top_terms_report", cj.sorted_top_terms_report, cj.SORTED_TOP_TERMS_REPORT_SQL),
    ("tf_sum_audit", cj.tf_sum_audit, cj.TF_SUM_AUDIT_SQL),
    ("idf_sum_audit", cj.idf_sum_audit, cj.IDF_SUM_AUDIT_SQL),
    ("empty_documents", cj.empty_documents, cj.EMPTY_DOCUMENTS_SQL),
    ("doc_length_histogram", cj.doc_length_histogram, cj.DOC_LENGTH_HISTOGRAM_SQL),
    ("top_terms_per_folder", cj.top_terms_per_folder, cj.TOP_TERMS_PER_FOLDER_SQL),
    ("idf_per_folder_corpus", cj.idf_per_folder_corpus, cj.IDF_PER_FOLDER_CORPUS_SQL),
    ("inverted_index", cj.inverted_index, cj.INVERTED_INDEX_SQL),
    ("tfidf_sparse_vectors", cj.tfidf_sparse_vectors, cj.TFIDF_SPARSE_VECTORS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    base = data_dir(folder)
    got = job(spark, base)
    want = duck_rows(base, sql)
    have = rows_of(got)
    assert len(have) == len(want)
    assert have == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("block_length", [1, 3, 1000])
def test_posting_blocks_cover_each_posting_once(spark, folder, block_length):
    base = data_dir(folder)
    want = {term: (df, list(ids)) for term, df, ids in duck_rows(base, cj.INVERTED_INDEX_SQL)}
    have = {}
    for r in cj.inverted_index_blocks(spark, base, block_length).collect():
        assert 1 <= r.n_postings == len(r.doc_ids) <= block_length
        assert r.doc_ids == sorted(r.doc_ids)
        assert 0 <= r.bucket < -(-r.df // block_length)
        have.setdefault(r.term, []).append(r)
    assert set(have) == set(want)
    for term, blocks in have.items():
        df, ids = want[term]
        assert {b.df for b in blocks} == {df}
        assert sorted(i for b in blocks for i in b.doc_ids) == ids
        assert len({(b.bucket, b.piece) for b in blocks}) == len(blocks)


def test_idf_per_folder_splits_the_text_once(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        plan = cj.idf_per_folder_corpus(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert plan.count("Generate explode") == 1


@pytest.mark.parametrize("job", [cj.doc_totals, cj.corpus_size], ids=lambda job: job.__name__)
def test_totals_are_added_up_without_counting_each_term(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(doc_id" in plan and "hashpartitioning(term" not in plan
