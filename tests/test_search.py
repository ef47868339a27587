"""Free-text search against the whole tfidf table."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck_rows, rows_of
from termweights.jobs import corpus_jobs as cj
from termweights.jobs.oracle import CORPUS_CTES


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ranking_equals_summed_tfidf(spark, folder):
    base = data_dir(folder)
    top = [r.term for r in cj.global_top_terms(spark, base).limit(2).collect()]
    want = duck_rows(base, CORPUS_CTES + f"""
        SELECT row_number() OVER (ORDER BY round(sum(tfidf), 9) DESC, doc_id) AS rank, doc_id, sum(tfidf), count(*)
        FROM tfidf WHERE term IN ('{top[0]}', '{top[1]}') GROUP BY doc_id QUALIFY rank <= 10""")
    assert want and rows_of(cj.rank_docs_for_query(spark, base, f"The {top[0].upper()}, {top[1]}! {top[0]}")) == want
    assert cj.rank_docs_for_query(spark, base, "the of").count() == 0
