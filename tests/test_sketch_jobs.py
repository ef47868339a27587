"""Sketch jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import bisect
import math

import pytest

from conftest import data_dir
from termweights.jobs import corpus_jobs as cj
from termweights.jobs import sketch_jobs as kj


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_vocabulary_estimate_within_five_percent(spark, base):
    exact = cj.document_frequency(spark, base).count()
    est = kj.approx_vocabulary_size(spark, base).collect()[0]["vocabulary_est"]
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_terms_bounds(spark, base):
    phi, eps = 0.001, 0.0001
    counts = {r["term"]: r["occurrences"] for r in cj.vocabulary_stats(spark, base).collect()}
    m = sum(counts.values())
    got = {r["term"]: r["count_est"] for r in kj.approx_heavy_terms(spark, base, phi, eps).collect()}
    for term, c in counts.items():
        if c >= phi * m:
            assert term in got
        if c < (phi - eps) * m:
            assert term not in got
    for term, est in got.items():
        assert counts[term] - eps * m <= est <= counts[term]


def test_heavy_terms_with_tight_counters(spark, base):
    # Few counters per partition force the summaries to prune; bounds must still hold.
    phi, eps = 0.01, 0.005
    counts = {r["term"]: r["occurrences"] for r in cj.vocabulary_stats(spark, base).collect()}
    m = sum(counts.values())
    got = {r["term"]: r["count_est"] for r in kj.approx_heavy_terms(spark, base, phi, eps).collect()}
    for term, c in counts.items():
        if c >= phi * m:
            assert term in got
    for term, est in got.items():
        assert counts[term] - eps * m <= est <= counts[term]


def test_document_frequency_estimate(spark, base):
    exact = {r["term"]: r["df"] for r in cj.document_frequency(spark, base).collect()}
    est = {r["term"]: r["df_est"] for r in kj.approx_document_frequency(spark, base).collect()}
    assert set(est) == set(exact)
    close = sum(1 for t, df in exact.items() if abs(est[t] - df) <= max(1, 0.05 * df))
    assert close >= 0.99 * len(exact)
    assert all(abs(est[t] - df) <= 0.2 * df + 2 for t, df in exact.items())


def test_idf_quantiles_rank_error(spark, base):
    values = sorted(r["idf"] for r in cj.idf_weights(spark, base).collect())
    n = len(values)
    rows = kj.approx_idf_quantiles(spark, base).collect()
    assert sorted(r["p"] for r in rows) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        lo = bisect.bisect_left(values, r["idf_q"])
        hi = bisect.bisect_right(values, r["idf_q"])
        assert hi > lo, "estimate must be a value of the table"
        target = r["p"] * n
        assert min(abs(pos - target) for pos in range(lo, hi + 1)) <= math.ceil(0.01 * n)
