"""Free-text search over a corpus by tfidf."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.operators.ranking import top_overall, weight_order
from termweights.operators.text import analyze
from termweights.operators.weights import Weights, idf, tf, tfidf


def query_terms(query_rows: DataFrame) -> DataFrame:
    """Distinct terms of the query text in ``query_rows.line``, by the corpus rules."""
    rows = query_rows.select(F.lit("query").alias("doc_id"), "line")
    return analyze(rows).select("term").distinct()


def rank_documents(weights: Weights, query_rows: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, doc_id, score, matched)``: documents by the summed tfidf of the query's terms.

    The query's terms are bounded by the length of its text, so they are
    broadcast to the counts; only the counts of those terms are weighed.
    """
    asked = weights.counts.join(F.broadcast(query_terms(query_rows)), "term")
    shares = tf(asked, weights.totals)
    scores = tfidf(shares, idf(shares, weights.size)).groupBy("doc_id").agg(
        F.sum("tfidf").alias("score"), F.count(F.lit(1)).alias("matched")
    )
    ranked = top_overall(scores, [weight_order("score"), F.col("doc_id")], k)
    return ranked.select("rank", "doc_id", "score", "matched")
