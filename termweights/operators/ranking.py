"""Ranking: top terms per group and sorted quick-look reports.

Per-group top-n uses ``row_number`` over a window with a rank filter, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle: a hot group
sends at most ``n`` rows per map task. Ties are broken by the term (byte order),
so every ranking is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1."""
    if n <= 0:
        return df.withColumn(rank, F.lit(None).cast("bigint")).where(F.lit(False))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("bigint")).where(F.col(rank) <= n)


def top_overall(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table by ``order``, numbered from 1.

    The limit runs first as a distributed top-k (each task keeps ``k`` rows),
    so numbering touches only ``k`` rows.
    """
    if k <= 0:
        return df.withColumn(rank, F.lit(None).cast("bigint")).where(F.lit(False))
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank, F.row_number().over(w).cast("bigint"))


def weight_order(col: str) -> Column:
    """Descending order on a double rounded to 9 places, so tiny float noise never reorders."""
    return F.round(F.col(col), 9).desc()


def top_terms(counts: DataFrame, n: int = 5) -> DataFrame:
    """``(doc_id, rank, term, f)``: each document's ``n`` most frequent terms."""
    ranked = top_per_group(counts, ["doc_id"], [F.col("f").desc(), F.col("term")], n)
    return ranked.select("doc_id", "rank", "term", "f")


def top_terms_by_tfidf(tfidf_table: DataFrame, n: int = 5) -> DataFrame:
    """``(doc_id, rank, term, tfidf)``: each document's ``n`` highest-weighted terms."""
    ranked = top_per_group(tfidf_table, ["doc_id"], [weight_order("tfidf"), F.col("term")], n)
    return ranked.select("doc_id", "rank", "term", "tfidf")


def sorted_tfidf_report(tfidf_table: DataFrame, limit: int = 30) -> DataFrame:
    """``(pos, doc_id, term, tfidf)``: the first rows by document, then weight descending."""
    order = [F.col("doc_id"), weight_order("tfidf"), F.col("term")]
    return top_overall(tfidf_table, order, limit, rank="pos").select("pos", "doc_id", "term", "tfidf")


def sorted_top_terms_report(top: DataFrame, limit: int = 15) -> DataFrame:
    """``(pos, doc_id, rank, term, f)``: the first rows of a top-n table by document, then rank."""
    order = [F.col("doc_id"), F.col("rank")]
    return top_overall(top, order, limit, rank="pos").select("pos", "doc_id", "rank", "term", "f")


def global_top_terms(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, term, occurrences, df)``: the corpus's ``k`` most frequent terms."""
    per_term = counts.groupBy("term").agg(
        F.sum("f").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("df")
    )
    order = [F.col("occurrences").desc(), F.col("term")]
    return top_overall(per_term, order, k).select("rank", "term", "occurrences", "df")


def top_weighted_pairs(tfidf_table: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, doc_id, term, tfidf)``: the ``k`` largest weights of the whole corpus."""
    order = [weight_order("tfidf"), F.col("doc_id"), F.col("term")]
    return top_overall(tfidf_table, order, k).select("rank", "doc_id", "term", "tfidf")
