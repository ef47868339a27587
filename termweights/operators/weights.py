"""Counts and weights: f, total, N, tf, idf and tfidf as DataFrame transforms.

The weighting is the project's own: ``idf(t) = ln(N / Σ_d tf(t,d))`` with
``N`` the number of documents that keep at least one term. It is *not* the
textbook ``ln(N / df)``, and there is no smoothing.

Every aggregate here is a ``groupBy`` with map-side partial aggregation, so a
hot document or a hot term is combined on each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def term_counts(tokens: DataFrame) -> DataFrame:
    """``(term, doc_id, f)``: occurrences of each term in each document."""
    return tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("f")).select("term", "doc_id", "f")


def doc_totals(counts: DataFrame) -> DataFrame:
    """``(doc_id, total)``: surviving tokens per document, the sum of its counts."""
    return counts.groupBy("doc_id").agg(F.sum("f").cast("bigint").alias("total"))


def corpus_size(totals: DataFrame) -> DataFrame:
    """One row ``(n_docs)``: documents with at least one term.

    Reading ``total`` keeps the count column alive in the plan, so this branch
    shares the shuffle of the counts with tf instead of tokenizing again.
    """
    return totals.where(F.col("total") > 0).agg(F.count(F.lit(1)).alias("n_docs"))


def tf(counts: DataFrame, totals: DataFrame | None = None, keep_f: bool = False) -> DataFrame:
    """``(term, doc_id, tf)`` with ``tf = f / total``.

    Without ``totals`` they are derived from ``counts``. Given totals (for
    example read back from saved files) are summed per document first, and a
    document whose total is zero or missing is dropped.

    The division is an equi-join on ``doc_id`` rather than a window: a window
    would hold a hot document's whole vocabulary in one task, while a join
    lets adaptive execution split a skewed partition.
    """
    if totals is None:
        totals = doc_totals(counts)
    else:
        totals = totals.groupBy("doc_id").agg(F.sum("total").alias("total"))
    totals = totals.where(F.col("total") != 0)
    extra = ["f"] if keep_f else []
    return counts.join(totals, "doc_id").select(
        "term", "doc_id", *extra, (F.col("f").cast("double") / F.col("total")).alias("tf")
    )


def tf_sums(tf_table: DataFrame) -> DataFrame:
    """``(term, tf_sum)``: summed relative frequency per term."""
    return tf_table.groupBy("term").agg(F.sum("tf").alias("tf_sum"))


def idf_from_sums(sums: DataFrame, size: DataFrame, clamp: bool = False) -> DataFrame:
    """``(term, idf)`` from ``(term, tf_sum)`` and a one-row ``(n_docs)``.

    Terms whose sum is not positive, or a corpus with no documents, give no
    row; the guard runs before the division.
    """
    joined = sums.crossJoin(F.broadcast(size.select("n_docs")))
    joined = joined.where((F.col("tf_sum") > 0) & (F.col("n_docs") > 0))
    idf_value = F.log(F.col("n_docs") / F.col("tf_sum"))
    if clamp:
        idf_value = F.greatest(idf_value, F.lit(0.0))
    return joined.select("term", idf_value.alias("idf"))


def idf(tf_table: DataFrame, size: DataFrame) -> DataFrame:
    """``(term, idf)`` with ``idf = ln(N / Σ_d tf)``; ``size`` is the one-row corpus size."""
    return idf_from_sums(tf_sums(tf_table), size)


def tfidf(tf_table: DataFrame, idf_table: DataFrame) -> DataFrame:
    """``(doc_id, term, tfidf)``: tf times idf; terms without an idf are dropped.

    The join is left to the planner: the idf table grows with the vocabulary,
    so it is broadcast only when adaptive execution measures it as small.
    """
    return tf_table.join(idf_table, "term").select(
        "doc_id", "term", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def document_frequency(counts: DataFrame) -> DataFrame:
    """``(term, df)``: number of documents containing each term."""
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def check_tf_sums(tf_table: DataFrame, tol: float = 1e-9) -> DataFrame:
    """``(doc_id, tf_sum, ok)``: whether each document's tf values add up to one."""
    return (
        tf_table.groupBy("doc_id")
        .agg(F.sum("tf").alias("tf_sum"))
        .select("doc_id", "tf_sum", (F.abs(F.col("tf_sum") - 1.0) <= tol).alias("ok"))
    )


def check_idf_sum(idf_table: DataFrame, size: DataFrame, tol: float = 1e-9) -> DataFrame:
    """One row ``(n_docs, n_terms, exp_sum, ok)``: Σ exp(-idf) over all terms must be one."""
    sums = idf_table.agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.coalesce(F.sum(F.exp(-F.col("idf"))), F.lit(0.0)).alias("exp_sum"),
    )
    return size.crossJoin(sums).select(
        "n_docs", "n_terms", "exp_sum", (F.abs(F.col("exp_sum") - 1.0) <= tol).alias("ok")
    )


class Weights:
    """The lazily chained tables of one corpus: counts, totals, size, tf, idf, tfidf.

    Nothing runs until an action. Within one query, Spark reuses the shuffle of
    ``counts`` wherever several tables depend on it.
    """

    def __init__(self, terms: DataFrame | None, counts: DataFrame | None = None):
        self.terms = terms
        self.counts = term_counts(terms) if counts is None else counts
        self.totals = doc_totals(self.counts)
        self.size = corpus_size(self.totals)
        self.tf = tf(self.counts)
        self.idf = idf(self.tf, self.size)
        self.tfidf = tfidf(self.tf, self.idf)

    @classmethod
    def from_counts(cls, counts: DataFrame) -> "Weights":
        """Weights of a corpus given directly as ``(term, doc_id, f)`` counts."""
        return cls(None, counts=counts)
