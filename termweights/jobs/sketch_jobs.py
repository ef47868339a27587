"""Approximate corpus statistics computed with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweights.jobs import tables
from termweights.operators import sketches


def approx_vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    """One row ``(vocabulary_est)``: the estimated number of distinct terms."""
    return sketches.vocabulary_estimate(tables.terms(spark, base))


def approx_heavy_terms(spark: SparkSession, base: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """``(term, count_est)``: terms holding at least a phi share of all occurrences."""
    return sketches.heavy_terms(tables.terms(spark, base), phi, eps)


def approx_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``(term, df_est)``: estimated document frequency of every term."""
    return sketches.document_frequency_estimate(tables.terms(spark, base))


def approx_idf_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """``(p, idf_q)``: estimated quantiles of the idf distribution."""
    return sketches.quantiles(tables.weights(spark, base).idf, "idf")
