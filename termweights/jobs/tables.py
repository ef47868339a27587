"""Loading the input tables of a jobs folder.

A jobs folder holds one Parquet file (or folder) per table, named
``<table>.parquet``. Every job below takes the SparkSession and that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.operators.text import analyze
from termweights.operators.weights import Weights, doc_totals
from termweights.sources.corpus import landed_corpus, read_landed, with_folder


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def landed(spark: SparkSession, base: str) -> DataFrame:
    return read_landed(spark, f"{base.rstrip('/')}/corpus_lines.parquet")


def corpus(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, line)`` rows of the landed corpus, hidden files skipped."""
    return landed_corpus(landed(spark, base))


def terms(spark: SparkSession, base: str, **options) -> DataFrame:
    """``(doc_id, term)`` occurrences after the default analysis."""
    return analyze(corpus(spark, base), **options)


def weights(spark: SparkSession, base: str, **options) -> Weights:
    return Weights(terms(spark, base, **options))


def totals(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, total)``, added up from single occurrences: where no counts are needed, none are kept."""
    return doc_totals(terms(spark, base).select("doc_id", F.lit(1).alias("f")))


def corpus_with(spark: SparkSession, base: str, *keep: str) -> DataFrame:
    """Corpus rows carrying extra landed columns, e.g. ``file_path``."""
    return landed_corpus(landed(spark, base), keep=tuple(keep))


def folder_terms(spark: SparkSession, base: str) -> DataFrame:
    """``(folder, doc_id, term)`` occurrences: the landing folder joins each term row."""
    rows = landed_corpus(with_folder(landed(spark, base)), keep=("folder",))
    return analyze(rows, keep=("folder",))
