"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, as a table read
back from Parquet, and decides over all of them. Stages but the last return
the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.llm import jobs, quality, toxicity
from termweights.llm.exact_dedup import drop_exact_copies
from termweights.llm.simhash import drop_near_copies
from termweights.llm.tables import parked, table


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below one half."""
    model = jobs.toxicity_model(docs, table(spark, folder, "labels"))
    return docs.where(model.scorer()(F.col("text"))["score"] < toxicity.TOXIC)


def of_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    model = jobs.quality_model(docs, table(spark, folder, "labels"))
    return docs.where(model.scorer()(F.col("text")) >= quality.PASS)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicate texts."""
    return drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return jobs.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("quality", of_good_quality),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``, each written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = parked(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
