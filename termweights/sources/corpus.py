"""Corpus sources: landed line tables and plain text files.

A document is identified by the base name of its file, so same-named files in
different folders form one document, and files whose names start with ``_`` or
``.`` (temporary and lock files) are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.functions.text import base_name, is_hidden_name, parent_folder
from termweights.session import spread

LANDED_COLUMNS = ("file_path", "line", "modified_at", "ingested_at")


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed-lines table (file_path, line, modified_at, ingested_at) from Parquet."""
    return spark.read.parquet(path)


def landed_corpus(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Corpus rows of a landed-lines table: ``(doc_id, line, *keep)``.

    Rows of hidden or temporary files are dropped; every other row is kept,
    repeats and null lines included. Works on streaming DataFrames too.
    """
    name = base_name("file_path")
    rows = landed.where(~is_hidden_name(name)).select(name.alias("doc_id"), "line", *keep)
    return rows if rows.isStreaming else spread(rows)


def skipped_rows(landed: DataFrame) -> DataFrame:
    """Landed rows that the corpus reader skips (hidden and temporary files)."""
    return landed.where(is_hidden_name(base_name("file_path")))


def with_folder(landed: DataFrame) -> DataFrame:
    """Add ``folder``: the file path without its last segment."""
    return landed.withColumn("folder", parent_folder("file_path"))


def read_corpus(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files line by line as ``(doc_id, line)``.

    ``doc_id`` is the decoded base name of each file. Spark's text source skips
    names starting with ``_`` or ``.``, decompresses ``.gz`` files and splits
    on ``\\n``, ``\\r`` and ``\\r\\n``; invalid UTF-8 becomes a replacement
    character, which the tokenizer treats as a separator.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("encoded")
    )
    # file_name is percent-encoded and decodes '+' as a space; protect '+' first.
    doc_id = F.url_decode(F.regexp_replace("encoded", r"\+", "%2B"))
    return raw.select(
        doc_id.alias("doc_id"),
        F.regexp_replace("line", "^\ufeff", "").alias("line"),
    ).where(~is_hidden_name("doc_id"))
