"""Sink for saved stage tables: headerless, unquoted tab-separated text, compressed with gzip.

Numbers are printed the way the later stages parse them: integers in plain
decimal, doubles in the JVM's shortest round-trip form (``1.0``, ``0.25``,
``5.0E-4``). A string field holding a tab or a line break would corrupt the
layout, so such a row fails the write instead of being escaped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Columns and their order, per saved table.
LAYOUTS: dict[str, tuple[str, ...]] = {
    "term_counts": ("term", "doc_id", "f"),
    "doc_totals": ("doc_id", "total"),
    "tf": ("term", "doc_id", "tf"),
    "idf": ("term", "idf"),
    "tfidf": ("doc_id", "term", "tfidf"),
    "top_terms": ("doc_id", "rank", "term", "f"),
}


def _field(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        bad = col.isNull() | col.rlike(r"[\t\n\r]")
        message = F.concat(F.lit(f"{name} cannot be written as a tab-separated field: "), F.coalesce(col, F.lit("null")))
        return F.when(bad, F.raise_error(message)).otherwise(col)
    return F.when(col.isNull(), F.raise_error(F.lit(f"{name} is null"))).otherwise(col.cast("string"))


def tsv_lines(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``(line, *keep)``: one tab-joined line per row of ``df``."""
    return df.select(F.concat_ws("\t", *[_field(df, c) for c in columns]).alias("line"), *keep)


def table_lines(df: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """Lines of one of the saved tables in :data:`LAYOUTS`."""
    return tsv_lines(df, LAYOUTS[table], keep)


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write a ``line`` column (plus partition columns) as text files under ``path``.

    Spark's commit protocol publishes files only when the job succeeds and
    marks the folder with ``_SUCCESS``; readers skip the ``_temporary`` files
    of an attempt that did not finish. Files are compressed, which makes them
    several times smaller; readers of text unpack them by their ``.gz`` ending.
    """
    writer = lines.write.mode(mode).option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
