"""Reading input tables and parking intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.session import fresh_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def parked(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor never sets a job back beyond this point and expensive columns are
    computed once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: str | Column, folds: int) -> Column:
    """The fold, from 0 to ``folds - 1``, that a document's id falls in."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string")) % folds


def sampled(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` rows at most, chosen by a hash of ``key``: the same ones each time."""
    n = rows.count()
    if n <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(size / n * (1 << 30)))
