"""Approximate statistics in bounded memory: distinct counts, heavy hitters, quantiles.

Distinct counts use Spark's HyperLogLog aggregates, quantiles its
Greenwald-Khanna based ``percentile_approx``; both are mergeable partial
aggregates, so nothing is gathered whole. Heavy hitters use Misra-Gries
summaries built per partition over Arrow batches and merged by summing.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.session import fresh_dir

# Task functions of this module travel to executors by value, so executors
# need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDF_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def vocabulary_estimate(terms: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``(vocabulary_est)``: the number of distinct terms, estimated with HyperLogLog++."""
    return terms.agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("vocabulary_est"))


def document_frequency_estimate(terms: DataFrame, lg_k: int = 12) -> DataFrame:
    """``(term, df_est)``: per-term HyperLogLog sketches of the documents holding it.

    A sketch lists its first few documents and grows to at most ``2 ** lg_k``
    registers, so the many rare terms cost a few bytes each. Repeated
    occurrences within a document never count twice.
    """
    sketch = F.hll_sketch_agg(F.col("doc_id").cast("string"), F.lit(lg_k))
    return terms.groupBy("term").agg(F.hll_sketch_estimate(sketch).alias("df_est"))


def misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    """Misra-Gries summary of the ``term`` column of a partition, at most ``capacity`` counters.

    Each estimate undercounts by at most (rows of the partition) / (capacity + 1).
    A last row with a null term carries the partition's number of rows.
    """
    summary = pd.Series(dtype="int64")
    seen = 0
    for batch in batches:
        seen += len(batch)
        summary = summary.add(batch["term"].value_counts(), fill_value=0).astype("int64")
        if len(summary) > capacity:
            cut = summary.nlargest(capacity + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    yield pd.DataFrame({"term": summary.index.astype(str), "count_est": summary.values.astype("int64")})
    yield pd.DataFrame({"term": pd.Series([None], dtype=object), "count_est": [seen]})


def heavy_terms(terms: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """``(term, count_est)``: terms with at least a ``phi`` share of all occurrences.

    Every partition keeps ceil(1/eps) counters, so the summed estimate of a
    term undercounts by at most eps·M. Reporting estimates of at least
    (phi − eps)·M therefore finds every term with a phi share and no term
    below a (phi − eps) share.

    The summaries are small and written once, as both the estimates and the
    total number of occurrences are read from them.
    """
    capacity = max(1, math.ceil(1.0 / eps))
    path = fresh_dir(terms.sparkSession, "heavy-term-summaries")
    terms.select("term").mapInPandas(
        lambda it: misra_gries(it, capacity), "term string, count_est long"
    ).write.parquet(path)
    summaries = terms.sparkSession.read.schema("term string, count_est long").parquet(path)
    merged = summaries.groupBy("term").agg(F.sum("count_est").cast("bigint").alias("count_est"))
    total = merged.where(F.col("term").isNull()).select(F.col("count_est").alias("m"))
    return (
        merged.where(F.col("term").isNotNull())
        .crossJoin(total)
        .where(F.col("count_est") >= (phi - eps) * F.col("m"))
        .select("term", "count_est")
    )


def quantiles(values: DataFrame, column: str, probabilities: Sequence[float] = IDF_QUANTILES,
              accuracy: int = 10_000) -> DataFrame:
    """``(p, <column>_q)``: one row per probability, from one pass over ``column``."""
    ps = [float(p) for p in probabilities]
    est = values.agg(F.percentile_approx(column, ps, accuracy).alias("q"))
    pairs = est.select(F.posexplode("q").alias("i", "value"))
    lookup = F.array(*[F.lit(p) for p in ps])
    return pairs.select(lookup[F.col("i")].alias("p"), F.col("value").alias(f"{column}_q"))
