"""Rare spellings one letter away from a far more frequent term, and weights with them merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_parents(counts: DataFrame, min_length: int = 5, ratio: float = 10) -> DataFrame:
    """``(term, n, parent, n_parent)``: terms one letter away from one at least ``ratio`` times as frequent.

    ``counts`` holds ``(term, n)``. Terms one edit apart become equal when at
    most one letter is taken from each, so they meet in a join on what is left.
    Few terms share such a remainder: an alphabet for each place of a letter.
    """
    words = counts.where(F.length("term") >= min_length).where(~F.col("term").rlike("[0-9]"))
    cut = F.expr("transform(sequence(1, length(term)), i -> concat(left(term, i - 1), substr(term, i + 1)))")
    remainders = words.select("term", "n", F.explode(F.array_distinct(F.concat(F.array("term"), cut))).alias("remainder"))
    known = remainders.select("remainder", F.col("term").alias("parent"), F.col("n").alias("n_parent"))
    near = remainders.join(known, "remainder").where(F.col("n_parent") >= F.lit(ratio) * F.col("n"))
    near = near.where(F.levenshtein("term", "parent") == 1)
    best = near.groupBy("term", "n").agg(F.min(F.struct((-F.col("n_parent")).alias("order"), "parent")).alias("best"))
    return best.select("term", "n", F.col("best.parent").alias("parent"), (-F.col("best.order")).alias("n_parent"))


def spelling_variants(counts: DataFrame, work_dir: str, min_length: int = 5, ratio: float = 10) -> DataFrame:
    """``(term, head, n, n_head)``: each variant with the last term reached from parent to parent.

    Every step multiplies the count by ``ratio`` or more, so there are no
    circles. A round doubles the steps taken, and each is written to ``work_dir``.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    spark = counts.sparkSession
    heads = with_parents(counts, min_length, ratio).toDF("term", "n", "head", "n_head")
    step = 0
    while True:
        path = f"{work_dir}/heads-{step:02d}"
        heads.write.parquet(path)
        heads = spark.read.parquet(path)
        further = heads.select(F.col("term").alias("head"), F.col("head").alias("next"), F.col("n_head").alias("n_next"))
        if heads.join(further, "head", "left_semi").isEmpty():
            return heads.select("term", "head", "n", "n_head")
        heads = heads.join(further, "head", "left").select(
            "term", "n", F.coalesce("next", "head").alias("head"), F.coalesce("n_next", "n_head").alias("n_head")
        )
        step += 1


def merge_spellings(counts: DataFrame, variants: DataFrame) -> DataFrame:
    """``(term, doc_id, f)`` counts in which every variant counts as its head."""
    merged = counts.join(variants.select("term", "head"), "term", "left").withColumn("term", F.coalesce("head", "term"))
    return merged.groupBy("term", "doc_id").agg(F.sum("f").alias("f"))
