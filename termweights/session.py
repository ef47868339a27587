"""Session helpers: shared work folders and scan parallelism."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local-mode session without one gets a fresh private folder, so that
    tests and single-machine runs work out of the box.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="termweights-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder; nothing is created yet."""
    return f"{shared_dir(spark)}/termweights/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, min_partitions: int | None = None, key: str | None = None) -> DataFrame:
    """Spread a scan that has fewer partitions than the cluster has cores.

    A table stored as one large row group is read by one task; spreading its
    rows lets tokenizing run on every core. Large inputs already arrive in many
    splits and are left alone, so this never adds a shuffle at scale.

    Rows go round-robin by default, which is safe whatever the skew. With
    ``key`` (only for tables holding one bounded row per unique key, such as
    one row per document) rows are hash-partitioned on it instead, so later
    aggregates and windows on that key need no further shuffle.
    """
    spark = df.sparkSession
    want = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want, key) if key else df.repartition(want)
    return df
