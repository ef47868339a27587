"""Exactly-once micro-batch output for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch with the same input after a stop
or a failure, so a sink must make a replay harmless. Each batch writes into a
fresh attempt folder ``<root>/batch=<id>/attempt=<uuid>``; Spark's commit
protocol marks a finished write with ``_SUCCESS``. Readers take, for every
batch id, exactly one committed attempt, and ignore attempts that stopped
part-way. Nothing is ever deleted, and a replayed batch that already
committed is skipped.

A log that is read as a whole would cost more with every batch. Now and then
its rows are merged into a snapshot ``<root>/snapshot=<id>/attempt=<uuid>``, which
stands for all batches up to ``id``: readers take the newest one and the few
batches after it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches after which a log gets a new snapshot.
EVERY = 10


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly under ``path``; none when it does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(status.getPath()) for status in fs.listStatus(hpath) if status.isDirectory()]


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether Spark finished writing ``folder``."""
    fs, hpath = _fs(spark, f"{folder}/_SUCCESS")
    return bool(fs.exists(hpath))


class BatchLog:
    """A folder of per-batch outputs with one committed attempt per batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self, kind: str = "batch", after: int = -1) -> dict[int, str]:
        """Batch id to the folder of its committed attempt (the smallest name wins), for ids above ``after``."""
        found: dict[int, str] = {}
        for batch_dir in folders_in(self.spark, self.root):
            match = re.search(rf"{kind}=(\d+)$", batch_dir.rstrip("/"))
            if not match or int(match.group(1)) <= after:
                continue
            attempts = sorted(a for a in folders_in(self.spark, batch_dir) if is_committed(self.spark, a))
            if attempts:
                found[int(match.group(1))] = attempts[0]
        return found

    def parts(self) -> tuple[dict[int, str], dict[int, str]]:
        """The newest snapshot, if any, and the batches that came after it."""
        snapshots = self.committed("snapshot")
        newest = max(snapshots, default=-1)
        return {i: snapshots[i] for i in snapshots if i == newest}, self.committed(after=newest)

    def has(self, batch_id: int) -> bool:
        batch_dir = f"{self.root}/batch={batch_id}"
        return any(is_committed(self.spark, a) for a in folders_in(self.spark, batch_dir))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows unless that batch is already committed."""
        if self.has(batch_id):
            return
        df.write.parquet(f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    def read(self, schema: str) -> DataFrame:
        """All committed rows, with their ``batch_id``; empty with ``schema`` when none.

        Rows of a snapshot have its id.
        """
        snapshot, later = self.parts()
        return self.read_batches(schema, snapshot | later)

    def compact(self, schema: str, merge: Callable[[DataFrame], DataFrame], every: int = EVERY) -> None:
        """Write a new snapshot once ``every`` batches have come since the last one.

        ``merge`` gets all rows as ``read`` returns them and gives fewer with the
        same columns, ``batch_id`` aside, that mean the same to the log's readers.
        """
        snapshot, later = self.parts()
        if len(later) >= every:
            merged = merge(self.read_batches(schema, snapshot | later))
            columns = [column.split()[0] for column in schema.split(",")]
            merged.select(columns).write.parquet(f"{self.root}/snapshot={max(later)}/attempt={uuid.uuid4().hex}")

    def latest(self, schema: str, before: int | None = None) -> DataFrame:
        """Rows of the newest committed batch (below ``before`` when given)."""
        folders = {b: f for b, f in self.committed().items() if before is None or b < before}
        if folders:
            newest = max(folders)
            folders = {newest: folders[newest]}
        return self.read_batches(schema, folders)

    def read_batches(self, schema: str, folders: dict[int, str]) -> DataFrame:
        columns = [f.split()[0] for f in schema.split(",")]
        if not folders:
            return self.spark.createDataFrame([], f"batch_id long, {schema}")
        rows = self.spark.read.schema(schema).parquet(*[folders[b] for b in sorted(folders)])
        batch_id = F.regexp_extract(F.col("_metadata.file_path"), r"(?:batch|snapshot)=(\d+)/attempt", 1).cast("long")
        return rows.select(batch_id.alias("batch_id"), *columns)
