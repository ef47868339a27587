"""Stopping a streaming query at chosen points, to prove that restarts lose nothing.

:func:`stop_during` wraps a ``foreachBatch`` handler so that, on a chosen
batch, it either fails part-way through its write (leaving an attempt that
never commits) or fails right after its write commits but before Spark
records the batch as done. Restarting from the checkpoint must then give the
same end state as an uninterrupted run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from termweights.streaming.batch_log import BatchLog


class Stopped(RuntimeError):
    """Raised inside a micro-batch to stop its query on purpose."""


def stop_during(handler, log: BatchLog, batch: int, after_commit: bool = False):
    """A handler that stops the query on ``batch``; other batches run normally."""

    def handle(df: DataFrame, batch_id: int) -> None:
        if batch_id != batch:
            handler(df, batch_id)
            return
        if after_commit:
            handler(df, batch_id)
            raise Stopped(f"stopped after batch {batch_id} committed")
        # Write part of the batch without a commit marker, as a killed task would.
        partial = f"{log.root}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        df.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(partial)
        raise Stopped(f"stopped during batch {batch_id}")

    return handle
