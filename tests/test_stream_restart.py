"""Streaming term counts survive stops during and after batches, on small made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import rows_of
from termweights.operators.text import analyze
from termweights.operators.weights import term_counts
from termweights.sources.corpus import landed_corpus
from termweights.streaming import corpus_streams as cs
from termweights.streaming.interrupted import Stopped, stop_during

SCHEMA = "file_path string, line string, modified_at timestamp, ingested_at timestamp"


def deliveries():
    # Made-up landed lines: repeated rows, a null line, a hidden file and a shared base name.
    t = dt.datetime(2026, 10, 1, 12, 0)
    rows = []
    for day in range(6):
        at = t + dt.timedelta(days=day)
        rows += [
            (f"/land/a/doc{day % 3}.txt", f"The cat {day} sat on the mat", at, at),
            (f"/land/a/doc{day % 3}.txt", f"The cat {day} sat on the mat", at, at),
            (f"/land/b/index.txt", "index of DOG dog" if day % 2 else None, at, at),
            (f"/land/c/index.txt", "café İSTANBUL e-mail", at, at),
            (f"/land/c/.lock{day}", "hidden words never count", at, at),
        ]
    return rows


def land(spark, folder):
    for i, chunk in enumerate([deliveries()[k:k + 5] for k in range(0, 30, 5)]):
        spark.createDataFrame(chunk, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"day={i}"))


@pytest.mark.parametrize("after_commit", [False, True])
def test_restart_counts_every_row_once(spark, scratch, after_commit):
    landing = os.path.join(scratch, "landing")
    land(spark, landing)
    run = cs.StreamRun(out=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ckpt"))
    stream = cs.landed_stream(spark, landing, max_files_per_trigger=1)
    log = run.log(spark, "deltas")

    failing = stop_during(cs.count_batch(run), log, batch=2, after_commit=after_commit)
    query = cs.start_with(stream, run, failing)
    with pytest.raises(Exception) as err:
        cs.drain(query)
    assert "stopped" in str(err.value)

    cs.drain(cs.start_term_counts(cs.landed_stream(spark, landing, max_files_per_trigger=1), run))
    want = term_counts(analyze(landed_corpus(spark.createDataFrame(deliveries(), SCHEMA))))
    assert rows_of(cs.current_counts(spark, run)) == rows_of(want)
    assert sorted(log.committed()) == list(range(6))


def test_rerun_after_drain_changes_nothing(spark, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, landing)
    run = cs.StreamRun(out=os.path.join(scratch, "out"), checkpoint=os.path.join(scratch, "ckpt"))
    for _ in range(2):
        cs.drain(cs.start_term_counts(cs.landed_stream(spark, landing, max_files_per_trigger=2), run))
    want = term_counts(analyze(landed_corpus(spark.createDataFrame(deliveries(), SCHEMA))))
    assert rows_of(cs.current_counts(spark, run)) == rows_of(want)


def test_stopped_marker_is_a_runtime_error():
    assert issubclass(Stopped, RuntimeError)
