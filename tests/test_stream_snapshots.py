"""Streams whose logs are merged into snapshots give what one batch over everything gives."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import rows_of
from termweights.streaming import batch_log
from termweights.streaming import corpus_streams as cs

SCHEMA = "file_path string, line string, modified_at timestamp, ingested_at timestamp"


def test_batches_after_a_snapshot_read_only_what_is_new(spark, scratch, monkeypatch):
    monkeypatch.setattr(batch_log.BatchLog.compact, "__defaults__", (3,))
    # Made-up deliveries: files come again, some in a newer version, and words repeat.
    day, landing = dt.datetime(2026, 10, 5), os.path.join(scratch, "landing")
    for i in range(8):
        rows = [(f"/land/{i % 3}.txt", f"word{i} shared word{i % 2}", day + dt.timedelta(hours=i // 3), day + dt.timedelta(hours=i))]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part={i}"))
    idf = spark.createDataFrame([("shared", 0.5), ("word1", 2.0), ("word0", 1.0)], "term string, idf double")
    jobs = {
        "deltas": (cs.start_term_counts, cs.current_counts), "first_seen": (cs.start_new_terms, cs.new_terms),
        "current": (cs.start_current_totals, cs.current_totals),
        "scores": (lambda stream, run: cs.start_scoring(stream, idf, run), cs.current_scores),
        "windows": (lambda stream, run: cs.start_windowed(stream, run, "1 hour"), cs.current_windows),
    }
    for name, (start, result) in jobs.items():
        found = {}
        for files in (1, 100):
            run = cs.StreamRun(out=os.path.join(scratch, f"{name}-{files}"), checkpoint=os.path.join(scratch, f"{name}-{files}-progress"))
            cs.drain(start(cs.landed_stream(spark, landing, max_files_per_trigger=files), run))
            found[files] = rows_of(result(spark, run))
            snapshot, later = run.log(spark, name).parts()
            assert (list(snapshot), sorted(later)) == (([5], [6, 7]) if files == 1 else ([], [0]))
        assert found[1] == found[100] and found[1]


def test_unfinished_snapshots_are_ignored(spark, scratch):
    log = batch_log.BatchLog(spark, f"{scratch}/log")
    for i in range(4):
        log.write(spark.range(3), i)
    count = lambda rows: rows.groupBy("id").agg(F.count("*").alias("n")).select("id")
    # What a stopped write leaves: a folder without its mark.
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/log/snapshot=3/attempt=a")
    assert log.read("id long").count() == 12
    log.compact("id long", count, every=4)
    assert log.read("id long").count() == 3 and log.has(2)
