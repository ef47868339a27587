"""Reruns into a used folder, and streams whose files come one by one in any order."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import rows_of
from termweights.operators.graph import connected_components
from termweights.operators.text import analyze
from termweights.streaming import corpus_streams as cs

SCHEMA = "file_path string, line string, modified_at timestamp, ingested_at timestamp"


def terms(spark, *docs):
    return analyze(spark.createDataFrame(list(docs), "doc_id string, line string"))


def test_windows_keep_rows_on_time_in_any_order(spark, scratch):
    # Made-up deliveries: the newest file comes first.
    days = [dt.datetime(2026, 10, d, 12) for d in (10, 5, 6, 5)]
    landing = os.path.join(scratch, "landing")
    for i, day in enumerate(days):
        row = (f"/land/{i}.txt", f"word{day.day} shared", day, day + dt.timedelta(hours=1))
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"part={i}"))
    found = {}
    for files in (1, 10):
        run = cs.StreamRun(out=os.path.join(scratch, f"out{files}"), checkpoint=os.path.join(scratch, f"ckpt{files}"))
        stream = cs.landed_stream(spark, landing, max_files_per_trigger=files)
        cs.drain(cs.start_windowed(stream, run, "1 hour"))
        found[files] = rows_of(cs.current_windows(spark, run))
    assert found[1] == found[10]
    assert sorted(r[2] for r in found[1]) == ["shared", "shared", "shared", "word10", "word5", "word6"]


def test_components_of_chains_stars_and_loops(spark, scratch):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 30)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (3, 2), (2, 3), (None, 4)], "src long, dst long")
    found = dict(connected_components(edges, os.path.join(scratch, "graph")).collect())
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 30)} | {5: 5, 2: 2, 3: 2}
