"""Phrases, trends, summaries, stopword choices and daily changes against their DuckDB statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from termweights.jobs import tables
from termweights.operators.positions import find_phrases, save_positions
from termweights.operators.text import analyze
from termweights.plans.daily_changes import apply_new_days


def test_a_day_that_arrives_in_parts_changes_once(spark, scratch):
    landed = tables.landed(spark, data_dir("sf0.001"))
    times = sorted(r[0] for r in landed.select(F.unix_micros("ingested_at")).distinct().collect())
    days = [t // 86_400_000_000 for t in times]
    # The middle-most arrival that is followed by another on the same day.
    cut = min((i for i in range(len(days) - 1) if days[i] == days[i + 1]), key=lambda i: abs(i - len(days) // 2))
    apply_new_days(landed.where(F.unix_micros("ingested_at") <= times[cut]), f"{scratch}/parts")
    assert rows_of(apply_new_days(landed, f"{scratch}/parts")) == rows_of(apply_new_days(landed, f"{scratch}/whole"))


def test_phrases_are_found_from_saved_positions(spark, scratch):
    lines = ["x x X x", "To be, or not -- to be", "to\tbe", "to", "be to", None, "to be", "to be"]
    rows = [("a" if i < 4 else "b", line) for i, line in enumerate(lines)]
    save_positions(spark.createDataFrame(rows, "doc_id string, line string"), f"{scratch}/index")
    search = lambda *phrases: {(r.phrase, r.doc_id): r.n for r in find_phrases(spark, f"{scratch}/index", phrases).collect()}
    assert search("X x", "to be", "TO  be!", " ", "not to be or") == {("x x", "a"): 3, ("to be", "a"): 3, ("to be", "b"): 2}
    assert search("to") == {("to", "a"): 4, ("to", "b"): 3} and search() == {}
