"""Spelling variants, shared passages, bursts and central terms against SQL or slow versions."""

from __future__ import annotations

import datetime
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from termweights.operators.bursts import term_bursts
from termweights.operators.spelling import spelling_variants


def test_variants_follow_their_parents_to_the_head(spark, scratch):
    counts = {"window": 9000, "windows": 90, "windowss": 9, "wondows": 1, "winbows": 9, "wind": 1, "window5": 1, "widnow": 1, "yellow": 5}
    table = spark.createDataFrame(list(counts.items()), "term string, n bigint")
    got = {r.term: (r.head, r.n, r.n_head) for r in spelling_variants(table, f"{scratch}/a").collect()}
    assert got == {term: ("window", counts[term], 9000) for term in ("windows", "windowss", "wondows", "winbows")}
    assert spelling_variants(table.limit(0), f"{scratch}/b").count() == 0
    with pytest.raises(ValueError):
        spelling_variants(table, f"{scratch}/c", ratio=1)


def common_runs(texts: dict[int, str], size: int) -> list[tuple]:
    """Every longest common run of words, found place by place."""
    found = []
    for (a, left), (b, right) in itertools.combinations(sorted((k, v.split()) for k, v in texts.items() if v), 2):
        for i, j in itertools.product(range(len(left)), range(len(right))):
            n = 0
            while i + n < len(left) and j + n < len(right) and left[i + n] == right[j + n]:
                n += 1
            if n >= size and not (i and j and left[i - 1] == right[j - 1]):
                found.append((a, b, i + 1, j + 1, n))
    return sorted(found)


def best_labels(uses: list[int], words: list[int]) -> list[tuple[int, int, float]]:
    """The bursts of the cheapest labelling, found by a table of all days and both states."""
    p = sum(uses) / sum(words)
    if 2 * p >= 1:
        return []
    cost = [[-r * math.log(q) - (d - r) * math.log(1 - q) for q in (p, 2 * p)] for r, d in zip(uses, words)]
    paths = [(0.0, 0, ()), (math.inf, 0, ())]
    for calm, burst in cost:
        enter = (paths[0][0] + math.log(len(uses)), paths[0][1], paths[0][2])
        rank = lambda path: (round(path[0], 7), path[1])
        stay, go = min(paths, key=rank), min([enter, paths[1]], key=rank)
        paths = [(stay[0] + calm, stay[1], stay[2] + (0,)), (go[0] + burst, go[1] + 1, go[2] + (1,))]
    labels = min(paths, key=rank)[2]
    runs, at = [], 0
    for label, days in itertools.groupby(labels):
        length = len(list(days))
        if label:
            runs.append((at, at + length - 1, sum(c[0] - c[1] for c in cost[at:at + length])))
        at += length
    return runs


def check_bursts(got: list, counts: dict[tuple, int]) -> int:
    days = sorted({day for _, day in counts})
    words = Counter()
    uses = defaultdict(Counter)
    for (term, day), n in counts.items():
        words[day] += n
        uses[term][day] += n
    want = {
        (term, days[first], days[last]): strength
        for term in uses for first, last, strength in best_labels([uses[term][d] for d in days], [words[d] for d in days])
    }
    assert {(r.term, r.start_day, r.end_day): pytest.approx(r.strength, abs=1e-6) for r in got} == want
    return len(want)


def test_bursts_of_random_and_tied_days(spark):
    rng = np.random.default_rng(5)
    start = datetime.date(2024, 2, 25)
    for n_days in (1, 2, 9):
        counts = {(t, start + datetime.timedelta(days=3 * d)): int(rng.integers(1, 9)) ** 2
                  for t in "abcdefgh" for d in range(n_days) if rng.random() < 0.7 or t == "a"}
        # Here a burst would gain exactly what it costs to begin.
        if n_days == 2:
            counts = {("x", start): 1, ("y", start + datetime.timedelta(days=1)): 5}
        rows = [key for key, n in counts.items() for _ in range(n)]
        check_bursts(term_bursts(spark.createDataFrame(rows, "term string, day date")).collect(), counts)
    assert term_bursts(spark.createDataFrame([], "term string, day date")).count() == 0


def solved(pairs: list[tuple[str, str]]) -> dict[str, tuple[int, float]]:
    names = sorted({t for a, b in pairs if a != b for t in (a, b)})
    at = {name: i for i, name in enumerate(names)}
    w = np.zeros((len(names), len(names)))
    for a, b in pairs:
        if a != b:
            w[at[a], at[b]] += 1
            w[at[b], at[a]] += 1
    scores = np.linalg.solve(np.eye(len(names)) - 0.85 * (w / w.sum(axis=1, keepdims=True)).T, np.full(len(names), 0.15 / len(names)))
    return {name: (int((w[i] > 0).sum()), scores[i]) for name, i in at.items()}
