"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Every example is a TF-IDF vector over all of its words, with document
frequencies from the whole corpus. Beginnings of words that toxic examples use
significantly more often than others are terms too, so one term covers the
inflected forms of a stem; they are weighted like any other. A block-max index
finds the nearest examples of every text.

These vote on the score, close ones much more: a copy of an example outvotes
all distant neighbours. How many votes make a text toxic depends on how rare
toxic examples are, so votes become probabilities through a curve fitted to
examples that are judged by all others. The neighbours are returned as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.block_index import BlockIndex
from termweights.llm.tables import parked, sampled
from termweights.llm.words import code_words

EXAMPLES = 20_000
TERMS = 4_000
SHORTEST, LONGEST = 3, 8
NEIGHBOURS = 20
#: Examples that are judged by the others to turn votes into probabilities.
JUDGED = 2_000
#: A toxic text that passes counts as much as this many others that are rejected.
MISSED = 3.0
#: Texts that are compared with the examples together.
GROUP = 200
ERROR = 0.01
TOXIC = 0.5
WORD = re.compile(r"[^\W_]+")


def beginnings(text: str) -> set[str]:
    """The first 3 to 8 letters of every word, in lower case; shorter words as they are."""
    words = set(WORD.findall(text.lower()))
    return {word[:n] for word in words for n in range(SHORTEST, min(len(word), LONGEST) + 1)}


def count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch: in how many toxic and other examples each term occurs."""
    for frame in frames:
        toxic, other = Counter(), Counter()
        for text, label in zip(frame["text"], frame["label"]):
            (toxic if label else other).update(beginnings(text or ""))
        terms = [t for t in toxic if toxic[t]]
        rest = [t for t in other if t not in toxic]
        yield pd.DataFrame({
            "term": terms + rest,
            "toxic": [toxic[t] for t in terms] + [0] * len(rest),
            "other": [other[t] for t in terms] + [other[t] for t in rest],
        })


def choose_terms(examples: DataFrame, limit: int = TERMS, error: float = ERROR) -> list[str]:
    """Beginnings of words that mark toxic examples.

    A term is taken when chance would hardly give any term of the corpus so
    strong a tie to toxic examples: its log-likelihood ratio must pass the
    level ``error`` divided by the number of terms, and the odds that an example
    is toxic must be three times the usual ones. The strongest ``limit`` terms
    stay.
    """
    totals = examples.agg(F.sum("label"), F.count("*")).first()
    n_toxic, n = totals[0] or 0, totals[1]
    if not n_toxic or n_toxic == n:
        return []
    counts = parked(
        examples.mapInPandas(count_terms, "term string, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")),
        "term-labels",
    )
    level = 2 * math.log(max(1, counts.count()) / error)
    x_log_x = lambda x: F.when(x > 0, x * F.log(x)).otherwise(0.0)
    a, b = F.col("toxic").cast("double"), F.col("other").cast("double")
    c, d = n_toxic - a, n - n_toxic - b
    ratio = 2 * (
        x_log_x(a) + x_log_x(b) + x_log_x(c) + x_log_x(d) - x_log_x(a + b) - x_log_x(c + d)
        + n * math.log(n) - n_toxic * math.log(n_toxic) - (n - n_toxic) * math.log(n - n_toxic)
    )
    strong = counts.withColumn("strength", ratio).where((F.col("strength") > level) & (a * (n - n_toxic) > b * n_toxic * 3))
    chosen = strong.orderBy(F.desc("strength"), "term").limit(limit).collect()
    seen = {row["term"]: (row["toxic"], row["other"]) for row in chosen}
    # A longer beginning that occurs in the same examples says nothing new.
    return [t for t in seen if seen.get(t[:-1]) != seen[t]]


class Terms(NamedTuple):
    """What texts say: text ``text[i]`` has term ``code[i]`` ``count[i]`` times, and ``hashes`` holds each term's hash."""

    text: np.ndarray
    code: np.ndarray
    count: np.ndarray
    hashes: np.ndarray

    def split(self, values: np.ndarray, texts: int) -> list[np.ndarray]:
        """``values``, one for each entry, by text."""
        return np.split(values, np.searchsorted(self.text, np.arange(1, texts)))


def read_terms(texts: Sequence[str | None], marks: list[str]) -> Terms:
    """The terms of whole texts: every word, and the marked beginnings of words. Each distinct word is looked at once."""
    words, coded = code_words([(text or "").lower() for text in texts], WORD.findall)
    text = np.repeat(np.arange(len(coded)), [len(codes) for codes in coded])
    code = np.concatenate([np.empty(0, np.int32), *coded]).astype(np.int64)
    number = {mark: len(words) + i for i, mark in enumerate(marks)}
    starts = {mark[:SHORTEST] for mark in marks}
    begun = [
        (i, number[word[:n]]) for i, word in enumerate(words) if word[:SHORTEST] in starts
        for n in range(SHORTEST, min(len(word), LONGEST) + 1) if word[:n] in number
    ]
    if begun:
        word, mark = np.array(begun).T
        first, last = np.searchsorted(word, code), np.searchsorted(word, code, "right")
        at = np.arange((last - first).sum()) + np.repeat(first - np.cumsum(last - first) + last - first, last - first)
        text, code = np.r_[text, np.repeat(text, last - first)], np.r_[code, mark[at]]
    size = len(words) + len(marks)
    key, count = np.unique(text * size + code, return_counts=True)
    # A marked beginning ends in a hyphen, which no word contains.
    named = np.array([*words, *[f"{mark}-" for mark in marks]], object)
    hashes = pd.util.hash_array(named, categorize=False).view(np.int64)
    return Terms(key // max(size, 1), key % max(size, 1), count, hashes)


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and middle of the logistic curve that turns ``votes`` from 0 to 1 into probabilities of label 1.

    No votes at all are taken as one example without the label, all votes as one with it.
    """
    votes, labels = np.r_[0.0, 1.0, votes], np.r_[0.0, 1.0, labels]
    slope, middle = (a.ravel() for a in np.meshgrid([4.0, 8.0, 16.0, 32.0, 64.0], np.linspace(0.05, 0.95, 181)))
    against = np.where(labels == 1, -1, 1)
    loss = np.logaddexp(0, against * slope[:, None] * (votes - middle[:, None])) @ np.where(labels == 1, MISSED, 1.0)
    return slope[loss.argmin()], middle[loss.argmin()]


def example_index(examples: dict) -> BlockIndex:
    """The index of the examples, built where it is first needed and kept there: its entries are much smaller than its blocks."""
    if "index" not in examples:
        terms = np.repeat(np.arange(len(examples["terms"]), dtype=np.int32), np.diff(examples["starts"]))
        examples["index"] = BlockIndex.build(examples["examples"], terms, examples["weights"], len(examples["ids"]), len(examples["terms"]))
    return examples["index"]


@dataclass
class ToxicityModel:
    """Labelled examples in a broadcast, and the curve from votes to scores.

    The broadcast holds plain arrays: ``terms``, the sorted hashes of the
    examples' terms, and ``idf``, their weights; ``examples`` and ``weights``,
    the entries of all vectors, those of term ``t`` from ``starts[t]`` to
    ``starts[t + 1]``; and the ``ids`` and ``labels`` of the examples.
    """

    marks: list[str]
    shared: Broadcast
    id_type: str
    slope: float = 4.0
    middle: float = 0.5

    def neighbours(self, texts: Sequence[str | None], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The nearest examples of each text and their cosines."""
        known = self.shared.value
        index = example_index(known)
        for start in range(0, len(texts), GROUP):
            group = texts[start:start + GROUP]
            found = read_terms(group, self.marks)
            place = places(found.hashes, known["terms"])[found.code]
            found = found._replace(text=found.text[place >= 0], count=found.count[place >= 0])
            place = place[place >= 0]
            weights = (1 + np.log(found.count)) * known["idf"][place]
            weights /= np.sqrt(np.bincount(found.text, weights**2, len(group)))[found.text]
            yield from index.nearest(list(zip(found.split(place, len(group)), found.split(weights, len(group)))), k)

    def votes(self, examples: np.ndarray, cosines: np.ndarray) -> float:
        """The toxic share of the neighbours' votes; a text that has no word in common with any example has none."""
        weights = 1 / (1.02 - np.minimum(cosines, 1.0))
        return float(weights @ self.shared.value["labels"][examples] / weights.sum()) if len(examples) else 0.0

    def scorer(self, k: int = NEIGHBOURS) -> Callable[[Column], Column]:
        """A column function giving each text's ``score`` and the ids of its ``nearest`` examples."""

        @F.pandas_udf(f"score double, nearest array<{self.id_type}>")
        def column(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in frames:
                found = list(self.neighbours(texts.tolist(), k))
                votes = np.array([self.votes(*near) for near in found])
                scores = 1 / (1 + np.exp(-self.slope * (votes - self.middle)))
                yield pd.DataFrame({"score": scores, "nearest": [self.shared.value["ids"][examples].tolist() for examples, _ in found]})

        return column

    def judge_examples(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The votes on examples by all examples but themselves."""
        for frame in frames:
            votes = []
            for own, (examples, cosines) in zip(frame["doc_id"], self.neighbours(frame["text"].tolist(), NEIGHBOURS + 1)):
                others = self.shared.value["ids"][examples] != own
                votes.append(self.votes(examples[others], cosines[others]))
            yield pd.DataFrame({"votes": votes, "label": frame["label"]})


def places(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The place of each hash in the sorted ``terms``, or -1."""
    if not len(terms):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


def counts_task(marks: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The hashes and counts of each example's terms."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), GROUP):
                part = frame.iloc[start:start + GROUP]
                found = read_terms(part["text"].tolist(), marks)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"], "label": part["label"],
                    "terms": found.split(found.hashes[found.code], len(part)), "counts": found.split(found.count, len(part)),
                })

    return run


def frequencies_task(marks: list[str], terms: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """In how many texts of a task each of ``terms`` occurs; the place after the last counts the texts."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(terms) + 1, np.int64)
        for frame in frames:
            for start in range(0, len(frame), GROUP):
                found = read_terms(frame["text"].iloc[start:start + GROUP].tolist(), marks)
                texts, at = np.bincount(found.code, minlength=len(found.hashes)), places(found.hashes, terms)
                seen[at[at >= 0]] += texts[at >= 0]
            seen[-1] += len(frame)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"term": found, "n": seen[found]})

    return run


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, limit: int = TERMS) -> ToxicityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    About ``examples`` labelled rows, chosen by a hash of their id, are used,
    which bounds the index that every task gets; at most ``limit`` beginnings
    of words are marked. Rows with a null or another label are ignored, and so
    are examples with a null id. Without toxic examples, or any at all, every
    text gets a low score. Repeated rows are examples of their own; null and
    empty texts have no neighbours. Other columns are not looked at.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = sampled(labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label IN (0, 1)"), examples)
    rows = parked(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity-examples")
    marks = choose_terms(rows, limit)
    shape = f"doc_id {kind}, label int, terms array<long>, counts array<int>"
    found = rows.mapInPandas(counts_task(marks), shape).toArrow().combine_chunks()
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(len(order))
    hashes, counts = (found[name].combine_chunks() for name in ("terms", "counts"))
    example = np.repeat(number, np.diff(hashes.offsets.to_numpy())) if len(order) else number
    hashes, counts = hashes.flatten().to_numpy(), counts.flatten().to_numpy()
    by_term = np.argsort(hashes, kind="stable")
    terms, sizes = np.unique(hashes, return_counts=True)
    # The last place counts the documents themselves.
    seen = np.zeros(len(terms) + 1)
    counted = docs.select("text").mapInPandas(frequencies_task(marks, terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen[counted["term"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log(1 + seen[-1] / np.maximum(seen[:-1], 1)).astype(np.float32)
    example, weights = example[by_term], (1 + np.log(counts[by_term])) * np.repeat(idf, sizes)
    weights /= np.sqrt(np.bincount(example, weights**2, len(order)))[example]
    starts = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    labels = found["label"].to_numpy()[order].astype(float)
    shared = {
        "terms": terms, "idf": idf, "starts": starts, "examples": example, "weights": weights.astype(np.float32),
        "ids": found["doc_id"].to_numpy()[order], "labels": labels,
    }
    model = ToxicityModel(marks, docs.sparkSession.sparkContext.broadcast(shared), kind)
    judged = sampled(rows, JUDGED).mapInPandas(model.judge_examples, "votes double, label int").toArrow()
    model.slope, model.middle = calibrate(judged["votes"].to_numpy(), judged["label"].to_numpy())
    return model
