"""A document quality classifier by regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics: how long it is,
how varied its words are, and which share of it is capitals, digits, symbols,
punctuation, repeated words or repeated lines. Each class is a Gaussian over
these vectors with its own covariance, shrunk towards a diagonal one so that it
can be inverted with few examples. The score is the posterior probability of
good quality, from the difference of the two log densities; the Mahalanobis
distances use Cholesky factors computed once when the model is fitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.tables import sampled

STATISTICS = ("words", "word_length", "variety", "echoes", "capitals", "digits", "symbols", "punctuation", "copied_lines")
SHRINKAGE = 0.02
#: Words added to every text's counts, so that the shares of a very short text stay moderate.
PRIOR = 5
EXAMPLES = 40_000
PASS = 0.7

#: One row for each class of ASCII characters: capitals, digits, symbols, punctuation.
CLASSES = np.array([
    [chr(b).isupper() and b < 128 for b in range(256)],
    [48 <= b < 58 for b in range(256)],
    [chr(b) in "#*$%&|<>@^~_=+{}[]\\/" for b in range(256)],
    [chr(b) in "!?.,;:-\"'()" for b in range(256)],
], float)


def statistics(text: str | None) -> np.ndarray:
    """The transformed statistics of a text; null counts as empty, and an empty text gives zeros."""
    text = text or ""
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    shares = CLASSES @ np.bincount(raw, minlength=256) / (len(raw) + 30 * PRIOR)
    lines = [line for line in text.split("\n") if line]
    n = len(words)
    return np.array([
        np.log1p(n),
        np.log((sum(map(len, words)) + 5 * PRIOR) / (n + PRIOR)),
        np.log1p(len(set(words))) / np.log1p(n),
        np.sqrt(sum(map(eq, words, words[1:])) / (n + PRIOR)),
        *np.sqrt(shares),
        np.sqrt((len(lines) - len(set(lines))) / (len(lines) + PRIOR)),
    ])


@dataclass
class Gaussian:
    """One class: its mean, the inverse of its Cholesky factor and the constant of its log density."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    @classmethod
    def fit(cls, n: float, total: np.ndarray, squares: np.ndarray, share: float, shrinkage: float, floor: np.ndarray) -> Gaussian:
        """From the number of rows, their sum and the sum of their outer products."""
        mean = total / n
        covariance = squares / n - np.outer(mean, mean)
        covariance = (1 - shrinkage) * covariance + shrinkage * np.diag(np.maximum(np.diag(covariance), 0)) + np.diag(floor)
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), float(np.log(share) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * (((rows - self.mean) @ self.whiten.T) ** 2).sum(axis=1)


@dataclass
class QualityModel:
    """Both classes, or only the share of good examples when one class has no example."""

    good: Gaussian | None
    poor: Gaussian | None
    share: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        if self.good is None or self.poor is None:
            return np.full(len(rows), self.share)
        difference = self.good.log_density(rows) - self.poor.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))

    def scorer(self) -> Callable[[Column], Column]:
        """A column function giving each text's score."""

        @F.pandas_udf("double")
        def column(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.array([statistics(t) for t in texts]).reshape(-1, len(STATISTICS))))

        return column


def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch and label: the count, sum and sum of outer products of the statistics."""
    for frame in frames:
        for label, group in frame.groupby("label"):
            rows = np.array([statistics(t) for t in group["text"]])
            yield pd.DataFrame({"label": [label], "moments": [np.r_[len(rows), rows.sum(axis=0), (rows.T @ rows).ravel()]]})


def model_from(sums: dict[int, np.ndarray], shrinkage: float = SHRINKAGE) -> QualityModel:
    """The model for the summed moments of each label, 1 for good and 0 for poor."""
    d = len(STATISTICS)
    counts = {label: sums[label][0] if label in sums else 0 for label in (0, 1)}
    share = float((counts[1] + 1) / (counts[0] + counts[1] + 2))
    if not counts[0] or not counts[1]:
        return QualityModel(None, None, share)
    n, total, squares = counts[0] + counts[1], (sums[0] + sums[1])[1:d + 1], (sums[0] + sums[1])[d + 1:].reshape(d, d)
    floor = 0.01 * (np.diag(squares) / n - (total / n) ** 2) + 1e-6
    classes = [
        Gaussian.fit(counts[c], sums[c][1:d + 1], sums[c][d + 1:].reshape(d, d), s, shrinkage, floor)
        for c, s in ((1, share), (0, 1 - share))
    ]
    return QualityModel(*classes, share)


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, shrinkage: float = SHRINKAGE) -> QualityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label`` 0 or 1).

    About ``examples`` labelled rows, chosen by a hash of their id, are used;
    rows with a null or another label are ignored. Only sums reach the driver.
    """
    chosen = sampled(labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label IN (0, 1)"), examples)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
    parts = rows.mapInPandas(moments, "label int, moments array<double>")
    places = parts.select("label", F.posexplode("moments").alias("place", "value"))
    sums: dict[int, np.ndarray] = {}
    for label, place, value in places.groupBy("label", "place").agg(F.sum("value")).collect():
        sums.setdefault(label, np.zeros(1 + len(STATISTICS) + len(STATISTICS) ** 2))[place] = value
    return model_from(sums, shrinkage)
