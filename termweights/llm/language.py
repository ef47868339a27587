"""Language identification by prediction by partial matching.

For each language a context tree holds how often each byte followed each
context of up to five bytes within a word. The code length of a byte comes from
the longest context known; when the byte never followed it, the escape
probability is paid and the next shorter context tried, down to a uniform
guess. The language whose frozen statistics give the text the shortest code
wins. Contexts start anew at every word, so the code length of a text is the
sum of its words' lengths, and each distinct word of a batch is coded once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termweights.llm.tables import parked
from termweights.llm.words import code_words

ORDER = 5
EXAMPLES = 400
PARTS = 256
UNKNOWN = "und"
MEMORY = 500_000


def word_bytes(word: str) -> bytes:
    return b" " + word.encode("utf-8", "surrogatepass")


def grams(word: bytes, order: int = ORDER) -> Iterator[bytes]:
    """Each byte of a word after its first, with the longest context before it."""
    return (word[max(0, i - order):i + 1] for i in range(1, len(word)))


def count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch: how often each byte followed each of its contexts, by language."""
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            words = Counter(word for text in texts for word in text.lower().split())
            counts: Counter[bytes] = Counter()
            for word, n in words.items():
                for gram in grams(word_bytes(word)):
                    for start in range(len(gram)):
                        counts[gram[start:]] += n
            yield pd.DataFrame({"lang": lang, "gram": list(counts), "n": list(counts.values())})


@dataclass
class LanguageModel:
    """Code lengths of all counted grams and the price of an escape after each context, a column a language."""

    languages: list[str]
    grams: dict[bytes, int]
    bits: np.ndarray
    contexts: dict[bytes, int]
    escapes: np.ndarray

    @classmethod
    def build(cls, counts: pd.DataFrame) -> LanguageModel:
        """From ``counts`` (``lang``, ``gram``, ``n``), in which every end of a gram is a gram too."""
        codes, languages = pd.factorize(counts["lang"], sort=True)
        place, unique = pd.factorize(counts["gram"].map(bytes))
        table = np.zeros((len(unique), len(languages)))
        np.add.at(table, (place, codes), counts["n"].to_numpy(float))
        grams = {gram: i for i, gram in enumerate(unique)}
        context, known = pd.factorize(pd.Series([gram[:-1] for gram in unique], dtype=object))
        seen, kinds = np.zeros((2, len(known), len(languages)))
        np.add.at(seen, context, table)
        np.add.at(kinds, context, (table > 0).astype(float))
        with np.errstate(divide="ignore", invalid="ignore"):
            escapes = np.where(seen > 0, -np.log2(kinds / (seen + kinds)), 0.0)
            found = -np.log2(table / (seen + kinds)[context])
        bits = np.where(table > 0, found, escapes[context] + 8)
        sizes = np.array([len(gram) for gram in unique])
        for size in range(2, ORDER + 2):
            rows = np.flatnonzero(sizes == size)
            shorter = np.array([grams[unique[i][1:]] for i in rows], np.int64)
            bits[rows] = np.where(table[rows] > 0, found[rows], escapes[context[rows]] + bits[shorter])
        return cls(list(languages), grams, bits, {c: i for i, c in enumerate(known)}, escapes)

    def code_length(self, gram: bytes) -> np.ndarray:
        """Bits that each language needs for the last byte of ``gram`` after the bytes before it."""
        paid = np.zeros(len(self.languages))
        while gram and gram not in self.grams:
            context = self.contexts.get(gram[:-1])
            if context is not None:
                paid = paid + self.escapes[context]
            gram = gram[1:]
        return paid + (self.bits[self.grams[gram]] if gram else 8)

    def scorer(self) -> Callable[[Column], Column]:
        """A column function giving each text's ``lang`` and the ``score`` of that choice.

        A null text, one without a letter, and any text under a model without
        languages are ``und`` with score 0. The score is the probability of
        the language when all are equally likely at first; of equally short
        codes the alphabetically first language wins.
        """

        @F.pandas_udf("lang string, score double")
        def column(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            places, lengths = {}, []
            for texts in frames:
                words, coded = code_words((t.lower() if t else "" for t in texts), str.split)
                if len(lengths) > MEMORY:
                    places, lengths = {}, []
                steps, sizes = [], np.empty(len(words), np.int64)
                for i, word in enumerate(words):
                    before = len(steps)
                    for gram in grams(word_bytes(word)):
                        place = places.get(gram)
                        if place is None:
                            place = places[gram] = len(lengths)
                            lengths.append(self.code_length(gram))
                        steps.append(place)
                    sizes[i] = len(steps) - before
                if words and self.languages:
                    per_word = np.add.reduceat(np.array(lengths)[steps], np.cumsum(sizes) - sizes, axis=0)
                langs, scores = [], []
                for text, codes in zip(texts, coded):
                    if not self.languages or not text or not any(map(str.isalpha, text)):
                        langs.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    bits = per_word[codes].sum(axis=0)
                    best = int(bits.argmin())
                    langs.append(self.languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
                yield pd.DataFrame({"lang": langs, "score": scores})

        return column


def fit(docs: DataFrame, examples: int = EXAMPLES) -> LanguageModel:
    """Context trees from ``docs`` (``doc_id``, ``text``, ``lang``).

    At most ``examples`` documents of each language are used, chosen by a hash
    of their id, so the trees stay small whatever the corpus. Rows with a null
    language or text are ignored.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    # First within parts of a language, so that no task ranks what all tasks send of a common one.
    for group in (["lang", F.pmod(F.hash("doc_id"), F.lit(PARTS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= examples).drop("place")
    chosen = parked(chosen, "language-examples")
    rows = docs.select("doc_id", "lang", "text").where("text IS NOT NULL").join(chosen.distinct(), ["doc_id", "lang"])
    counts = rows.select("lang", "text").mapInPandas(count_grams, "lang string, gram binary, n long")
    often = (F.col("n") > 1) | (F.octet_length("gram") <= 2)
    return LanguageModel.build(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(often).toPandas())
