"""Tokenizing and stopword removal over a whole corpus table.

A corpus is any DataFrame with a document id column and a text column; a
document may span many rows (one per line), and splitting a document into
lines at separators never changes its tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.functions.text import DEFAULT_STOPWORDS, token_array


def tokenize(docs: DataFrame, text: str = "line", doc_id: str = "doc_id", keep: Iterable[str] = ()) -> DataFrame:
    """One row per token occurrence: ``(doc_id, term, *keep)``.

    Text is lowercased, then split into maximal runs of ASCII ``a-z0-9``.
    Null text gives no rows, and rows without a document id belong to no
    document.

    The explicit not-null filters match the ones the optimizer infers for
    joins on ``term`` and ``doc_id``, so every branch of a plan that reuses
    these tokens has the same canonical form and Spark computes them once.
    """
    tokens = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), *keep, F.explode(token_array(text)).alias("term")
    )
    return tokens.where(F.col("term").isNotNull())


def remove_stopwords(tokens: DataFrame, stopwords: Iterable[str] | DataFrame = DEFAULT_STOPWORDS) -> DataFrame:
    """Drop tokens found in ``stopwords``.

    A literal list becomes an in-set filter fused into the scan stage. A
    DataFrame of words (column ``word``) is applied as an anti join, which the
    planner broadcasts only when the list is small.
    """
    if isinstance(stopwords, DataFrame):
        words = stopwords.select(F.col("word").alias("term")).where(F.col("term").isNotNull()).distinct()
        return tokens.join(words, "term", "left_anti")
    words = sorted(set(stopwords))
    if not words:
        return tokens
    return tokens.where(~F.col("term").isin(words))


def analyze(
    docs: DataFrame,
    stopwords: Iterable[str] | DataFrame = DEFAULT_STOPWORDS,
    min_length: int = 1,
    text: str = "line",
    keep: Iterable[str] = (),
) -> DataFrame:
    """Tokens that count as terms: tokenize, drop stopwords and short tokens."""
    tokens = remove_stopwords(tokenize(docs, text=text, keep=keep), stopwords)
    if min_length > 1:
        tokens = tokens.where(F.length("term") >= min_length)
    return tokens


def stopword_set(sets: DataFrame, set_name: str) -> DataFrame:
    """The normalised words of one named list from a ``(set_name, word)`` table.

    Entries are trimmed of blanks and lowercased; nulls are ignored and
    repeats collapse. An entry holding two words can never equal a token.
    """
    return (
        sets.where(F.col("set_name") == set_name)
        .select(F.lower(F.trim("word")).alias("word"))
        .where(F.col("word").isNotNull())
        .distinct()
    )
