"""An index of word positions, and searching it for phrases.

The index has one row for each word of each line. It is sorted by word, so a
search reads only the parts of its files that hold the phrase's words; a word
that is in most lines is spread over as many files as its rows need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.functions.text import token_array

POSITIONS = "term string, doc_id string, row long, at int"


def save_positions(corpus: DataFrame, folder: str) -> None:
    """Write the position of every word of ``corpus`` (``doc_id``, ``line``) to ``folder``; each row is a line of its own."""
    # Rows are numbered in a step of their own: beside the explode, every word would get a number.
    rows = corpus.select("doc_id", "line", F.monotonically_increasing_id().alias("row"))
    words = rows.select("doc_id", "row", F.posexplode(token_array("line")).alias("at", "term"))
    words.select("term", "doc_id", "row", "at").repartitionByRange("term", "row").sortWithinPartitions("term", "row", "at").write.parquet(folder)


def find_phrases(spark: SparkSession, folder: str, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, doc_id, n)``: how often each document holds each phrase, word for word within a line.

    Phrases are cut into words like the corpus and listed with single spaces
    between them; those with the same words are one, and one without words
    is never found. A word's place less its place in the phrase tells where the
    phrase would start: it does where all of its words agree.
    """
    asked = spark.createDataFrame([(phrase,) for phrase in phrases], "phrase string").select(token_array("phrase").alias("words")).distinct()
    # As many rows as the caller's phrases have words.
    words = asked.select(
        F.array_join("words", " ").alias("phrase"), F.size("words").alias("size"), F.posexplode("words").alias("place", "term")
    )
    terms = [row["term"] for row in words.select("term").distinct().collect()]
    met = spark.read.schema(POSITIONS).parquet(folder).where(F.col("term").isin(terms)).join(F.broadcast(words), "term")
    starts = met.groupBy("phrase", "size", "doc_id", "row", (F.col("at") - F.col("place")).alias("start")).agg(F.count("*").alias("agree"))
    return starts.where("agree = size").groupBy("phrase", "doc_id").agg(F.count("*").alias("n"))
