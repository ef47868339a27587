"""What a choice of stopword list does to a corpus, for many lists at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.functions.text import DEFAULT_STOPWORDS
from termweights.operators.ranking import top_terms
from termweights.operators.weights import term_counts


def compare_stoplists(tokens: DataFrame, sets: DataFrame, n: int = 5) -> DataFrame:
    """``(set_name, n_docs, n_terms, vocabulary, n_docs_changed)`` for each list in ``sets`` (``set_name``, ``word``).

    ``tokens`` holds every ``(doc_id, term)`` occurrence, stopwords kept.
    ``n_docs_changed`` counts the documents whose ``n`` most frequent terms
    differ from those under the default list.

    The corpus is counted once. A list of w words can remove at most w of a
    document's leading terms, so its first n + w terms decide its top list
    under every list, and only those are compared list by list.
    """
    spark = tokens.sparkSession
    default = spark.createDataFrame([(None, w) for w in DEFAULT_STOPWORDS], "set_name string, word string")
    named = sets.where("set_name IS NOT NULL").select("set_name", F.lower(F.trim("word")).alias("word"))
    words = named.union(default).where("word IS NOT NULL").distinct().withColumnRenamed("word", "term")
    names = named.select("set_name").distinct()
    longest = words.groupBy("set_name").count().agg(F.max("count")).first()[0]

    counts = term_counts(tokens)
    heads = top_terms(counts, n + longest)
    every = names.union(default.select("set_name").distinct())
    listed = heads.crossJoin(F.broadcast(every)).alias("h").join(
        words.alias("w"),
        F.col("h.set_name").eqNullSafe(F.col("w.set_name")) & (F.col("h.term") == F.col("w.term")), "left_anti",
    )
    tops = listed.groupBy("set_name", "doc_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("rank", "term"))), 1, n)["term"].alias("top")
    )
    usual = tops.where("set_name IS NULL").select("doc_id", F.col("top").alias("usual"))
    compared = tops.where("set_name IS NOT NULL").join(usual, "doc_id", "left").groupBy("set_name").agg(
        F.count("*").alias("n_docs"), F.count("usual").alias("common"),
        F.count(F.when(F.col("top") == F.col("usual"), 1)).alias("same"),
    )
    totals = counts.groupBy("term").agg(F.sum("f").alias("c"))
    corpus = totals.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("all_terms"), F.count("*").alias("all_words"))
    removed = totals.join(words.where("set_name IS NOT NULL"), "term").groupBy("set_name").agg(
        F.sum("c").alias("removed"), F.count("*").alias("gone")
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return (
        names.join(compared, "set_name", "left").join(removed, "set_name", "left")
        .crossJoin(F.broadcast(corpus)).crossJoin(F.broadcast(usual.agg(F.count("*").alias("usual_docs"))))
        .select(
            "set_name", zero("n_docs").alias("n_docs"), (F.col("all_terms") - zero("removed")).cast("bigint").alias("n_terms"),
            (F.col("all_words") - zero("gone")).alias("vocabulary"),
            (zero("n_docs") + F.col("usual_docs") - zero("common") - zero("same")).alias("n_docs_changed"),
        )
    )
