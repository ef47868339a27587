"""Scoring each day's deliveries with the idf of all earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.streaming.batch_log import BatchLog

SHARES = "day date, doc_id string, term string, tf double"


def rolling_scores(terms: DataFrame, folder: str) -> DataFrame:
    """``(day, doc_id, term, tfidf)`` of ``terms`` (``day``, ``doc_id``, ``term`` for each occurrence).

    A day's documents stand alone; their terms are weighed with
    ``ln(N / Σ tf)`` over the days before, so later days never change earlier
    scores and a term's first day gives no score for it.

    What each day adds to the table is kept in ``folder``: ``documents``
    (``day``, ``n_docs``), ``terms`` (``day``, ``term``, ``tf_sum``) and ``tf``.
    The idf of any day is read from there, so a later call with the same
    folder counts only days after the last one it holds. A day must be whole when it
    is scored.
    """
    spark = terms.sparkSession
    documents, sums, shares = (BatchLog(spark, f"{folder.rstrip('/')}/{name}") for name in ("documents", "terms", "tf"))
    # The documents are written last and mark a batch as done.
    done = set(documents.committed())
    read = lambda log, schema: log.read_batches(schema, {b: f for b, f in log.committed().items() if b in done}).drop("batch_id")

    counts = terms.where(F.unix_date("day") > max(done, default=-1)).groupBy("day", "doc_id", "term").agg(F.count("*").alias("f"))
    batch = counts.agg(F.max(F.unix_date("day"))).first()[0]
    if batch is not None:
        totals = counts.groupBy("day", "doc_id").agg(F.sum("f").alias("total"))
        shares.write(counts.join(totals, ["day", "doc_id"]).select("day", "doc_id", "term", (F.col("f") / F.col("total")).alias("tf")), batch)
        new = shares.read_batches(SHARES, {batch: shares.committed()[batch]})
        sums.write(new.groupBy("day", "term").agg(F.sum("tf").alias("tf_sum")), batch)
        documents.write(new.select("day", "doc_id").distinct().groupBy("day").agg(F.count("*").alias("n_docs")), batch)
        done.add(batch)

    earlier = lambda window: window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row a day: the only table that is numbered as a whole.
    sizes = read(documents, "day date, n_docs bigint").select("day", F.sum("n_docs").over(earlier(Window.partitionBy(F.lit(0)))).alias("n"))
    known = read(sums, "day date, term string, tf_sum double").select(
        "day", "term", F.sum("tf_sum").over(earlier(Window.partitionBy("term"))).alias("s")
    )
    idf = known.where("s > 0").join(F.broadcast(sizes), "day").select("day", "term", F.log(F.col("n") / F.col("s")).alias("idf"))
    return read(shares, SHARES).join(idf, ["day", "term"]).select("day", "doc_id", "term", (F.col("tf") * F.col("idf")).alias("tfidf"))
