"""Structured Streaming over landed corpus lines.

Sources are folders of landed-lines Parquet files, read as a file stream in
arrival order. Every query keeps its progress in a checkpoint folder and
writes through a :class:`BatchLog`, so a query can be stopped at any point,
even mid-batch, and restarted: each input row is then counted exactly once.

Running totals are kept as per-batch deltas rather than in the state store;
the current table is the sum of the committed deltas, which are merged into a
snapshot every few batches. Windowed counts are kept
the same way: a row is late by its own arrival time only, whatever order the
batches come in, so no watermark can drop a row that was on time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweights.operators.deliveries import current_versions, ingest_day, lateness_micros
from termweights.operators.profiles import line_stats
from termweights.operators.ranking import top_per_group
from termweights.operators.text import analyze
from termweights.operators.weights import term_counts, tf, tfidf
from termweights.sources.corpus import landed_corpus
from termweights.streaming.batch_log import BatchLog

COUNTS = "term string, doc_id string, f bigint"
HOURLY = "window_start timestamp, window_end timestamp, term string, n bigint"
FIRST_SEEN = "term string, first_seen_at timestamp"
SCORES = "doc_id string, term string, tfidf double"
IDF = "term string, idf double"
CURRENT = "file_path string, modified_at timestamp, ingested_at timestamp, doc_id string, total bigint"
DAY_HOURS = 24


def landed_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed lines of the Parquet files in ``folder`` as a stream, oldest files first."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass
class StreamRun:
    """Output and checkpoint folders of one streaming job."""

    out: str
    checkpoint: str

    def log(self, spark: SparkSession, name: str) -> BatchLog:
        return BatchLog(spark, f"{self.out}/{name}")


def start_with(df: DataFrame, run: StreamRun, handler, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", run.checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def on_time(stream: DataFrame, hours: int = DAY_HOURS) -> DataFrame:
    """Rows that arrived within ``hours`` of their file's modification."""
    return stream.where(lateness_micros() <= hours * 3_600_000_000)


# Running term counts -------------------------------------------------------

def summed_counts(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("term", "doc_id").agg(F.sum("f").cast("bigint").alias("f"))


def count_batch(run: StreamRun):
    """``foreachBatch`` handler appending one batch's term counts to the deltas log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = run.log(batch.sparkSession, "deltas")
        log.write(term_counts(analyze(landed_corpus(batch))), batch_id)
        log.compact(COUNTS, summed_counts)

    return handle


def start_term_counts(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    return start_with(stream, run, count_batch(run), available_now=available_now)


def current_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """``(term, doc_id, f)``: the running counts, summed over committed deltas."""
    return summed_counts(run.log(spark, "deltas").read(COUNTS))


# Hourly and sliding windows ------------------------------------------------

def windowed_counts(rows: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    """Occurrences per (event-time window of modification, term), late rows dropped."""
    terms = analyze(landed_corpus(on_time(rows), keep=("modified_at",)), keep=("modified_at",))
    window = F.window("modified_at", duration, slide) if slide else F.window("modified_at", duration)
    return terms.groupBy(window.alias("w"), "term").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "term", "n"
    )


def summed_windows(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end", "term").agg(F.sum("n").alias("n"))


def window_batch(run: StreamRun, duration: str, slide: str | None = None):
    """``foreachBatch`` handler appending one batch's window counts to the log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = run.log(batch.sparkSession, "windows")
        log.write(windowed_counts(batch, duration, slide), batch_id)
        log.compact(HOURLY, summed_windows)

    return handle


def start_windowed(stream: DataFrame, run: StreamRun, duration: str, slide: str | None = None,
                   available_now: bool = True) -> StreamingQuery:
    return start_with(stream, run, window_batch(run, duration, slide), available_now=available_now)


def current_windows(spark: SparkSession, run: StreamRun) -> DataFrame:
    """``(window_start, window_end, term, n)``: every window's counts, summed over committed batches."""
    return summed_windows(run.log(spark, "windows").read(HOURLY))


def top_window_terms(windows: DataFrame, k: int = 10) -> DataFrame:
    """``(window_start, rank, term, n)``: the k most frequent terms of every window."""
    ranked = top_per_group(windows, ["window_start"], [F.col("n").desc(), F.col("term")], k)
    return ranked.select("window_start", "rank", "term", "n")


# First sightings -------------------------------------------------------------

def earliest(seen: DataFrame) -> DataFrame:
    return seen.groupBy("term").agg(F.min("first_seen_at").alias("first_seen_at"))


def first_seen_batch(run: StreamRun):
    def handle(batch: DataFrame, batch_id: int) -> None:
        terms = analyze(landed_corpus(batch, keep=("ingested_at",)), keep=("ingested_at",))
        log = run.log(batch.sparkSession, "first_seen")
        log.write(earliest(terms.withColumnRenamed("ingested_at", "first_seen_at")), batch_id)
        log.compact(FIRST_SEEN, earliest)

    return handle


def start_new_terms(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    return start_with(stream, run, first_seen_batch(run), available_now=available_now)


def new_terms(spark: SparkSession, run: StreamRun) -> DataFrame:
    """``(term, first_seen_at, first_day)``: when each term first arrived."""
    first = earliest(run.log(spark, "first_seen").read(FIRST_SEEN))
    return first.select("term", "first_seen_at", ingest_day("first_seen_at").alias("first_day"))


# Scoring with a saved idf table ---------------------------------------------

def save_idf_once(idf_table: DataFrame, run: StreamRun) -> DataFrame:
    """Write the idf table for this run of the stream, unless a complete one is there, and read it back."""
    log = run.log(idf_table.sparkSession, "idf")
    log.write(idf_table.select("term", "idf"), 0)
    return log.read(IDF).drop("batch_id")


def score_batch(run: StreamRun, idf_table: DataFrame):
    """Append the batch's count deltas, then rescore every document the batch touched."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deltas = run.log(spark, "deltas")
        deltas.write(term_counts(analyze(landed_corpus(batch))), batch_id)
        # If this batch is replayed after a snapshot took it in, all documents count as touched.
        seen = deltas.read(COUNTS)
        touched = seen.where(F.col("batch_id") >= batch_id).select("doc_id").distinct()
        counts = summed_counts(seen.join(touched, "doc_id", "left_semi"))
        scores = run.log(spark, "scores")
        scores.write(tfidf(tf(counts), idf_table), batch_id)
        scores.compact(SCORES, newest_scores)
        deltas.compact(COUNTS, summed_counts)

    return handle


def newest_scores(scores: DataFrame) -> DataFrame:
    """Each document's rows from the last batch that rescored it."""
    newest = scores.groupBy("doc_id").agg(F.max("batch_id").alias("batch_id"))
    return scores.join(newest, ["doc_id", "batch_id"]).select("doc_id", "term", "tfidf")


def start_scoring(stream: DataFrame, idf_table: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    return start_with(stream, run, score_batch(run, save_idf_once(idf_table, run)), available_now=available_now)


def current_scores(spark: SparkSession, run: StreamRun) -> DataFrame:
    """``(doc_id, term, tfidf)``: each document's rows from the last batch that rescored it."""
    return newest_scores(run.log(spark, "scores").read(SCORES))


# Current-version totals -----------------------------------------------------

def current_files(arrived: DataFrame) -> DataFrame:
    """The rows of every file's current version; a delivery that came in several batches is put together."""
    merged = arrived.groupBy("file_path", "modified_at", "ingested_at", "doc_id").agg(F.sum("total").cast("bigint").alias("total"))
    chosen = current_versions(merged.select("file_path", "modified_at", "ingested_at"))
    return merged.join(chosen, ["file_path", "modified_at", "ingested_at"], "left_semi")


def totals_batch(run: StreamRun):
    """Append the term totals of the batch's deliveries to the log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        log = run.log(batch.sparkSession, "current")
        rows = landed_corpus(batch, keep=("file_path", "modified_at", "ingested_at"))
        arrived = line_stats(rows).groupBy("file_path", "modified_at", "ingested_at", "doc_id").agg(
            F.sum("n_terms").cast("bigint").alias("total")
        )
        log.write(arrived, batch_id)
        log.compact(CURRENT, current_files)

    return handle


def start_current_totals(stream: DataFrame, run: StreamRun, available_now: bool = True) -> StreamingQuery:
    return start_with(stream, run, totals_batch(run), available_now=available_now)


def current_totals(spark: SparkSession, run: StreamRun) -> DataFrame:
    """``(doc_id, total)`` over the current version of every file, documents with terms only."""
    files = current_files(run.log(spark, "current").read(CURRENT))
    return (
        files.groupBy("doc_id")
        .agg(F.sum("total").cast("bigint").alias("total"))
        .where(F.col("total") > 0)
    )


def drain(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
