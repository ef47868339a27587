"""Streaming jobs: the landed corpus table read as a file stream and drained.

Each job streams ``corpus_lines.parquet`` of the given folder with an
available-now trigger, keeps its checkpoint and output under a fresh folder
of the shared directory, and returns the table its sink maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termweights.jobs import saved_jobs
from termweights.jobs.oracle import BASE_NAME_SQL, CORPUS_CTES, STOPWORDS_SQL
from termweights.session import fresh_dir
from termweights.streaming import corpus_streams as cs


def stream_run(spark: SparkSession, name: str) -> cs.StreamRun:
    root = fresh_dir(spark, name)
    return cs.StreamRun(out=f"{root}/out", checkpoint=f"{root}/checkpoint")


def arriving_lines(spark: SparkSession, base: str) -> DataFrame:
    """The landed table as a stream. The braces match its name whether it is one file or a folder of files."""
    return cs.landed_stream(spark, f"{base.rstrip('/')}/{{corpus_lines.parquet}}")


def stream_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(term, doc_id, f)``: running term counts kept by a streaming query."""
    run = stream_run(spark, "stream_term_counts")
    cs.drain(cs.start_term_counts(arriving_lines(spark, base), run))
    return cs.current_counts(spark, run)


STREAM_TERM_COUNTS_SQL = CORPUS_CTES + "SELECT term, doc_id, f FROM counts"


def stream_hourly_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(window_start, window_end, term, n)`` per hour of modification, late rows dropped."""
    run = stream_run(spark, "stream_hourly_term_counts")
    cs.drain(cs.start_windowed(arriving_lines(spark, base), run, "1 hour"))
    return cs.current_windows(spark, run)


ON_TIME_TERMS = f"""
WITH rows AS (
  SELECT modified_at, line FROM corpus_lines
  WHERE NOT (starts_with({BASE_NAME_SQL}, '_') OR starts_with({BASE_NAME_SQL}, '.'))
    AND epoch_us(ingested_at) - epoch_us(modified_at) <= 86400000000),
terms AS (
  SELECT modified_at, term FROM (
    SELECT modified_at, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9]+')) AS term
    FROM rows)
  WHERE term NOT IN ({STOPWORDS_SQL}))
"""

STREAM_HOURLY_TERM_COUNTS_SQL = ON_TIME_TERMS + """
SELECT date_trunc('hour', modified_at) AS window_start, date_trunc('hour', modified_at) + INTERVAL 1 HOUR AS window_end,
       term, count(*) AS n
FROM terms GROUP BY 1, 2, 3"""


def stream_sliding_top_terms(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """``(window_start, rank, term, n)``: top terms of 24-hour windows sliding every 6 hours."""
    run = stream_run(spark, "stream_sliding_top_terms")
    cs.drain(cs.start_windowed(arriving_lines(spark, base), run, "24 hours", "6 hours"))
    return cs.top_window_terms(cs.current_windows(spark, run), k)


STREAM_SLIDING_TOP_TERMS_SQL = ON_TIME_TERMS + """,
slots AS (SELECT unnest([0, 1, 2, 3]) AS back),
windows AS (
  SELECT to_timestamp((floor(epoch(modified_at) / 21600) - back) * 21600) AS window_start, term
  FROM terms, slots),
per AS (SELECT window_start, term, count(*) AS n FROM windows GROUP BY 1, 2)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, term) AS BIGINT) AS rank,
       term, n
FROM per QUALIFY rank <= 10"""


def stream_new_terms(spark: SparkSession, base: str) -> DataFrame:
    """``(term, first_seen_at, first_day)``: when each term was first seen in the stream."""
    run = stream_run(spark, "stream_new_terms")
    cs.drain(cs.start_new_terms(arriving_lines(spark, base), run))
    return cs.new_terms(spark, run)


STREAM_NEW_TERMS_SQL = f"""
WITH rows AS (
  SELECT ingested_at, line FROM corpus_lines
  WHERE NOT (starts_with({BASE_NAME_SQL}, '_') OR starts_with({BASE_NAME_SQL}, '.'))),
terms AS (
  SELECT ingested_at, term FROM (
    SELECT ingested_at, unnest(regexp_extract_all(lower(replace(line, 'İ', 'i' || chr(775))), '[a-z0-9]+')) AS term
    FROM rows)
  WHERE term NOT IN ({STOPWORDS_SQL}))
SELECT term, min(ingested_at) AS first_seen_at, CAST(min(ingested_at) AS DATE) AS first_day FROM terms GROUP BY term"""


def stream_score_with_saved_idf(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, term, tfidf)`` kept current as lines arrive, scored with the latest saved idf."""
    run = stream_run(spark, "stream_score_with_saved_idf")
    idf_table = saved_jobs.latest_saved_idf(saved_jobs.saved_lines(spark, base))
    cs.drain(cs.start_scoring(arriving_lines(spark, base), idf_table, run))
    return cs.current_scores(spark, run)


STREAM_SCORE_WITH_SAVED_IDF_SQL = saved_jobs.SCORE_WITH_SAVED_IDF_SQL


def stream_current_doc_totals(spark: SparkSession, base: str) -> DataFrame:
    """``(doc_id, total)`` over the current version of each file, upserted as versions arrive."""
    run = stream_run(spark, "stream_current_doc_totals")
    cs.drain(cs.start_current_totals(arriving_lines(spark, base), run))
    return cs.current_totals(spark, run)


def _current_totals_sql() -> str:
    from termweights.jobs.delivery_jobs import CURRENT_CTES

    return CURRENT_CTES + "SELECT doc_id, total FROM totals"


STREAM_CURRENT_DOC_TOTALS_SQL = _current_totals_sql()
