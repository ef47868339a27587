"""Jobs over saved run folders (``stage_lines.parquet``) and the landed corpus.

The stage jobs write their output the way a batch run does: headerless
tab-separated lines, one folder per run (``<out>/<stage>/run=<run>``), in the
folder ``out`` or else a fresh one under the session's shared directory. They
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.jobs import tables
from termweights.jobs.oracle import CORPUS_CTES
from termweights.plans import saved_stages
from termweights.session import fresh_dir
from termweights.sources import stages


def saved_lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.table(spark, base, "stage_lines")


STAGE_BODY = """
files AS (
  SELECT path, line_no, line,
         regexp_extract(path, '^(.*/run-[^/]*)/([^/]+)/([^/]+)$', 1) AS run,
         regexp_extract(path, '^(.*/run-[^/]*)/([^/]+)/([^/]+)$', 2) AS stage,
         regexp_extract(path, '^(.*/run-[^/]*)/([^/]+)/([^/]+)$', 3) AS name
  FROM stage_lines),
readable AS (SELECT * FROM files WHERE run <> '' AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')),
clean AS (SELECT *, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM readable),
fielded AS (SELECT *, string_split(t, chr(9)) AS fields FROM clean WHERE t <> ''),
saved_counts AS (SELECT run, fields[1] AS term, fields[2] AS doc_id, CAST(fields[3] AS BIGINT) AS f, path, line_no
           FROM fielded WHERE stage = 'step1' AND starts_with(name, 'tfraw') AND len(fields) = 3),
saved_totals AS (SELECT run, fields[1] AS doc_id, CAST(fields[2] AS BIGINT) AS total
           FROM fielded WHERE stage = 'step1' AND starts_with(name, 'doctotal') AND len(fields) = 2),
saved_tf AS (SELECT run, fields[1] AS term, fields[2] AS doc_id, CAST(fields[3] AS DOUBLE) AS tf
       FROM fielded WHERE stage = 'step2_tf' AND len(fields) = 3),
idf_lines AS (
  SELECT run, name, line_no, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS fields
  FROM readable WHERE stage = 'step3_idf' AND starts_with(name, 'part-')),
saved_idf AS (
  SELECT run, fields[1] AS term,
         CAST(regexp_replace(fields[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) AS idf
  FROM idf_lines WHERE len(fields) = 2
  QUALIFY row_number() OVER (PARTITION BY run, fields[1] ORDER BY name DESC, line_no DESC) = 1)
"""

STAGE_CTES = "WITH" + STAGE_BODY


def read_saved_counts(spark: SparkSession, base: str) -> DataFrame:
    """``(run, term, doc_id, f)``: saved term counts of every run."""
    return stages.saved_counts(saved_lines(spark, base))


READ_SAVED_COUNTS_SQL = STAGE_CTES + "SELECT run, term, doc_id, f FROM saved_counts"


def read_saved_totals(spark: SparkSession, base: str) -> DataFrame:
    """``(run, doc_id, total)``: saved document totals of every run."""
    return stages.saved_totals(saved_lines(spark, base))


READ_SAVED_TOTALS_SQL = STAGE_CTES + "SELECT run, doc_id, total FROM saved_totals"


def read_saved_tf(spark: SparkSession, base: str) -> DataFrame:
    """``(run, term, doc_id, tf)``: saved tf tables of every run."""
    return stages.saved_tf(saved_lines(spark, base))


READ_SAVED_TF_SQL = STAGE_CTES + "SELECT run, term, doc_id, tf FROM saved_tf"


def read_saved_tfidf(spark: SparkSession, base: str) -> DataFrame:
    """``(run, doc_id, term, tfidf)``: saved tfidf tables of every run."""
    return stages.saved_tfidf(saved_lines(spark, base))


READ_SAVED_TFIDF_SQL = STAGE_CTES + """
SELECT run, fields[1] AS doc_id, fields[2] AS term, CAST(fields[3] AS DOUBLE) AS tfidf
FROM fielded WHERE stage = 'step4_tfidf' AND len(fields) = 3"""


def read_saved_idf(spark: SparkSession, base: str) -> DataFrame:
    """``(run, term, idf)``: each run's idf table, one value per term."""
    return stages.saved_idf(saved_lines(spark, base))


READ_SAVED_IDF_SQL = STAGE_CTES + "SELECT run, term, idf FROM saved_idf"


def read_saved_top_terms(spark: SparkSession, base: str) -> DataFrame:
    """``(run, n, doc_id, rank, term, f)``: saved top-n tables of every run and every n."""
    return stages.saved_top_terms(saved_lines(spark, base))


READ_SAVED_TOP_TERMS_SQL = STAGE_CTES + """
SELECT run, CAST(regexp_extract(stage, '^top([0-9]+)_freq$', 1) AS BIGINT) AS n, fields[1] AS doc_id,
       CAST(fields[2] AS BIGINT) AS rank, fields[3] AS term, CAST(fields[4] AS BIGINT) AS f
FROM fielded
WHERE regexp_matches(stage, '^top([0-9]+)_freq$') AND CAST(regexp_extract(stage, '^top([0-9]+)_freq$', 1) AS HUGEINT) > 0
  AND len(fields) = 4"""


def tf_job_from_saved_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Second stage alone: each run's saved counts and totals to tf, saved per run."""
    result = saved_stages.tf_from_saved(saved_lines(spark, base))
    return saved_stages.saved_by_run(spark, result, "tf", f"{out or fresh_dir(spark, 'tf_job_from_saved_counts')}/step2_t")


TF_JOB_FROM_SAVED_COUNTS_SQL = STAGE_CTES + """,
sums AS (SELECT run, doc_id, sum(total) AS total FROM saved_totals GROUP BY run, doc_id HAVING sum(total) <> 0)
SELECT run, term, doc_id, CAST(f AS DOUBLE) / total AS tf FROM saved_counts JOIN sums USING (run, doc_id)"""


def idf_job_from_saved_tf(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Third stage alone: each run's saved tf lines to idf, saved per run."""
    result = saved_stages.idf_from_saved(saved_lines(spark, base))
    return saved_stages.saved_by_run(spark, result, "idf", f"{out or fresh_dir(spark, 'idf_job_from_saved_tf')}/step3_id")


IDF_JOB_FROM_SAVED_TF_SQL = STAGE_CTES + """,
n AS (SELECT run, count(*) AS n_docs FROM readable
      WHERE stage = 'step1' AND starts_with(name, 'doctotal') GROUP BY run),
s AS (SELECT run, term, sum(tf) AS tf_sum FROM saved_tf GROUP BY run, term)
SELECT run, term, ln(n_docs / tf_sum) AS idf FROM s JOIN n USING (run) WHERE tf_sum > 0 AND n_docs > 0"""


def tfidf_job_from_saved(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fourth stage alone: each run's saved tf times its saved idf, saved per run."""
    result = saved_stages.tfidf_from_saved(saved_lines(spark, base))
    return saved_stages.saved_by_run(spark, result, "tfidf", f"{out or fresh_dir(spark, 'tfidf_job_from_saved')}/step4_tfid")


TFIDF_JOB_FROM_SAVED_SQL = STAGE_CTES + """
SELECT run, doc_id, term, tf * idf AS tfidf FROM saved_tf JOIN saved_idf USING (run, term)"""


def top_n_job_from_saved_counts(spark: SparkSession, base: str, n: int = 5, out: str | None = None) -> DataFrame:
    """Top-n stage alone: each run's saved counts to its top<n>_freq table."""
    result = saved_stages.top_n_from_saved(saved_lines(spark, base), n)
    return saved_stages.saved_by_run(spark, result, "top_terms", f"{out or fresh_dir(spark, 'top_n_job_from_saved_counts')}/top{n}_freq")


TOP_N_JOB_FROM_SAVED_COUNTS_SQL = STAGE_CTES + """
SELECT run, doc_id,
       CAST(row_number() OVER (PARTITION BY run, doc_id ORDER BY f DESC, term, path, line_no) AS BIGINT) AS rank,
       term, f
FROM saved_counts QUALIFY rank <= 5"""


def rebuild_runs_from_saved_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``(run, doc_id, term, tf, idf, tfidf)``: all later stages of each run, rebuilt from its counts and totals."""
    return saved_stages.rebuild(saved_lines(spark, base), out or fresh_dir(spark, "rebuilt-runs"))


REBUILD_RUNS_FROM_SAVED_COUNTS_SQL = STAGE_CTES + """,
sums AS (SELECT run, doc_id, sum(total) AS total FROM saved_totals GROUP BY run, doc_id HAVING sum(total) <> 0),
new_tf AS (SELECT run, term, doc_id, CAST(f AS DOUBLE) / total AS tf FROM saved_counts JOIN sums USING (run, doc_id)),
n AS (SELECT run, count(*) AS n_docs FROM readable
      WHERE stage = 'step1' AND starts_with(name, 'doctotal') GROUP BY run),
s AS (SELECT run, term, sum(tf) AS tf_sum FROM new_tf GROUP BY run, term),
new_idf AS (SELECT run, term, ln(n_docs / tf_sum) AS idf FROM s JOIN n USING (run) WHERE tf_sum > 0)
SELECT run, doc_id, term, tf, idf, tf * idf AS tfidf FROM new_tf JOIN new_idf USING (run, term)"""


def saved_runs_inventory(spark: SparkSession, base: str) -> DataFrame:
    """``(run, stage, n_files, n_lines, n_skipped)`` per stage folder of every run."""
    return stages.inventory(saved_lines(spark, base))


CLASSIFIED_SQL = """,
known AS (
  SELECT *, CASE WHEN t = '' THEN 0 ELSE len(string_split(t, chr(9))) END AS n_fields FROM clean
  WHERE stage IN ('step1', 'step2_tf', 'step3_idf', 'step4_tfidf') OR regexp_matches(stage, '^top([0-9]+)_freq$')),
classified AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
                 WHEN stage = 'step1' AND n_fields IN (2, 3) THEN NULL
                 WHEN stage IN ('step2_tf', 'step4_tfidf') AND n_fields = 3 THEN NULL
                 WHEN stage = 'step3_idf' AND n_fields = 2 THEN NULL
                 WHEN regexp_matches(stage, '^top([0-9]+)_freq$') AND n_fields = 4 THEN NULL
                 ELSE 'fields' END AS reason
  FROM known)
"""

SAVED_RUNS_INVENTORY_SQL = STAGE_CTES + CLASSIFIED_SQL + """
SELECT run, stage, count(DISTINCT path) AS n_files, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_skipped
FROM classified GROUP BY run, stage"""


def saved_lines_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """``(path, line_no, reason, n_fields)``: saved lines that readers skip, kept in a table."""
    result = stages.quarantine(saved_lines(spark, base))
    result.write.parquet(fresh_dir(spark, "saved_lines_quarantine"))
    return result


SAVED_LINES_QUARANTINE_SQL = STAGE_CTES + CLASSIFIED_SQL + """
SELECT path, line_no, reason, CAST(n_fields AS BIGINT) AS n_fields FROM classified WHERE reason IS NOT NULL"""


def latest_saved_idf(lines: DataFrame) -> DataFrame:
    """``(term, idf)`` saved by the run whose path sorts last."""
    latest = stages.latest_run(lines)
    return stages.saved_idf(lines).join(latest, "run").select("term", "idf")


def score_with_saved_idf(spark: SparkSession, base: str, idf_folder: str | None = None) -> DataFrame:
    """``(doc_id, term, tfidf)``: the corpus scored with the idf table of ``idf_folder``, or else the latest saved one."""
    from termweights.plans.batch_run import score_with_idf

    saved = stages.read_idf_table(spark, idf_folder) if idf_folder else latest_saved_idf(saved_lines(spark, base))
    return score_with_idf(tables.terms(spark, base), saved)


LATEST_IDF_SQL = """,
latest AS (SELECT max(run) AS run FROM readable),
saved AS (SELECT term, idf FROM saved_idf WHERE run = (SELECT run FROM latest))
"""

SCORE_WITH_SAVED_IDF_SQL = CORPUS_CTES + "," + STAGE_BODY + LATEST_IDF_SQL + """
SELECT doc_id, term, tf * saved.idf AS tfidf FROM tf JOIN saved USING (term)"""


def idf_drift_vs_saved(spark: SparkSession, base: str) -> DataFrame:
    """``(term, fresh_idf, saved_idf, delta)``: fresh idf against the latest saved one."""
    fresh = tables.weights(spark, base).idf.withColumnRenamed("idf", "fresh_idf")
    saved = latest_saved_idf(saved_lines(spark, base)).withColumnRenamed("idf", "saved_idf")
    joined = fresh.join(saved, "term", "full_outer")
    return joined.select("term", "fresh_idf", "saved_idf", (F.col("fresh_idf") - F.col("saved_idf")).alias("delta"))


IDF_DRIFT_VS_SAVED_SQL = CORPUS_CTES + "," + STAGE_BODY + LATEST_IDF_SQL + """
SELECT coalesce(idf.term, saved.term) AS term, idf.idf AS fresh_idf, saved.idf AS saved_idf, idf.idf - saved.idf AS delta
FROM idf FULL OUTER JOIN saved ON idf.term = saved.term"""
