"""Batch-run jobs: the whole run, its first stage, exports and a reusable idf table.

Each job writes below the folder ``out``, where it replaces its own tables only,
or else below a fresh folder under the session's shared directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.jobs import tables
from termweights.jobs.oracle import CORPUS_CTES
from termweights.operators.ranking import top_terms
from termweights.operators.text import analyze
from termweights.plans import batch_run
from termweights.session import fresh_dir
from termweights.sources import stages
from termweights.sources.corpus import landed_corpus


def tfidf_full_run(spark: SparkSession, base: str, top_n: int = 5, out: str | None = None) -> DataFrame:
    """Run all stages on the corpus, save the six tables, and return the saved tfidf."""
    out = out or fresh_dir(spark, "tfidf_full_run")
    batch_run.full_run(tables.terms(spark, base), out, top_n=top_n)
    return batch_run.read_run(spark, out, "tfidf")


TFIDF_FULL_RUN_SQL = CORPUS_CTES + "SELECT doc_id, term, tfidf FROM tfidf"


def term_count_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """First stage alone: write tfraw and doctotal from one pass; return the saved counts."""
    out = out or fresh_dir(spark, "term_count_job")
    batch_run.export_counts_and_totals(tables.terms(spark, base), f"{out}/step1")
    return stages.read_table(spark, f"{out}/step1/tfraw", "term_counts")


TERM_COUNT_JOB_SQL = CORPUS_CTES + "SELECT term, doc_id, f FROM counts"


def export_counts_and_totals_tsv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``(output, line)``: the tfraw and doctotal lines written from one pass."""
    out = out or fresh_dir(spark, "export_counts_and_totals_tsv")
    return batch_run.export_counts_and_totals(tables.terms(spark, base), f"{out}/step1")


EXPORT_COUNTS_AND_TOTALS_TSV_SQL = CORPUS_CTES + """
SELECT 'tfraw' AS output, term || chr(9) || doc_id || chr(9) || CAST(f AS VARCHAR) AS line FROM counts
UNION ALL
SELECT 'doctotal', doc_id || chr(9) || CAST(total AS VARCHAR) FROM totals"""


def export_tfidf_tsv(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``(line)``: the corpus tfidf table written as tab-separated lines."""
    out = out or fresh_dir(spark, "export_tfidf_tsv")
    return batch_run.export_tables(tables.weights(spark, base).tfidf, "tfidf", f"{out}/step4_tfidf")


def export_top_terms_tsv(spark: SparkSession, base: str, n: int = 5, out: str | None = None) -> DataFrame:
    """``(line)``: the top-n terms by count written to a ``top<n>_freq`` folder."""
    out = out or fresh_dir(spark, "export_top_terms_tsv")
    top = top_terms(tables.weights(spark, base).counts, n)
    return batch_run.export_tables(top, "top_terms", f"{out}/top{n}_freq")


EXPORT_TOP_TERMS_TSV_SQL = CORPUS_CTES + """
SELECT doc_id || chr(9) || CAST(rank AS VARCHAR) || chr(9) || term || chr(9) || CAST(f AS VARCHAR) AS line
FROM (SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY f DESC, term) AS rank, term, f
      FROM counts QUALIFY rank <= 5)"""


def persist_idf_for_reuse(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Save the corpus idf table as ``<out>/step3_idf``, where scoring jobs find it; return it read back."""
    return batch_run.persist_idf(tables.terms(spark, base), f"{out or fresh_dir(spark, 'run-idf')}/step3_idf")


PERSIST_IDF_FOR_REUSE_SQL = CORPUS_CTES + "SELECT term, idf FROM idf"


def saved_records(spark: SparkSession, out: str, top: tuple[int, ...] = (5,)) -> DataFrame:
    """``(output, doc_id, term, rank, value)``: every record that a run folder holds."""
    named = [
        ("tfraw", "term_counts", "f", 5), ("doctotal", "doc_totals", "total", 5), ("step2_tf", "tf", "tf", 5),
        ("step3_idf", "idf", "idf", 5), ("step4_tfidf", "tfidf", "tfidf", 5), *[(f"top{n}_freq", "top_terms", "f", n) for n in top],
    ]
    parts = []
    for output, table, value, n in named:
        rows = batch_run.read_run(spark, out, table, n)
        text = [F.col(c) if c in rows.columns else F.lit("").alias(c) for c in ("doc_id", "term")]
        rank = F.col("rank") if "rank" in rows.columns else F.lit(None).cast("long").alias("rank")
        parts.append(rows.select(F.lit(output).alias("output"), *text, rank, F.col(value).cast("double").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def rerun_into_same_folder(
    spark: SparkSession, base: str, out: str | None = None, cutoff: str = "2026-10-16 00:00:00+00:00"
) -> DataFrame:
    """Two whole runs into one folder: what arrived before ``cutoff`` with ten top terms, then the rest with five.

    Returns every record saved there in the end. Of the first run only its
    table of ten top terms is left, as the second has none of that name.
    """
    out = out or fresh_dir(spark, "rerun_into_same_folder")
    landed = tables.landed(spark, base)
    early = F.col("ingested_at") < F.lit(cutoff).cast("timestamp")
    for rows, n in ((early, 10), (~early, 5)):
        batch_run.full_run(analyze(landed_corpus(landed.where(rows))), out, top_n=n)
    return saved_records(spark, out, top=(5, 10))


def _records_sql(top: str, early: str, outputs: str) -> str:
    """The records of one run over the rows that ``early`` selects; only ``outputs`` are kept."""
    ctes = CORPUS_CTES.replace("FROM corpus_lines", f"FROM (SELECT * FROM corpus_lines WHERE ingested_at {early} TIMESTAMPTZ '2026-10-16 00:00:00+00')")
    return f"""SELECT * FROM ({ctes}
SELECT 'tfraw' AS output, doc_id, term, CAST(NULL AS BIGINT) AS rank, CAST(f AS DOUBLE) AS value FROM counts
UNION ALL SELECT 'doctotal', doc_id, '', NULL, total FROM totals
UNION ALL SELECT 'step2_tf', doc_id, term, NULL, tf FROM tf
UNION ALL SELECT 'step3_idf', '', term, NULL, idf FROM idf
UNION ALL SELECT 'step4_tfidf', doc_id, term, NULL, tfidf FROM tfidf
UNION ALL SELECT 'top{top}_freq', doc_id, term, rank, f FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY f DESC, term) AS rank FROM counts) WHERE rank <= {top})
WHERE output {outputs}"""


RERUN_INTO_SAME_FOLDER_SQL = _records_sql("5", ">=", "<> ''") + "\nUNION ALL\n" + _records_sql("10", "<", "= 'top10_freq'")
