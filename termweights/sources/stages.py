"""Readers for saved stage tables: headerless tab-separated lines in run folders.

A run is a folder whose last segment starts with ``run-``; a file of stage
``S`` is ``<run>/<S>/<name>``, with ``name`` free of ``/`` and not starting
with ``_`` or ``.``. Deeper files (a leftover ``_temporary`` attempt) and
hidden files (``.crc``) are never read.

Readers work on a line table ``(path, line_no, line)``, which is either a
Parquet table of saved lines or the result of :func:`read_stage_files` over
real folders. A line is trimmed of characters up to U+0020, blank lines are
skipped, fields are split on tabs with trailing empty fields dropped, and
lines with the wrong number of fields are skipped silently. A bad number in a
kept line fails the job, and strings such as ``007``, ``null`` and ``nan`` stay
strings: no schema is ever inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweights.functions.text import strip_control, tab_fields

STAGE_PATH = r"^(.*/run-[^/]*)/([^/]+)/([^/]+)$"
TOP_STAGE = r"^top([0-9]+)_freq$"

# Field counts a reader keeps, per stage; top<N>_freq folders keep 4.
EXPECTED_FIELDS = {"step1": (3, 2), "step2_tf": (3,), "step3_idf": (2,), "step4_tfidf": (3,)}


def run_of_file() -> Column:
    """The run named by the ``run=<run>`` folder that holds a file; null without one."""
    decoded = F.col("_metadata.file_path")
    # Spark escapes a partition folder's name, and a file's path is a URI of that; '+' stands for itself in both.
    for _ in range(2):
        decoded = F.url_decode(F.regexp_replace(decoded, r"\+", "%2B"))
    return F.regexp_extract(decoded, r"/run=(.*)/[^/]*$", 1)


def read_stage_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Saved lines ``(path, line_no, line)`` from real files, numbered from 1 within each file.

    Numbering uses the position of a line in its file's split. Files are
    small per-task outputs, so each is read as one split.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = (
        spark.read.option("wholetext", "false")
        .text(paths)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
    )
    w = Window.partitionBy("path").orderBy(F.monotonically_increasing_id())
    return raw.withColumn("line_no", F.row_number().over(w).cast("bigint")).select("path", "line_no", "line")


def with_stage(lines: DataFrame) -> DataFrame:
    """Add ``run``, ``stage`` and ``name`` to readable stage-file lines; drop all others."""
    run = F.regexp_extract("path", STAGE_PATH, 1)
    stage = F.regexp_extract("path", STAGE_PATH, 2)
    name = F.regexp_extract("path", STAGE_PATH, 3)
    tagged = lines.select("path", "line_no", "line", run.alias("run"), stage.alias("stage"), name.alias("name"))
    return tagged.where(
        (F.col("run") != "") & ~F.col("name").startswith("_") & ~F.col("name").startswith(".")
    )


def trimmed(lines: DataFrame) -> DataFrame:
    """Add ``fields``: the trimmed line split on tabs; blank lines are dropped."""
    clean = strip_control("line")
    return lines.where(clean != "").withColumn("fields", tab_fields(clean))


def parse_long(text: Column, what: str) -> Column:
    """Parse an integer field as Java's ``Long.parseLong`` would, failing the job otherwise."""
    return _checked(text, F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")), what)


def parse_double(text: Column, what: str) -> Column:
    """Parse a floating-point field, failing the job when it is not a number."""
    return _checked(text, text.try_cast("double"), what)


def _checked(text: Column, value: Column, what: str) -> Column:
    message = F.concat(F.lit(f"unparsable {what}: "), text)
    return F.when(value.isNull(), F.raise_error(message)).otherwise(value)


def stage_lines_of(lines: DataFrame, stage: str | None = None, prefix: str | None = None) -> DataFrame:
    """Readable lines of one stage (and file-name prefix), with run, stage and name."""
    tagged = with_stage(lines)
    if stage is not None:
        tagged = tagged.where(F.col("stage") == stage)
    if prefix is not None:
        tagged = tagged.where(F.col("name").startswith(prefix))
    return tagged


def saved_counts(lines: DataFrame, keep_position: bool = False) -> DataFrame:
    """``(run, term, doc_id, f)`` from ``step1/tfraw*`` lines with three fields."""
    rows = trimmed(stage_lines_of(lines, "step1", "tfraw")).where(F.size("fields") == 3)
    extra = ["path", "line_no"] if keep_position else []
    return rows.select(
        "run",
        F.col("fields")[0].alias("term"),
        F.col("fields")[1].alias("doc_id"),
        parse_long(F.col("fields")[2], "count").alias("f"),
        *extra,
    )


def saved_totals(lines: DataFrame) -> DataFrame:
    """``(run, doc_id, total)`` from ``step1/doctotal*`` lines with two fields."""
    rows = trimmed(stage_lines_of(lines, "step1", "doctotal")).where(F.size("fields") == 2)
    return rows.select(
        "run", F.col("fields")[0].alias("doc_id"), parse_long(F.col("fields")[1], "total").alias("total")
    )


def saved_tf(lines: DataFrame) -> DataFrame:
    """``(run, term, doc_id, tf)`` from ``step2_tf`` lines with three fields."""
    rows = trimmed(stage_lines_of(lines, "step2_tf")).where(F.size("fields") == 3)
    return rows.select(
        "run",
        F.col("fields")[0].alias("term"),
        F.col("fields")[1].alias("doc_id"),
        parse_double(F.col("fields")[2], "tf").alias("tf"),
    )


def saved_tfidf(lines: DataFrame) -> DataFrame:
    """``(run, doc_id, term, tfidf)`` from ``step4_tfidf`` lines with three fields."""
    rows = trimmed(stage_lines_of(lines, "step4_tfidf")).where(F.size("fields") == 3)
    return rows.select(
        "run",
        F.col("fields")[0].alias("doc_id"),
        F.col("fields")[1].alias("term"),
        parse_double(F.col("fields")[2], "tfidf").alias("tfidf"),
    )


def saved_idf(lines: DataFrame) -> DataFrame:
    """``(run, term, idf)``: the idf table of every run, as the scoring stage loads it.

    Only ``step3_idf/part-*`` files are read. Lines are not trimmed, so a term
    keeps its blanks; the number is read ignoring surrounding blanks. When a
    term repeats in a run, the last file by name, then the last line, wins.
    """
    rows = stage_lines_of(lines, "step3_idf", "part-").withColumn("fields", tab_fields("line"))
    rows = rows.where(F.size("fields") == 2).select(
        "run",
        F.col("fields")[0].alias("term"),
        parse_double(strip_control(F.col("fields")[1]), "idf").alias("idf"),
        F.struct("name", "line_no").alias("position"),
    )
    return rows.groupBy("run", "term").agg(F.max_by("idf", "position").alias("idf"))


def saved_top_terms(lines: DataFrame) -> DataFrame:
    """``(run, n, doc_id, rank, term, f)`` from every ``top<N>_freq`` folder with N > 0."""
    tagged = with_stage(lines).withColumn("n", F.regexp_extract("stage", TOP_STAGE, 1))
    tagged = tagged.where(F.col("n") != "").withColumn("n", F.col("n").cast("decimal(38,0)"))
    rows = trimmed(tagged.where(F.col("n") > 0)).where(F.size("fields") == 4)
    return rows.select(
        "run",
        F.col("n").cast("bigint").alias("n"),
        F.col("fields")[0].alias("doc_id"),
        parse_long(F.col("fields")[1], "rank").alias("rank"),
        F.col("fields")[2].alias("term"),
        parse_long(F.col("fields")[3], "count").alias("f"),
    )


def latest_run(lines: DataFrame) -> DataFrame:
    """One row ``(run)``: of all run folders, the one whose path sorts last."""
    return with_stage(lines).agg(F.max("run").alias("run")).where(F.col("run").isNotNull())


def known_stage(stage: Column) -> Column:
    return stage.isin(*EXPECTED_FIELDS) | stage.rlike(TOP_STAGE)


def expected_fields_ok(stage: Column, n_fields: Column) -> Column:
    """Whether a line with ``n_fields`` fields is kept by its stage's reader."""
    check = F.when(stage.rlike(TOP_STAGE), n_fields == 4)
    for name, counts in EXPECTED_FIELDS.items():
        check = check.when(stage == name, n_fields.isin(*counts))
    return check.otherwise(F.lit(False))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Readable lines of known stages with ``n_fields`` and ``reason`` (null when kept)."""
    tagged = with_stage(lines).where(known_stage(F.col("stage")))
    clean = strip_control("line")
    n_fields = F.when(clean == "", F.lit(0)).otherwise(F.size(tab_fields(clean)))
    tagged = tagged.withColumn("n_fields", n_fields.cast("bigint"))
    reason = (
        F.when(clean == "", F.lit("blank"))
        .when(~expected_fields_ok(F.col("stage"), F.col("n_fields")), F.lit("fields"))
    )
    return tagged.withColumn("reason", reason)


def inventory(lines: DataFrame) -> DataFrame:
    """``(run, stage, n_files, n_lines, n_skipped)`` for each stage folder holding lines."""
    return (
        classified_lines(lines)
        .groupBy("run", "stage")
        .agg(
            F.count_distinct("path").alias("n_files"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("n_skipped"),
        )
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """``(path, line_no, reason, n_fields)``: every line a stage reader would skip."""
    rows = classified_lines(lines).where(F.col("reason").isNotNull())
    return rows.select("path", "line_no", "reason", "n_fields")


# Column types of the saved tables; every other column is a string.
NUMERIC = {"f": "long", "total": "long", "rank": "long", "tf": "double", "idf": "double", "tfidf": "double"}


def read_table(
    spark: SparkSession, paths: str | list[str], table: str, trim: bool = True, by_run: bool = False
) -> DataFrame:
    """Read one saved table from folders or globs, typed by its layout.

    Lines are trimmed unless ``trim`` is false, which keeps blanks at the start
    of a document's name. Blank lines and lines with another field count are
    skipped, and a bad number fails the job. Spark's text source skips files
    starting with ``_`` or ``.``, so ``_SUCCESS`` markers and ``.crc`` files
    are never read. With ``by_run``, the folders hold a ``run=<run>`` folder
    for each run, and ``run`` is the first column.
    """
    from termweights.sources.tsv import LAYOUTS

    layout = LAYOUTS[table]
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths).select(F.col("value").alias("line"), *([run_of_file().alias("run")] if by_run else []))
    rows = trimmed(lines) if trim else lines.withColumn("fields", tab_fields("line"))
    rows = rows.where(F.size("fields") == len(layout))
    cols = []
    for i, name in enumerate(layout):
        field = F.col("fields")[i]
        kind = NUMERIC.get(name)
        if kind == "long":
            field = parse_long(field, name)
        elif kind == "double":
            field = parse_double(field, name)
        cols.append(field.alias(name))
    return rows.select(*(["run"] if by_run else []), *cols)


def read_idf_table(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(term, idf)`` from ``part-*`` files the way the scoring stage loads them.

    Lines are not trimmed; the last file by name, then the last line, wins
    for a repeated term.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = read_stage_files(spark, [p.rstrip("/") + "/part-*" for p in paths])
    rows = lines.withColumn("fields", tab_fields("line")).where(F.size("fields") == 2).select(
        F.col("fields")[0].alias("term"),
        parse_double(strip_control(F.col("fields")[1]), "idf").alias("idf"),
        F.struct(F.substring_index("path", "/", -1), "line_no").alias("position"),
    )
    return rows.groupBy("term").agg(F.max_by("idf", "position").alias("idf"))
