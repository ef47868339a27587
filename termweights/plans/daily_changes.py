"""The term counts that each day's deliveries add, change or remove.

A version of a file is current from the day it first arrives until a newer one
does. Its counts are added on the first day and taken away on the last, so a
day's changes follow from the versions that begin or end on it; texts that stay
as they are take no part.

The state folder keeps the versions, their counts and the changes found so far.
A later call reads only rows that arrived after the last one applied. If they
belong to a day that was applied in part, the changes from that day on are found
anew and take the place of the older ones. The versions are written last and
mark a batch as done: what a stopped run leaves behind is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.functions.text import base_name, is_hidden_name
from termweights.operators.deliveries import DELIVERY, ingest_day
from termweights.operators.text import analyze
from termweights.streaming.batch_log import BatchLog

VERSIONS = "file_path string, modified_at timestamp, day date"
COUNTS = "file_path string, modified_at timestamp, doc_id string, term string, f bigint"
CHANGES = "day date, term string, doc_id string, old_f bigint, new_f bigint"
VERSION = ["file_path", "modified_at"]


def lifetimes(versions: DataFrame) -> DataFrame:
    """``versions`` that were ever current at the end of a day, with the day ``until`` which they were."""
    newer = Window.partitionBy("file_path").orderBy(F.desc("modified_at")).rowsBetween(Window.unboundedPreceding, -1)
    return versions.withColumn("until", F.min("day").over(newer)).where("until IS NULL OR until > day")


def apply_new_days(landed: DataFrame, root: str) -> DataFrame:
    """Apply the days of ``landed`` that ``root`` has not seen; return all changes so far.

    ``(day, term, doc_id, old_f, new_f)`` has a row for each count that differs
    between the end of a day and the end of the day before.
    """
    spark = landed.sparkSession
    versions, counts, changes = (BatchLog(spark, f"{root.rstrip('/')}/{name}") for name in ("versions", "counts", "changes"))
    done = set(versions.committed())

    def kept(log: BatchLog, schema: str, *more: int) -> DataFrame:
        folders = log.committed()
        return log.read_batches(schema, {batch: folders[batch] for batch in {*done, *more}})

    def valid_changes() -> DataFrame:
        """The changes of each batch up to the day from which a later one found them anew."""
        starts = kept(versions, VERSIONS).groupBy("batch_id").agg(F.min("day").alias("day"))
        later = F.min("day").over(Window.orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1))
        found = kept(changes, CHANGES).join(F.broadcast(starts.select("batch_id", later.alias("until"))), "batch_id")
        return found.where("until IS NULL OR day < until").drop("batch_id", "until")

    arrived = F.unix_micros("ingested_at")
    rows = landed.withColumn("day", ingest_day()).where((arrived > max(done, default=-1)) & ~is_hidden_name(base_name("file_path")))
    batch = rows.agg(F.max(arrived)).first()[0]
    if batch is None:
        return valid_changes()

    known = kept(versions, VERSIONS).drop("batch_id")
    first = rows.groupBy(*VERSION).agg(F.min("ingested_at").alias("ingested_at")).join(known, VERSION, "left_anti")
    texts = rows.join(first, DELIVERY, "left_semi").select(*VERSION, base_name("file_path").alias("doc_id"), "line")
    counts.write(analyze(texts, keep=VERSION).groupBy(*VERSION, "doc_id", "term").agg(F.count("*").alias("f")), batch)

    fresh = first.select(*VERSION, ingest_day().alias("day"))
    start = F.lit(fresh.agg(F.min("day")).first()[0])
    turns = lifetimes(known.union(fresh)).select(*VERSION, F.explode(F.array(
        F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign"))
    )).alias("turn")).select(*VERSION, "turn.*").where(F.col("day") >= start)
    moved = (
        kept(counts, COUNTS, batch).join(turns, VERSION).groupBy("day", "term", "doc_id")
        .agg(F.sum(F.col("f") * F.col("sign")).alias("change")).where("change <> 0")
    )
    before = valid_changes().where(F.col("day") < start).groupBy("term", "doc_id").agg(F.max_by("new_f", "day").alias("base"))
    so_far = F.sum("change").over(Window.partitionBy("term", "doc_id").orderBy("day"))
    found = moved.join(before, ["term", "doc_id"], "left").withColumn("new_f", F.coalesce("base", F.lit(0)) + so_far)
    changes.write(found.select("day", "term", "doc_id", (F.col("new_f") - F.col("change")).alias("old_f"), "new_f"), batch)
    versions.write(fresh, batch)
    done.add(batch)
    return valid_changes()
