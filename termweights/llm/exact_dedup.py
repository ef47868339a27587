"""Exact deduplication with a stateful stream.

Documents are equal when their texts are identical after lower-casing A to Z.
A streaming aggregation keeps one state entry for each SHA-256 digest: the
identifier and the content locator of the copy to keep, and the number of
copies. The state is keyed, lives in RocksDB on the executors' disks with its
changelog in the shared checkpoint folder, and never expires, so later
deliveries are still compared with the very first one; their texts are kept
beside the state for that. A digest seen twice is
only a hit: the full texts are compared, and a text that differs in spite of
an equal digest goes to a group of its own.

Every step is a DataFrame expression. A digest shared by a third of all rows
is counted before the shuffle, and its rows meet the kept copy in a join that
adaptive execution can split.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweights.llm.tables import parked
from termweights.session import fresh_dir
from termweights.streaming.batch_log import BatchLog

#: Keyed state on local disk, with small files for small states.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
#: Size in 64-bit words of the filter that keeps unrepeated texts out of the comparison.
FILTER_WORDS = 1 << 16
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the time of a block; earlier values come back afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def normalised(text: str | Column) -> Column:
    """The text with A to Z in lower case; null counts as empty."""
    return F.translate(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), UPPER, LOWER)


def land(docs: DataFrame, digest: Column | None = None, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` written as ``(locator, doc_id, digest, row)``.

    ``row`` holds all columns of the input, so their names can't clash with
    the operator's own. ``locator`` is unique for each row of all deliveries,
    larger for later ones, and fixed once written.
    """
    return parked(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
            F.col(doc_id).alias("doc_id"),
            (F.sha2(normalised(text), 256) if digest is None else digest).alias("digest"),
        ).withColumn("locator", F.struct(F.lit(time.time_ns()).alias("delivery"), F.monotonically_increasing_id().alias("place"))),
        "landed-documents",
    )


def stream_digests(spark: SparkSession, source: str, schema, state_dir: str) -> DataFrame:
    """``(digest, doc_id, locator, copies)``: the state after every file of ``source`` so far.

    ``doc_id`` and ``locator`` are those of the copy with the largest identifier.
    Calling it again with the same ``state_dir`` reads only files that came since.
    """
    log = BatchLog(spark, f"{state_dir}/changes")
    state = (
        spark.readStream.schema(schema).parquet(source)
        .groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("copies"))
        .select("digest", "keep.doc_id", "keep.locator.*", "copies")
    )
    with settings(spark, STATE_STORE):
        query = (
            state.writeStream.outputMode("update").option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(availableNow=True).foreachBatch(log.write).start()
        )
        query.awaitTermination()
    kind = schema["doc_id"].dataType.simpleString()
    changes = log.read(f"digest string, doc_id {kind}, delivery bigint, place bigint, copies bigint")
    newest = F.max_by(F.struct("doc_id", F.struct("delivery", "place").alias("locator"), "copies"), "batch_id").alias("newest")
    return changes.groupBy("digest").agg(newest).select("digest", "newest.*")


def maybe_among(rows: DataFrame, keys: DataFrame, key: str, words: int = FILTER_WORDS) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``; none that is in it gets lost.

    The keys are marked in a bit table of ``words`` rows at most, small enough
    to broadcast whatever the number of keys.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(64 * words))
    word, bit = F.shiftright(slot, 6), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}), 64) as int))")
    table = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    return rows.withColumn("word", word).join(F.broadcast(table), "word").where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits")


def deduplicate(landed: DataFrame, state_dir: str | None = None, text: str = "text") -> DataFrame:
    """``(locator, doc_id, digest, keep_id, group_size, kept)``: one row for each row of ``landed``.

    Of equal texts the row with the largest ``doc_id`` stays; among rows that
    share it, the one landed last; a null ``doc_id`` stays only when all are
    null. Null and empty texts are equal. An empty table gives an empty result.

    With the ``state_dir`` of earlier deliveries, their rows count as copies
    too: ``keep_id`` may name one of them, and ``group_size`` includes them.
    """
    spark = landed.sparkSession
    source = fresh_dir(spark, "digests")
    narrow = landed.select("locator", "doc_id", "digest")
    narrow.write.parquet(source)
    narrow = spark.read.schema(narrow.schema).parquet(source)
    texts = landed.select("locator", "doc_id", "digest", normalised(F.col("row")[text]).alias("content"))
    if state_dir:
        # The stream goes on only from the folder that it began with.
        source = f"{state_dir}/texts"
        texts.write.mode("append").parquet(source)
        texts = spark.read.schema(texts.schema).parquet(source)
    state = stream_digests(spark, source, narrow.schema, state_dir or fresh_dir(spark, "digest-state"))
    hits = state.where("copies > 1")

    content = maybe_among(texts, hits, "digest")
    if state_dir:
        # A delivery that is given again after a failure has its texts there twice.
        content = content.dropDuplicates(["locator"])
    first = content.join(hits.select("locator"), "locator", "left_semi")
    compared = parked(
        content.join(first.select("digest", F.col("content").alias("known")), "digest")
        .select("locator", "doc_id", "digest", F.when(F.col("content") != F.col("known"), F.col("content")).alias("other")),
        "compared-texts",
    )
    groups = compared.groupBy("digest", "other").agg(
        F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("group_size")
    )
    repeated = compared.alias("c").join(
        groups.alias("g"), (F.col("c.digest") == F.col("g.digest")) & F.col("c.other").eqNullSafe(F.col("g.other"))
    ).select("c.locator", "g.keep", "g.group_size")
    return narrow.join(repeated, "locator", "left").select(
        "locator", "doc_id", "digest",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.locator") == F.col("locator"), F.lit(True)).alias("kept"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    landed = land(docs)
    dropped = deduplicate(landed).where(~F.col("kept")).select("locator")
    return landed.join(dropped, "locator", "left_anti").select("row.*")
