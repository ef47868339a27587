"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

A fingerprint has 64 bits, each the majority of that bit over the hashes of
all word shingles of a text. To find fingerprints that differ in at most
``distance`` bits, the 64 bits are cut into blocks. With ``distance + 2``
blocks, two such fingerprints agree on at least two whole blocks, so they meet
under the key made of those two; more blocks give longer keys for larger
corpora. Everything that shares a key is compared bit by bit.

Copies share a fingerprint and are compared once. A key with very many
fingerprints is cut into chunks, and each pair of chunks is a piece of work of
its own. A piece reports a spanning forest of its links, not all pairs: a
cluster of n near copies costs n - 1 rows and still connects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.tables import parked
from termweights.operators.graph import connected_components
from termweights.session import fresh_dir

SHINGLE_WORDS = 4
DISTANCE = 4
CHUNK = 4096
SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, as a signed 64-bit integer; 0 without any word.

    Words are runs of anything but ASCII white space, lower-cased from A to Z.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles, n = [b" ".join(tokens)], 1
    else:
        n = len(tokens) - words + 1
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        part = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def fingerprints(words: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """A column function giving each text's fingerprint as a bigint."""

    @F.pandas_udf("long")
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return column


def as_hex(value: str | Column) -> Column:
    """A bigint fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def block_keys(value: str, blocks: int, distance: int = DISTANCE) -> Column:
    """The keys of a fingerprint: each choice of ``blocks - distance`` blocks with its bits."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(*[
        F.xxhash64(F.lit(i), F.col(value).bitwiseAND(F.lit(signed(sum(chosen)))))
        for i, chosen in enumerate(combinations(masks, blocks - distance))
    ])


def spanning_links(values: np.ndarray, distance: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Edges that connect all of ``values`` linked within ``distance`` bits, without cycles."""
    left, sources, targets = values, [], []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found, left = left[near], left[~near]
                frontier.extend(found)
                sources.append(np.full(len(found), at))
                targets.append(found)
    return sources, targets


def links_task(distance: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links within each run of equal ``task`` values; rows must come sorted by ``task``."""

    def links(tasks: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, tasks[1:] != tasks[:-1]])
        sizes = np.diff(np.r_[starts, len(tasks)])
        sources, targets = [], []
        # Runs of two or three values are compared all at once, longer ones one by one.
        for step in (1, 2):
            at = np.concatenate([starts[sizes == n] + i for n in (2, 3) for i in range(n - step)])
            near = at[np.bitwise_count(values[at] ^ values[at + step]) <= distance]
            sources.append(values[near])
            targets.append(values[near + step])
        for start, size in zip(starts[sizes > 3], sizes[sizes > 3]):
            a, b = spanning_links(values[start:start + size], distance)
            sources += a
            targets += b
        return pd.DataFrame({"src": np.concatenate(sources).view(np.int64), "dst": np.concatenate(targets).view(np.int64)})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tasks, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for frame in frames:
            tasks = np.concatenate([tasks, frame["task"].to_numpy(np.int64)])
            values = np.concatenate([values, frame["value"].to_numpy(np.int64).view(np.uint64)])
            if len(tasks) and tasks[0] != tasks[-1]:
                whole = int(np.searchsorted(tasks, tasks[-1]))
                yield links(tasks[:whole], values[:whole])
                tasks, values = tasks[whole:], values[whole:]
        if len(tasks):
            yield links(tasks, values)

    return run


def blocks_for(n: int, distance: int = DISTANCE, bucket: int = 64) -> int:
    """The fewest blocks, at least ``distance + 2``, that leave about ``bucket`` random values a key."""
    blocks = distance + 2
    while blocks < 16 and n > bucket * 2 ** (64 * (blocks - distance) / blocks):
        blocks += 1
    return blocks


def near_links(values: DataFrame, distance: int = DISTANCE, chunk: int = CHUNK) -> DataFrame:
    """``(src, dst)`` edges between distinct fingerprints ``value``, connecting all within ``distance`` bits."""
    keyed = values.select("value", F.explode(block_keys("value", blocks_for(values.count(), distance), distance)).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > chunk).select(
        "key", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")
    )
    part = F.pmod(F.xxhash64("value"), F.col("chunks")).cast("int")
    tasks = (
        keyed.join(crowded, "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .select("value", "key", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .select("value", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("task"))
    )
    return tasks.repartition("task").sortWithinPartitions("task").mapInPandas(links_task(distance), "src long, dst long")


def near_duplicates(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """``prints`` (with a bigint ``fingerprint``) and the ``group`` fingerprint of its linked documents.

    Documents are linked when their fingerprints differ in at most
    ``distance`` bits, and grouped when a chain of links joins them. Texts
    without words share fingerprint 0 and are linked like any others.
    """
    values = parked(prints.select(F.col("fingerprint").alias("value")).distinct(), "fingerprints")
    roots = connected_components(near_links(values, distance), fresh_dir(prints.sparkSession, "near-duplicates"))
    roots = roots.select(F.col("vertex").alias("fingerprint"), F.col("component").alias("root"))
    return prints.join(roots, "fingerprint", "left").withColumn("group", F.coalesce("root", "fingerprint")).drop("root")


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest ``doc_id``.

    Among rows that share it the first landed stays. A null ``doc_id`` counts
    as the largest. All columns stay as they were, whatever their names.
    """
    landed = parked(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
            fingerprints(words)(F.col("text")).alias("fingerprint"),
        ).withColumn("locator", F.monotonically_increasing_id()),
        "fingerprinted-documents",
    )
    order = F.struct(F.col("row.doc_id").isNull().alias("last"), F.col("row.doc_id").alias("doc_id"), "locator")
    # Only the first row of each fingerprint can be the first of its group.
    firsts = landed.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = near_duplicates(firsts, distance).groupBy("group").agg(F.min("first").alias("first")).select("first.locator")
    return landed.join(kept, "locator", "left_semi").select("row.*")
