"""Packing tokenized documents into as few sequences of a fixed length as possible.

Documents are tokenized where they are read. A document longer than a
sequence is cut into full pieces, with the shorter rest first; everything else
stays whole. Pieces are then placed best-fit decreasing: the longest first,
each into the open sequence it fills most tightly. A segment tree over the
remaining capacities finds that sequence in a number of steps logarithmic in
the sequence length.

Only the pieces' lengths take part in packing, so no token is shuffled. The
pieces are dealt evenly into groups of bounded size which are packed side by
side; a group wastes less than one sequence more than a single global run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.tables import parked
from termweights.llm.tokens import encoder, read_added, read_vocabulary

SEQUENCE = 1024
GROUP = 60_000
BATCH_BYTES = 4 << 20


def cut(n: int, length: int) -> list[tuple[int, int]]:
    """``(start, length)`` of each piece of a document of ``n`` tokens; only the first may be short."""
    first = n % length or length
    return [(0, first), *[(start, length) for start in range(first, n, length)]]


def pieces_task(vocabulary: dict[bytes, int], added: dict[str, int], end: int, length: int) -> Callable:
    """Arrow batches of ``(doc_id, text)`` to batches of pieces with their token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary, added)
        for batch in batches:
            rows, piece, starts, ids, size = [], [], [], [], 0

            def flush() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                        pa.array(starts, pa.int64()), pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "ids"],
                )

            for row, text in enumerate(batch.column(1)):
                tokens = np.array([*encode(text.as_py() or ""), end], "<u4")
                for i, (start, n) in enumerate(cut(len(tokens), length)):
                    rows.append(row)
                    piece.append(i)
                    starts.append(start)
                    ids.append(tokens[start:start + n].tobytes())
                size += tokens.nbytes
                if size > BATCH_BYTES:
                    yield flush()
                    rows, piece, starts, ids, size = [], [], [], [], 0
            yield flush()

    return run


def pieces(docs: DataFrame, tokenizer: str, end: int, length: int = SEQUENCE) -> DataFrame:
    """``(doc_id, piece, start, ids)``: every document's tokens and an ``end`` token, in pieces.

    ``ids`` holds little-endian unsigned 32-bit ids. A null text counts as
    empty and gives one piece with the end token alone. ``tokenizer`` is the
    path of a byte-level BPE ``tokenizer.json``.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces_task(read_vocabulary(tokenizer), read_added(tokenizer), end, length), f"doc_id {kind}, piece int, start long, ids binary"
    )


class Capacities:
    """Open bins by remaining capacity, under a segment tree that counts them."""

    def __init__(self, length: int):
        self.leaves = 1 << (length + 1).bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(length + 1)]

    def put(self, capacity: int, number: int) -> None:
        self.bins[capacity].append(number)
        self._add(capacity, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """The ``(capacity, bin)`` with the least capacity of at least ``size``, if any."""
        node = self.leaves + size
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.bins[capacity].pop()

    def _add(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += change
            node >>= 1


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each item, placed best-fit decreasing; ties keep their order."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins, used = Capacities(length), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = open_bins.take(size)
        if found is None:
            found, used = (length, used), used + 1
        capacity, bins[i] = found
        offsets[i] = length - capacity
        if capacity > size:
            open_bins.put(capacity - size, int(bins[i]))
    return bins, offsets


def pack_task(length: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("locator")
        bins, offsets = best_fit(group["length"].to_numpy(), length)
        return group.assign(sequence_id=(group["group"].to_numpy() << 32) + bins, offset=offsets).drop(columns="group")

    return run


def pack(lengths: DataFrame, length: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """``lengths`` (with a bigint ``length`` from 1 to the sequence length) plus ``sequence_id`` and ``offset``.

    Rows with equal values are packed like any others. Offsets in a sequence
    run from 0 without gaps. An empty table gives an empty result.
    """
    lengths = parked(lengths.withColumn("locator", F.monotonically_increasing_id()), "piece-lengths")
    groups = max(1, -(-lengths.count() // group))
    dealt = lengths.withColumn("group", F.pmod(F.xxhash64("locator"), F.lit(groups)))
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in lengths.schema]
    schema = ", ".join([*columns, "sequence_id bigint", "offset bigint"])
    return dealt.groupBy("group").applyInPandas(pack_task(length), schema).drop("locator")


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """``(sequence_id, doc_ids, ids)``: the token ids of each sequence, its documents in order.

    ``pieces`` holds ``ids`` and ``placed`` the places, matched on ``doc_id``
    and ``piece``, which must be unique together.
    """
    rows = pieces.select("doc_id", "piece", "ids").join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return rows.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"),
        F.aggregate("parts.ids", F.lit(b""), lambda all, ids: F.concat(all, ids)).alias("ids"),
    )
