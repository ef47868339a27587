"""The prefix trie of a set of conversations, with the text that sharing saves.

Each distinct sequence of first turns is a node, from the root without turns;
the conversations that begin with it are its members. Turns are named by
128-bit ids of role and text, so a conversation is a byte string of whole ids,
most significant byte first. Conversations are sorted by these strings, and
every batch of neighbours gets an adaptive radix tree of its own; only its
depths of whole ids are nodes.

All figures of a node add up over batches, but for the nodes on the path that
two neighbouring batches share: each sees the path as its own. Only the
last string of one batch and the first of the next are needed to take the
surplus away. So no task holds more than a batch, however many conversations
share their first turns or are the same altogether.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.llm.radix_tree import RadixTree, shared_length
from termweights.llm.tables import parked

#: Bytes of a turn's id.
WIDTH = 16
#: A node with more than this share of all nodes below it is looked up by broadcast; there are fewer than 1,000 of them.
MANY = 1000
ROOT = b""
FIGURES = ["n_convs", "n_children", "n_leaves", "saved"]


def gather(turns: DataFrame) -> DataFrame:
    """``(conv_id, turns)`` with an id and the number of code points for each turn, from ``conv_id``, ``turn``, ``role``, ``text``.

    Turns are ordered by ``turn``, null first, and rows that share it by role
    and text. A null role or text is empty. Rows without a ``conv_id`` belong
    to no conversation.
    """
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # The role's length keeps "a" + "bc" apart from "ab" + "c".
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    order = F.struct("turn", "role", F.substring("text", 1, 64).alias("begins"), digest.alias("digest"), F.length("text").cast("long").alias("chars"))
    ordered = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(order)).alias("turns"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.unhex(F.substring(t["digest"], 1, 2 * WIDTH)).alias("id"), t["chars"].alias("chars")
    )).alias("turns"))


class Talk(NamedTuple):
    """A conversation as its turns' ids, end to end, and the code points of each turn."""

    conv_id: object
    path: bytes
    chars: np.ndarray


def node_name(above: bytes, turn: bytes) -> bytes:
    """The name of the node that ``turn`` leads to from the node ``above``."""
    return hashlib.blake2b(above + turn, digest_size=16).digest()


def batch_nodes(talks: list[Talk], unit: int) -> Iterator[tuple]:
    """``(node, above, depth, conv_id, *FIGURES, unit, ends)`` of every node that one batch of conversations forms."""
    tree, chars = RadixTree(), {ROOT: 0}
    for talk in talks:
        tree.add(talk.path, talk.conv_id)
        for i, n in enumerate(talk.chars.tolist()):
            chars[talk.path[i * WIDTH:(i + 1) * WIDTH]] = n
    rows, branch = [], []
    for depth, turn, stored in tree.aligned(WIDTH):
        del branch[depth:]
        above = branch[-1] if branch else None
        name = node_name(rows[above][0], turn) if branch else ROOT
        ends = stored or []
        rows.append([name, rows[above][0] if branch else None, depth, min(ends, default=None), len(ends), 0, 0, 0, unit, stored, above, chars[turn]])
        branch.append(len(rows) - 1)
    # Nodes come before those below them, so backwards every node is complete when its turn comes.
    for row in reversed(rows):
        row[6] += row[5] == 0
        row[7] += (row[4] - 1) * row[11]
        if row[10] is not None:
            up = rows[row[10]]
            up[3] = row[3] if up[3] is None else min(up[3], row[3])
            up[4] += row[4]
            up[5] += 1
            up[6] += row[6]
            up[7] += row[7]
        yield tuple(row[:10])


def surplus(before: Talk, after: Talk, unit: int) -> Iterator[tuple]:
    """What two neighbouring batches count twice: rows to add, for every node that both conversations pass."""
    shared = shared_length(before.path, after.path) // WIDTH
    names = [ROOT]
    for i in range(shared):
        names.append(node_name(names[-1], after.path[i * WIDTH:(i + 1) * WIDTH]))
    saved = 0
    leaf = len(before.chars) == shared
    for depth in range(shared, -1, -1):
        saved += int(after.chars[depth - 1]) if depth else 0
        above = names[depth - 1] if depth else None
        yield names[depth], above, depth, after.conv_id, 0, -(depth < shared), -leaf, saved, unit, None


COLUMNS = ["node", "above", "depth", "conv_id", *FIGURES, "unit", "ends"]


def nodes_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of each batch of sorted conversations, and the first and last conversation of the partition."""
    first = last = None
    unit = TaskContext.get().partitionId() << 32
    for frame in frames:
        talks = [Talk(*row) for row in zip(frame["conv_id"].tolist(), frame["path"], frame["chars"])]
        if not talks:
            continue
        rows = [*batch_nodes(talks, unit), *(surplus(last, talks[0], unit) if last else ())]
        yield pd.DataFrame(rows, columns=COLUMNS).assign(edges=None)
        first, last, unit = first or talks[0], talks[-1], unit + 1
    if first:
        edges = [talk._asdict() for talk in (first, last)]
        yield pd.DataFrame([(None, None, 0, None, 0, 0, 0, 0, unit, None, edges)], columns=[*COLUMNS, "edges"])


def surplus_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``surplus`` for each pair of neighbouring partitions."""
    for frame in frames:
        pairs = zip(frame["before"], frame["after"], frame["unit"])
        talk = lambda row: Talk(row["conv_id"], row["path"], row["chars"])
        yield pd.DataFrame([row for a, b, unit in pairs for row in surplus(talk(a), talk(b), unit)], columns=COLUMNS)


class Trie(NamedTuple):
    """``nodes`` (``node``, ``above``, ``depth``, ``conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved``) and
    ``ends`` (``node``, ``unit``, ``conv_ids``): the conversations that end at a node, in the order of ``unit``."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(talks: DataFrame) -> Trie:
    """The trie of ``talks``, as ``gather`` returns them; a conversation may have no turns.

    ``conv_id`` is a node's smallest member and ``n_convs`` counts the members.
    ``n_leaves`` counts the nodes without children in its subtree, itself
    included. ``saved`` adds up, over the subtree, the length of each node's
    last text times its members but one. Every row is a conversation, so a
    repeated one counts twice. An empty table gives no node.
    """
    kind = talks.schema["conv_id"].dataType.simpleString()
    keyed = talks.select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t["id"])), "")).alias("path"), F.col("turns.chars").alias("chars")
    )
    shape = (f"node binary, above binary, depth int, conv_id {kind}, {', '.join(f'{name} long' for name in FIGURES)}, unit long,"
             f" ends array<{kind}>")
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = parked(ordered.mapInPandas(nodes_task, f"{shape}, edges array<struct<conv_id:{kind},path:binary,chars:array<long>>>"), "trie-parts")
    # One row for each partition.
    edges = parts.where("edges IS NOT NULL").select(
        F.lag(F.col("edges")[1]).over(Window.orderBy("unit")).alias("before"), F.col("edges")[0].alias("after"), "unit"
    )
    found = parts.where("edges IS NULL").drop("edges")
    nodes = found.union(edges.where("before IS NOT NULL").mapInPandas(surplus_task, shape)).groupBy("node", "above", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in FIGURES]
    )
    return Trie(parked(nodes, "trie-nodes"), found.where("ends IS NOT NULL").select("node", "unit", F.col("ends").alias("conv_ids")))


def with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``, the ``conv_id`` of the node above."""
    above = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") * MANY > nodes.count()
    large = above.where(many).select("above", F.col("parent_conv_id").alias("found"))
    met = nodes.join(F.broadcast(large), "above", "left")
    # Nodes below a parent with many children need no shuffle by parent any more.
    rest = met.where("found IS NULL").drop("found").join(above.where(~many).drop("n_children"), "above", "left")
    return met.where("found IS NOT NULL").withColumnRenamed("found", "parent_conv_id").unionByName(rest)


def digest_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The digest of each node's texts end to end; rows come sorted by node and unit."""
    node, digest = None, None
    for frame in frames:
        done = []
        for name, text in zip(frame["node"], frame["text"]):
            if name != node or digest is None:
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(text.encode())
            else:
                digest.update(f",{text}".encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])


def ends_digests(trie: Trie) -> DataFrame:
    """``(node, ends_sha256)`` over the ids of the conversations that end at a node, ascending and joined by commas.

    A digest can only be taken from start to end, so all of a node's ids pass
    through one task; it holds one batch of them at a time.
    """
    texts = trie.ends.select("node", "unit", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("text"))
    return texts.repartition("node").sortWithinPartitions("node", "unit").mapInPandas(digest_task, "node binary, ends_sha256 string")
