"""Conversations as one prefix tree of tokens.

Conversations that begin with the same turns share them: each distinct
sequence of first turns is a node of a tree, and its last turn's tokens are
emitted once. Nodes come depth-first, so a branch stands together. Each node
has the position id of its first token, as if its conversation stood alone,
and the intervals of earlier tokens that it may attend to: its ancestors and
itself. A conversation is the tokens in its last node's intervals.

The template marks a turn as ``<|role|>text<|end|>``. Inside roles and texts a
backslash and the mark's opening are escaped, so a text that contains control
strings stays text and comes back unchanged.

Order and offsets come from a range-partitioned sort and sums for each
partition. A first turn that a third of all conversations share is one node,
and its conversations are spread over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweights.llm.tables import parked
from termweights.llm.tokens import encoder, read_vocabulary

END = "<|end|>"
TURN = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>((?:[^\\<]|\\.|<(?!\|))*)<\|end\|>", re.S)
LEARNED = "assistant"


def escape(text: str) -> str:
    """``text`` without any string that could open a mark."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_role(role: str) -> str:
    return role.replace("\\", "\\\\").replace("|", "\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def node_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds to each conversation the keys of its nodes; a key stands for all turns up to its own."""
    for frame in frames:
        keys, paths = [], []
        for turns in frame["turns"]:
            key, chain = b"", []
            for turn in turns:
                role, text = (turn["role"] or "").encode("utf-8", "surrogatepass"), (turn["text"] or "").encode("utf-8", "surrogatepass")
                key = hashlib.blake2b(b"%b%d:%b%b" % (key, len(role), role, text), digest_size=16).digest()
                chain.append(key)
            keys.append(chain)
            paths.append(b"".join(chain))
        yield frame.assign(keys=keys, path=paths)


def tokens_task(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds each node's token ids, and which of them are learned: the texts of the assistant."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(vocabulary)
        for frame in frames:
            rows = []
            for role, text in zip(frame.pop("role"), frame.pop("text")):
                head, body, tail = encode(f"<|{escape_role(role or '')}|>"), encode(escape(text or "")), encode(END)
                ids = np.array(head + body + tail, "<u4")
                learned = (len(head), len(body)) if role == LEARNED else (0, 0)
                rows.append((ids.tobytes(), len(ids), *learned))
            added = pd.DataFrame(rows, columns=["ids", "length", "learned_from", "learned"], index=frame.index)
            yield pd.concat([frame, added], axis=1)

    return run


def attention(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each conversation's own nodes: the position of the first token and the intervals to attend to."""
    for frame in frames:
        rows = []
        for rank, segments in zip(frame["rank"], frame["segments"]):
            position, spans = 0, []
            for segment in segments:
                start, length = segment["start"], segment["length"]
                if spans and spans[-1][1] == start:
                    spans[-1] = (spans[-1][0], start + length)
                else:
                    spans.append((start, start + length))
                if segment["owner"] == rank:
                    rows.append((segment["node"], position, [{"start": a, "end": b} for a, b in spans]))
                position += length
        yield pd.DataFrame(rows, columns=["node", "position", "attends"])


@dataclass
class PrefixTree:
    """``nodes`` (``node``, ``start``, ``length``, ``ids``, ``learned_from``, ``learned``, ``position``,
    ``attends``) in depth-first order of ``start``, and ``paths`` (``conv_id``, ``depth``, ``node``)."""

    nodes: DataFrame
    paths: DataFrame


def build_tree(turns: DataFrame, tokenizer: str) -> PrefixTree:
    """The prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are taken in the order of ``turn``, rows that share it in the order
    of role and text. A null text or role counts as empty, and rows with a null
    ``conv_id`` form one conversation. ``tokenizer`` is the path of a byte-level
    BPE ``tokenizer.json``.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    order = turns.schema["turn"].dataType.simpleString()
    talks = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    shape = f"conv_id {kind}, turns array<struct<turn:{order},role:string,text:string>>, keys array<binary>, path binary"
    talks = parked(talks.mapInPandas(node_keys, shape), "conversation-paths")
    # Conversations in the order of their paths: all that share a node stand together.
    ranked = parked(
        talks.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").drop("path")
        .withColumn("rank", F.monotonically_increasing_id()),
        "ranked-conversations",
    )
    steps = ranked.select("conv_id", "rank", F.posexplode("keys").alias("depth", "node"))
    owners = parked(steps.groupBy("node").agg(F.min("rank").alias("rank")), "node-owners")
    said = ranked.select("rank", F.posexplode(F.arrays_zip("keys", "turns")).alias("depth", "said")).select(
        "rank", "depth", F.col("said.keys").alias("node"), "said.turns.role", "said.turns.text"
    )
    shape = "rank long, depth int, node binary, ids binary, length long, learned_from long, learned long"
    nodes = said.join(owners, ["node", "rank"]).select("rank", "depth", "node", "role", "text")
    nodes = parked(nodes.mapInPandas(tokens_task(read_vocabulary(tokenizer)), shape), "node-tokens")

    # monotonically_increasing_id holds the partition in its upper bits; each is summed on its own.
    part = F.shiftright("rank", 33)
    sums = nodes.groupBy(part.alias("part")).agg(F.sum("length").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    within = F.sum("length").over(Window.partitionBy("part").orderBy("rank", "depth")) - F.col("length")
    places = parked(
        nodes.select("node", "rank", "depth", "length", part.alias("part")).withColumn("within", within)
        .join(sums.select("part", before.alias("before")), "part")
        .select("node", F.col("rank").alias("owner"), "length", (F.col("within") + F.col("before")).alias("start")),
        "node-places",
    )
    segment = F.struct("depth", "node", "owner", "start", "length")
    segments = steps.join(places, "node").groupBy("rank").agg(F.array_sort(F.collect_list(segment)).alias("segments"))
    seen = segments.mapInPandas(attention, "node binary, position long, attends array<struct<start:long,end:long>>")
    tokens = nodes.select("node", "ids", "learned_from", "learned")
    return PrefixTree(tokens.join(places.drop("owner"), "node").join(seen, "node"), steps.drop("rank"))


def digest_task(vocabulary: dict[bytes, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Reads each conversation back from its tokens and sums it up."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = max(vocabulary.values()) + 1
        shown = [b""] * size
        for token, i in vocabulary.items():
            shown[i] = token
        text_of = lambda ids: b"".join(map(shown.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")
        for frame in frames:
            rows = []
            for conv_id, nodes in zip(frame["conv_id"], frame["nodes"]):
                formatted, learned = [], []
                for node in nodes:
                    ids = np.frombuffer(node["ids"], "<u4")
                    formatted.append(text_of(ids))
                    learned.append(unescape(text_of(ids[node["learned_from"]:node["learned_from"] + node["learned"]])))
                whole, loss = "".join(formatted), "".join(learned)
                turns = parse(whole)
                said = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode("utf-8", "surrogatepass"))
                rows.append((conv_id, len(turns), said.hexdigest(), len(loss), hashlib.sha256(loss.encode("utf-8", "surrogatepass")).hexdigest(), len(whole)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return run


def digests(tree: PrefixTree, tokenizer: str) -> DataFrame:
    """One row for each conversation, read back from the tree's tokens.

    ``turns_sha256`` covers every role and text, each followed by a line break,
    and ``loss_sha256`` the texts that are learned, end to end.
    """
    kind = tree.paths.schema["conv_id"].dataType.simpleString()
    nodes = tree.paths.join(tree.nodes.select("node", "ids", "learned_from", "learned"), "node")
    talks = nodes.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", "ids", "learned_from", "learned"))).alias("nodes")
    )
    shape = f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return talks.mapInPandas(digest_task(read_vocabulary(tokenizer)), shape)
