"""Periodic runs: stretches of a text that say the same words over and over.

A run is a stretch with a smallest period of ``q`` words that holds it at
least four times and can't be extended. To find candidate periods, each text
gets a suffix array over its words and a wavelet tree over that array. Blocks
of 1, 2, 4, ... words, each starting half a block after the one before, ask
where they occur next: the block's suffixes are one range of the array, and
the tree finds the smallest position after the block in that range. In a run
of period ``q``, blocks of at least ``q`` and less than ``2 q`` words come back
after exactly ``q`` words. Neighbouring blocks with the same answer form a
progression, and only its first one is compared word by word to find where the
run starts and ends.

Texts of a batch are worked on together, in groups of at most ``GROUP`` words
unless one text alone is longer, so memory doesn't grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweights.llm.words import code_words

#: Least number of words, and of periods, in a run.
WORDS, PERIODS = 6, 4
#: Words that are worked on together.
GROUP = 1 << 18
RUNS = "array<struct<start:long,length:long,period:long>>"


def split_words(text: str | None) -> list[bytes]:
    """Maximal runs of characters other than ASCII white space, as bytes."""
    return (text or "").encode("utf-8", "surrogatepass").split()


@dataclass
class Blocks:
    """Aligned blocks of one size that occur more than once: their places, and their ranges in the suffix array."""

    size: int
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray


def suffix_array(codes: np.ndarray, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[Blocks]]:
    """The suffixes of all texts in order, text by text, and the repeated blocks of every size.

    ``codes`` are the words of all texts end to end, ``text`` says which text
    each belongs to, and ``ends`` where that text ends. Suffixes are sorted by
    their first 1, 2, 4, ... words; ``rank`` is the place of the first suffix
    that starts with the same words, and only suffixes that still share it are
    sorted again.
    """
    n = len(codes)
    order = np.lexsort((codes, text))
    new = np.r_[True, (codes[order][1:] != codes[order][:-1]) | (text[order][1:] != text[order][:-1])]
    rank, count = np.empty(n, np.int64), np.empty(n, np.int64)

    def name(places: np.ndarray, suffixes: np.ndarray, new: np.ndarray) -> None:
        heads = np.flatnonzero(new)
        sizes = np.diff(np.r_[heads, len(new)])
        rank[suffixes], count[suffixes] = np.repeat(places[heads], sizes), np.repeat(sizes, sizes)

    name(np.arange(n), order, new)
    blocks, size = [], 1
    while True:
        shared = np.flatnonzero(count[order] > 1)
        if not len(shared):
            return order, blocks
        suffixes = order[shared]
        start = suffixes - np.r_[0, ends][text[suffixes]] if size > 2 else 0
        at = np.sort(suffixes[(start % max(1, size // 2) == 0) & (suffixes + size <= ends[text[suffixes]])])
        blocks.append(Blocks(size, at, rank[at], rank[at] + count[at]))
        after = suffixes + size
        # A suffix that ends here comes before all longer ones with the same beginning.
        following = np.where(after < ends[text[suffixes]], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[suffixes] * (n + 1) + following
        moved = np.argsort(key, kind="stable")
        suffixes, key = suffixes[moved], key[moved]
        order[shared] = suffixes
        name(shared, suffixes, np.r_[True, key[1:] != key[:-1]])
        size *= 2


class WaveletTree:
    """Finds the smallest value from a given one on in any range of an array, for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1
            zeros_before = np.r_[0, np.cumsum(1 - ones)].astype(np.int32)
            self.levels.append((bit, zeros_before))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def smaller(self, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each range lie below its ``bound``."""
        found = np.zeros(len(first), np.int64)
        if self.levels:
            over = bound >> (self.levels[0][0] + 1) > 0
            found[over] = (last - first)[over]
            last = np.where(over, first, last)
        for bit, zeros in self.levels:
            a, b = zeros[first], zeros[last]
            up = (bound >> bit) & 1 == 1
            found += np.where(up, b - a, 0)
            first, last = np.where(up, zeros[-1] + first - a, a), np.where(up, zeros[-1] + last - b, b)
        return found

    def nth(self, first: np.ndarray, last: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value of each range that ``n`` others are smaller than; there must be one."""
        found = np.zeros(len(first), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[first], zeros[last]
            up = n >= b - a
            n = np.where(up, n - (b - a), n)
            found |= up.astype(np.int64) << bit
            first, last = np.where(up, zeros[-1] + first - a, a), np.where(up, zeros[-1] + last - b, b)
        return found

    def successor(self, first: np.ndarray, last: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The smallest value of each range that is at least its ``bound``, or -1."""
        below = self.smaller(first, last, bound)
        found = np.full(len(first), -1, np.int64)
        some = below < last - first
        found[some] = self.nth(first[some], last[some], below[some])
        return found


def equal_words(codes: np.ndarray, left: int, right: int, limit: int, step: int) -> int:
    """How many words from ``left`` and ``right`` on are equal, at most ``limit``; ``step`` -1 looks backwards."""
    done, width = 0, 32
    while done < limit:
        width = min(width * 2, limit - done)
        span = slice(None, None, step)
        a, b = (slice(x + done, x + done + width) if step > 0 else slice(x - done - width + 1, x - done + 1) for x in (left, right))
        differ = np.flatnonzero(codes[a][span] != codes[b][span])
        if len(differ):
            return done + int(differ[0])
        done += width
    return limit


def find_runs(codes: np.ndarray, sizes: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run, in order, for texts of ``sizes`` words end to end in ``codes``."""
    found: list[set[tuple[int, int, int]]] = [set() for _ in sizes]
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts = ends - sizes
    if len(codes):
        order, blocks = suffix_array(codes, text, ends)
        # Places within a text keep the tree as low as the longest text needs.
        tree = WaveletTree(order - starts[text[order]])
        for block in blocks:
            at = block.at - starts[text[block.at]]
            period = tree.successor(block.first, block.last, at + 1) - at
            near = (period > block.size // 2) & (period <= block.size)
            places, period = block.at[near], period[near]
            order_ = np.lexsort((places, period))
            places, period = places[order_], period[order_]
            step = max(1, block.size // 2)
            same = (np.diff(places) <= step) & (np.diff(period) == 0) & (np.diff(text[places]) == 0)
            for i in np.flatnonzero(np.r_[True, ~same]) if len(places) else ():
                place, q, which = int(places[i]), int(period[i]), int(text[places[i]])
                low, high = int(starts[which]), int(ends[which])
                start = place - equal_words(codes, place - 1, place + q - 1, place - low, -1)
                end = place + q + equal_words(codes, place, place + q, high - place - q, 1)
                if end - start >= max(WORDS, PERIODS * q):
                    found[which].add((start - low, end - start, q))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def groups(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive texts with at most ``most`` words together, or one longer text."""
    first = total = 0
    for i, size in enumerate(sizes):
        if i > first and total + size > most:
            yield slice(first, i)
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield slice(first, len(sizes))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """``words`` joined by spaces, of every run only the first period."""
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped).tolist()]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def runs_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the runs and the text without repeats to ``doc_id``, in place of ``text``."""
    shape = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    for batch in batches:
        found, collapsed, texts = [], [], batch["text"].to_pylist()
        # A word takes two letters of text or more, its blank included.
        for part in groups([len(text or "") // 2 + 1 for text in texts], GROUP):
            split = [split_words(text) for text in texts[part]]
            _, coded = code_words(split, lambda words: words)
            sizes = np.array([len(words) for words in split], np.int64)
            for words, runs in zip(split, find_runs(np.concatenate(coded), sizes)):
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                collapsed.append(without_repeats(words, runs))
        columns = [batch["doc_id"], pa.array(found, shape), pa.array(collapsed, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` holds the first word's number, from 0, the length and the period
    of each run, by start and then period. ``collapsed`` is the text with only
    the first period of each run, its words joined by one space. Null and empty
    texts have no runs and collapse to an empty text; repeated rows are treated
    alike, an empty table gives an empty result, and other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(runs_task, f"doc_id {kind}, runs {RUNS}, collapsed string")


def longest_run() -> Column:
    """The longest of ``runs``; of equally long ones the first, then the one with the shortest period."""
    return F.expr("""get(array_sort(runs, (a, b) -> CASE
        WHEN a.length <> b.length THEN IF(a.length > b.length, -1, 1)
        WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1)
        ELSE IF(a.period < b.period, -1, 1) END), 0)""")
