"""SentencePiece BPE encoding with seeded merge-dropout, and lossless decoding.

Encoding works off an agenda: the candidate merge with the best score comes
first. With dropout each candidate taken from the agenda is skipped with a
fixed probability, decided by a hash of the seed, the document, the word and
its place in the text, and the merge. The same seed always gives the same segmentation, and another seed
another one; without dropout the result is the model's usual one.

Merges never cross the start of a word, so many words are segmented side by
side in NumPy. With dropout every occurrence of a word is segmented anew;
without it each distinct word of a batch is segmented once.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweights.llm.words import code_words, spread

SPACE = "▁"
CHUNK = re.compile(r" *[^ ]+| +\Z")
LONG = 64
#: Bytes of text segmented together; the work on them takes some sixty times as much memory.
PORTION = 2_000_000
NONE = np.int64(1 << 62)
MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A uniform 64-bit hash of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def dropped(keys: np.ndarray, places: np.ndarray, merged: np.ndarray, rate: float) -> np.ndarray:
    """Whether each candidate, making the piece ``merged`` at a place of a word, is skipped."""
    mixed = mix(keys + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + merged.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    return (mixed >> np.uint64(11)).astype(np.float64) < rate * (1 << 53)


@dataclass
class PieceModel:
    """The pieces of a BPE model with byte fallback, and every merge of two pieces into one.

    ``letters`` gives each code point's piece, -1 for none. ``pairs`` holds the sorted codes of mergeable pairs, ``merged`` the piece
    that each makes and ``rank`` the place of each piece in the order of merging.
    """

    pieces: list[bytes]
    letters: np.ndarray
    first_byte: int
    pairs: np.ndarray
    merged: np.ndarray
    rank: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """From a SentencePiece ``.model`` file of type BPE with byte fallback."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(n)]
        ids = {name: i for i, name in enumerate(names) if not special[i]}
        if any(SPACE in name.lstrip(SPACE) for name in ids):
            raise ValueError("pieces of this model cross the start of a word")
        codes = {ids[name[:i]] * n + ids[name[i:]]: piece for name, piece in ids.items()
                 for i in range(1, len(name)) if name[:i] in ids and name[i:] in ids}
        pairs = np.array(sorted(codes), np.int64)
        order = np.lexsort((np.arange(n), [-model.get_score(i) for i in range(n)]))
        rank = np.empty(n, np.int64)
        # Pieces with equal scores share a rank; the one further left then merges first.
        scores = np.array([model.get_score(int(i)) for i in order])
        rank[order] = np.r_[0, np.cumsum(scores[1:] != scores[:-1])]
        first_byte = next(i for i in range(n) if model.is_byte(i))
        shown = [name.replace(SPACE, " ").encode() if not special[i] else b"" for i, name in enumerate(names)]
        shown[first_byte:first_byte + 256] = [bytes([b]) for b in range(256)]
        letters = np.full(0x110000, -1, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                letters[ord(" " if name == SPACE else name)] = i
        return cls(shown, letters, first_byte, pairs, np.array([codes[c] for c in pairs.tolist()], np.int64), rank)

    def symbols(self, text: str) -> np.ndarray:
        """The piece of each character, -1 for none."""
        return self.letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, -1 for none."""
        code = np.where((left < 0) | (right < 0), -1, left * len(self.pieces) + right)
        at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
        return np.where(self.pairs[at] == code, self.merged[at], -1)

    def finish(self, word: str, starts: list[int], symbols: list[int]) -> list[int]:
        """The ids of a segmented word; characters without a piece become their bytes."""
        if min(symbols) >= 0:
            return symbols
        ids: list[int] = []
        for start, symbol in zip(starts, symbols):
            ids += [symbol] if symbol >= 0 else [self.first_byte + b for b in word[start].encode("utf-8", "surrogatepass")]
        return ids

    def segment(self, word: str, key: int = 0, rate: float = 0.0) -> list[int]:
        """The ids of one word, with a priority queue as agenda."""
        n = len(word)
        symbols = self.symbols(word).tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < n:
                made = int(self.merge(np.array([symbols[left]]), np.array([symbols[right]]))[0])
                if made >= 0:
                    heapq.heappush(agenda, (int(self.rank[made]), left, made, symbols[left], symbols[right]))

        first = np.array(symbols, np.int64)
        made = self.merge(first[:-1], first[1:]) if n > 1 else first[:0]
        agenda = [(int(self.rank[m]), i, int(m), symbols[i], symbols[i + 1]) for i, m in enumerate(made) if m >= 0]
        heapq.heapify(agenda)
        gone = -2
        while agenda:
            _, left, made_piece, a, b = heapq.heappop(agenda)
            right = after[left]
            if right >= n or symbols[left] != a or symbols[right] != b:
                continue
            if rate and dropped(np.array([key], np.uint64), np.array([left]), np.array([made_piece]), rate)[0]:
                continue
            symbols[left], symbols[right] = made_piece, gone
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        starts = [i for i in range(n) if symbols[i] != gone]
        return self.finish(word, starts, [symbols[i] for i in starts])

    def segment_all(self, words: list[str], keys: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many words of similar length end to end, and how many each has.

        Each step takes one candidate of every word from its agenda.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width, count = int(sizes.max()), len(words)
        places = np.arange(width + 2)
        inside = (places > 0) & (places <= sizes[:, None])
        symbols = np.full((count, width + 2), -1, np.int64)
        symbols[inside] = self.symbols("".join(words))
        after = np.tile(np.minimum(places + 1, width + 1), (count, 1))
        before = np.tile(np.maximum(places - 1, 0), (count, 1))
        made = np.full((count, width + 2), -1, np.int64)
        made[:, :-1] = self.merge(symbols[:, :-1], symbols[:, 1:])
        agenda = np.where(made >= 0, self.rank[made] * (width + 2) + places, NONE)
        whole = np.ones((count, width + 2), bool)
        rows = np.arange(count)
        while len(rows):
            at = agenda[rows].argmin(axis=1)
            open_rows = agenda[rows, at] < NONE
            rows, at = rows[open_rows], at[open_rows]
            piece = made[rows, at]
            agenda[rows, at] = NONE
            taken = ~dropped(keys[rows], at - 1, piece, rate) if rate else np.ones(len(rows), bool)
            r, left = rows[taken], at[taken]
            right = after[r, left]
            beyond = after[r, right]
            symbols[r, left] = piece[taken]
            whole[r, right] = False
            agenda[r, right] = NONE
            after[r, left] = beyond
            before[r, beyond] = left
            for a, b in ((before[r, left], left), (left, beyond)):
                new = self.merge(symbols[r, a], symbols[r, b])
                made[r, a] = new
                agenda[r, a] = np.where(new >= 0, self.rank[new] * (width + 2) + a, NONE)
        whole &= inside
        values, lengths = symbols[whole], whole.sum(axis=1)
        if (values < 0).any():
            ends, runs, done = np.cumsum(lengths), [], 0
            for i in np.flatnonzero((whole & (symbols < 0)).any(axis=1)).tolist():
                start, end = int(ends[i] - lengths[i]), int(ends[i])
                ids = self.finish(words[i], (np.flatnonzero(whole[i]) - 1).tolist(), values[start:end].tolist())
                runs += [values[done:start], np.array(ids, np.int64)]
                lengths[i], done = len(ids), end
            values = np.concatenate([*runs, values[done:]])
        return values, lengths

    def encode(self, texts: list[str], documents: np.ndarray, seed: int = 0, rate: float = 0.0) -> list[np.ndarray]:
        """The ids of whole texts; ``documents`` holds a number for each text that tells its dropped merges from others'."""
        import xxhash

        words, codes = code_words((" " + text if text else "" for text in texts), CHUNK.findall)
        if not rate:
            values, starts, lengths = self.segment_each(words, np.zeros(len(words), np.uint64), 0.0)
            return [spread(code, starts, lengths, values) for code in codes]
        hashes = np.array([xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass"), seed & MASK) for w in words], np.uint64)
        coded: list[np.ndarray] = []
        for document, code in zip(np.asarray(documents).astype(np.int64).astype(np.uint64), codes):
            places = np.arange(1, len(code) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            coded.append(mix(hashes[code] ^ mix(places + document)))
        keys, flat = np.concatenate([np.empty(0, np.uint64), *coded]), np.concatenate([np.empty(0, np.int32), *codes])
        ends = np.cumsum([0, *map(len, codes)])
        values, starts, lengths = self.segment_each([words[i] for i in flat.tolist()], keys, rate)
        return [spread(np.arange(low, high), starts, lengths, values) for low, high in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def segment_each(self, words: list[str], keys: np.ndarray, rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, and where each word's ids start and how many they are."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        short = order[sizes[order] <= LONG]
        lengths, runs = np.zeros(len(words), np.int64), [np.empty(0, np.int64)]
        for start in range(0, len(short), 4096):
            part = short[start:start + 4096]
            ids, lengths[part] = self.segment_all([words[i] for i in part], keys[part], rate)
            runs.append(ids)
        for i in order[len(short):].tolist():
            runs.append(np.array(self.segment(words[i], int(keys[i]), rate), np.int64))
            lengths[i] = len(runs[-1])
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate(runs).astype(np.int32), starts, lengths

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded, whatever merges were dropped."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` (texts in the third column) in parts that begin a new one after ``size`` bytes of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for at, length in enumerate(lengths.tolist()):
            if at > start and held + length > size:
                yield batch.slice(start, at - start)
                start, held = at, 0
            held += length
        if start < len(lengths):
            yield batch.slice(start)


def encode_task(model: PieceModel, seed: int, rate: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow batches of ``(doc_id, key, text)`` to ``(doc_id, ids, restored)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches):
            texts = [text or "" for text in part.column(2).to_pylist()]
            coded = model.encode(texts, part.column(1).to_numpy(zero_copy_only=False), seed, rate)
            restored = [model.decode(ids.tolist()) == text for text, ids in zip(texts, coded)]
            offsets = pa.array(np.r_[0, np.cumsum([len(ids) for ids in coded])].astype(np.int32))
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(coded).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(restored)], ["doc_id", "ids", "restored"])

    return run


def encode_documents(docs: DataFrame, model: str, seed: int = 0, rate: float = 0.1) -> DataFrame:
    """``(doc_id, ids, restored)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``model`` is the path of a SentencePiece model file. ``rate`` is the share
    of candidate merges that are skipped, and ``restored`` tells whether
    decoding gives back the very text. A null or empty text has no ids.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("doc_id").alias("key"), "text")
    return rows.mapInArrow(
        encode_task(PieceModel.load(model), seed, rate), f"doc_id {kind}, ids array<int>, restored boolean"
    )
