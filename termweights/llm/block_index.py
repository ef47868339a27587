"""Nearest neighbours by exact cosine, from an inverted index in blocks of examples.

Examples that are alike stand together in blocks. A block knows the largest
weight that each common term has in it, which bounds the cosine of any text
with any of its examples; where that bound stays below the nearest neighbours
already found, the block is skipped. Terms that few examples contain are added
up from their posting lists beforehand, so their part of the bound is exact.
Texts are compared in groups: all that need a block meet it in one product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 128
#: A term is common when more than one of this many examples contain it.
COMMON = 12
#: Blocks with the highest bounds that are compared first, to know how near the neighbours are.
FIRST = 4
#: Allowance for rounding in the products of blocks, which are only half as precise as the cosines returned.
ROUNDING = 1e-5


def two_heaviest(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The columns of each row's largest and second largest value, found without sorting a copy of ``rows``."""
    if rows.shape[1] < 2 or not len(rows):
        return np.zeros(len(rows), int), np.zeros(len(rows), int)
    at, first = np.arange(len(rows)), rows.argmax(axis=1)
    largest = rows[at, first]
    rows[at, first] = -np.inf
    second = rows.argmax(axis=1)
    rows[at, first] = largest
    return first, second


@dataclass
class BlockIndex:
    """The unit vectors of ``size`` examples by term.

    Place ``p`` of the index holds example ``order[p]``, or none for -1. The
    postings of term ``t`` lie from ``starts[t]`` to ``starts[t + 1]`` in
    ``places`` and ``weights``. ``column`` numbers the common terms and is -1
    for others; ``common`` holds their weights by place and ``most`` the largest
    by block.
    """

    order: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    column: np.ndarray
    common: np.ndarray
    most: np.ndarray

    @classmethod
    def build(cls, examples: np.ndarray, terms: np.ndarray, weights: np.ndarray, size: int, n_terms: int) -> BlockIndex:
        """An index of the entries ``(example, term, weight)``; each pair of example and term occurs once."""
        found = np.bincount(terms, minlength=n_terms)
        column = np.full(n_terms, -1)
        column[found * COMMON > size] = np.arange((found * COMMON > size).sum())
        often = column[terms] >= 0
        dense = np.zeros((size, column.max(initial=-1) + 1), np.float32)
        dense[examples[often], column[terms[often]]] = weights[often]
        # Texts on one subject, or in one language, share their heaviest common terms.
        heaviest = two_heaviest(dense)
        blocks = -(-size // BLOCK)
        order = np.full(blocks * BLOCK, -1)
        order[:size] = np.lexsort(heaviest[::-1])
        place = np.empty(size, np.int32)
        place[order[:size]] = np.arange(size)
        common = np.zeros((len(order), dense.shape[1]), np.float32)
        common[:size] = dense[order[:size]]
        del dense
        rare_terms, rare_places, rare_weights = terms[~often], place[examples[~often]], weights[~often]
        by_term = np.argsort(rare_terms, kind="stable")
        starts = np.r_[0, np.cumsum(np.bincount(rare_terms, minlength=n_terms))]
        most = common.reshape(blocks, BLOCK, -1).max(axis=1) if blocks else np.zeros((0, 0))
        return cls(order, starts, rare_places[by_term], rare_weights[by_term], column, common, most)

    def rare_part(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms that few examples contain add to the cosine with every example."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(sizes)
        at = np.arange(sizes.sum()) + np.repeat(self.starts[terms] - ends + sizes, sizes)
        return np.bincount(self.places[at], np.repeat(weights, sizes) * self.weights[at], len(self.order))

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text, given as terms and weights: the ``k`` examples with the largest cosine above 0, and the cosines.

        Cosines are rounded to 6 places; of equal ones the earlier example comes first.
        """
        if not len(self.order) or not texts:
            return [(np.empty(0, int), np.empty(0)) for _ in texts]
        rare, wanted = np.empty((len(texts), len(self.order))), np.zeros((len(texts), self.common.shape[1]))
        for i, (terms, weights) in enumerate(texts):
            columns = self.column[terms]
            often = columns >= 0
            wanted[i, columns[often]] = weights[often]
            rare[i] = self.rare_part(terms[~often], weights[~often])
        by_block = rare.reshape(len(texts), -1, BLOCK)
        narrow = wanted.astype(np.float32)
        bounds = by_block.max(axis=2) + narrow @ self.most.T + ROUNDING
        seen, cosines = np.zeros(bounds.shape, bool), np.empty(by_block.shape, np.float32)

        def compare(needed: np.ndarray) -> None:
            for block in np.flatnonzero(needed.any(axis=0)):
                rows = np.flatnonzero(needed[:, block])
                cosines[rows, block] = by_block[rows, block] + narrow[rows] @ self.common[block * BLOCK:(block + 1) * BLOCK].T
            seen[needed] = True

        best = np.argpartition(-bounds, min(FIRST, bounds.shape[1]) - 1, axis=1)[:, :FIRST]
        needed = np.zeros(bounds.shape, bool)
        np.put_along_axis(needed, best, True, axis=1)
        compare(needed)
        first = np.take_along_axis(cosines, best[:, :, None], axis=1).reshape(len(texts), -1)
        enough = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] >= k else np.zeros(len(texts))
        compare(~seen & (bounds >= enough[:, None]))
        found = []
        for i in range(len(texts)):
            blocks = np.flatnonzero(seen[i])
            about = cosines[i, blocks].ravel()
            least = max(np.partition(about, -k)[-k] if len(about) >= k else 0.0, 0.0) - 2 * ROUNDING
            row, at = np.divmod(np.flatnonzero(about >= least), BLOCK)
            near = blocks[row] * BLOCK + at
            exact = np.round(rare[i, near] + self.common[near] @ wanted[i], 6)
            examples, values = self.order[near[exact > 0]], exact[exact > 0]
            top = np.lexsort((examples, -values))[:k]
            found.append((examples[top], values[top]))
        return found
