"""Working on the distinct words of a batch of texts instead of on every occurrence.

Most words of a batch are repeats. A function that costs microseconds a word
is applied to the distinct ones, and NumPy spreads the results over the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np


def code_words(texts: Iterable[str], split: Callable[[str], list[str]]) -> tuple[list[str], list[np.ndarray]]:
    """The distinct words of all texts, and each text as an array of their indexes."""
    index: defaultdict[str, int] = defaultdict()
    index.default_factory = index.__len__
    coded = []
    for text in texts:
        words = split(text)
        coded.append(np.fromiter(map(index.__getitem__, words), np.int32, len(words)))
    return list(index), coded


def spread(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[c] : starts[c] + lengths[c]]`` of all codes ``c``, end to end."""
    sizes = lengths[codes]
    ends = np.cumsum(sizes)
    if not len(ends):
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts[codes] - (ends - sizes), sizes)]
