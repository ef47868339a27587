"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
from collections.abc import Callable

#: The word pattern that byte-level BPE vocabularies of this kind are trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes to id, of a ``tokenizer.json`` file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, added = byte_letters(), {token["content"] for token in spec.get("added_tokens", [])}
    return {
        bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added
    }


def read_added(path: str) -> dict[str, int]:
    """The tokens of a ``tokenizer.json`` file that stand for a whole string of text, such as an end mark, and their ids."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file).get("added_tokens", [])}


def encoder(vocabulary: dict[bytes, int], added: dict[str, int] | None = None) -> Callable[[str], list[int]]:
    """A function from a text to its ids; strings that are not in ``added`` count as ordinary text."""
    import tiktoken

    added = added or {}
    encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens=added)
    return (lambda text: encoding.encode(text, allowed_special="all")) if added else encoding.encode_ordinary
