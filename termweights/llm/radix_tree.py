"""An adaptive radix tree over byte strings of whole ids.

Each node branches on one byte and skips the bytes that all keys below it
share. Its children lie in a layout that grows with their number: sorted pairs
up to 16, a table of places up to 48, and a table of nodes beyond.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class SortedChildren:
    """Up to ``room`` children, found by search in their sorted bytes."""

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def put(self, byte: int, node: Node) -> SortedChildren | PlacedChildren:
        at = bisect_left(self.bytes, byte)
        if at < len(self.bytes) and self.bytes[at] == byte:
            self.nodes[at] = node
            return self
        if len(self.nodes) == 16:
            return PlacedChildren(self).put(byte, node)
        if len(self.nodes) == self.room:
            self.room = 16
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[Node]:
        return iter(self.nodes)


class PlacedChildren:
    """Up to 48 children in a list, with a table of each byte's place."""

    def __init__(self, old: SortedChildren):
        self.places, self.nodes = bytearray(256), list(old.nodes)
        for place, byte in enumerate(old.bytes, 1):
            self.places[byte] = place

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> PlacedChildren | AllChildren:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
            return self
        if len(self.nodes) == 48:
            return AllChildren(self).put(byte, node)
        self.nodes.append(node)
        self.places[byte] = len(self.nodes)
        return self

    def items(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class AllChildren:
    """A place for a child under every byte."""

    def __init__(self, old: PlacedChildren):
        self.nodes: list[Node | None] = [old.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> AllChildren:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """The bytes that lead here from the branch above, what was stored under the key that ends here, and the children."""

    __slots__ = ("path", "stored", "children")

    def __init__(self, path: bytes, stored: list | None = None):
        self.path, self.stored, self.children = path, stored, SortedChildren()


def shared_length(a: bytes, b: bytes) -> int:
    """The number of bytes that ``a`` and ``b`` begin with alike."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = 0, size
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def add(self, key: bytes, value: object) -> None:
        """Stores ``value`` under ``key``, besides what is there already."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                node.children = node.children.put(key[at], Node(key[at:], [value]))
                return
            size = shared_length(child.path, key[at:at + len(child.path)])
            if size < len(child.path):
                above = Node(child.path[:size])
                child.path = child.path[size:]
                above.children = above.children.put(child.path[0], child)
                node.children = node.children.put(key[at], above)
                child = above
            node, at = child, at + size
        if node.stored is None:
            node.stored = []
        node.stored.append(value)

    def aligned(self, width: int) -> Iterator[tuple[int, bytes, list | None]]:
        """``(depth, id, stored)`` of every beginning of a key that is ``depth`` whole ids long, in order.

        ``id`` is the last of them. The root, without an id, comes first.
        """
        stack = [(self.root, b"", 0)]
        while stack:
            node, begun, depth = stack.pop()
            held = begun + node.path
            whole = len(held) // width
            if node is self.root:
                yield 0, b"", node.stored
            for i in range(whole):
                ends = i == whole - 1 and len(held) == whole * width
                yield depth + i + 1, held[i * width:(i + 1) * width], node.stored if ends else None
            rest = held[whole * width:]
            stack.extend((child, rest, depth + whole) for child in reversed(list(node.children.items())))
