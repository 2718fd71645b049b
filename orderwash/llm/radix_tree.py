"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, ICDE 2013).

A node has the layout that its number of children needs, and changes it as they
come: up to 16 are found by searching their bytes, up to 48 through a table of
places, and more have a place for each byte.  A stretch without branches is one
node, which points into a key rather than copying it.
"""

from __future__ import annotations

from collections.abc import Iterator


class _Searched:
    """Up to 16 children beside a string of their bytes; it starts with room for none and grows."""

    MOST = 16

    def __init__(self):
        self.marks, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        place = self.marks.find(byte)
        return self.nodes[place] if place >= 0 else None

    def put(self, byte: int, node: Node) -> _Searched | _Indexed:
        """Add or replace a child; returns the layout that holds it now."""
        place = self.marks.find(byte)
        if place >= 0:
            self.nodes[place] = node
        elif len(self.nodes) == self.MOST:
            return _Indexed(self).put(byte, node)
        else:
            self.marks.append(byte)
            self.nodes.append(node)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[self.marks.find(byte)] for byte in sorted(self.marks))


class _Indexed:
    """Up to 48 children, found through the place of each byte (0: none)."""

    MOST = 48

    def __init__(self, smaller: _Searched):
        self.places, self.nodes = bytearray(256), list(smaller.nodes)
        for place, byte in enumerate(smaller.marks, 1):
            self.places[byte] = place

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> _Indexed | _Direct:
        place = self.places[byte]
        if place:
            self.nodes[place - 1] = node
        elif len(self.nodes) == self.MOST:
            return _Direct(self).put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self

    def __iter__(self) -> Iterator[Node]:
        return (self.nodes[place - 1] for place in self.places if place)


class _Direct:
    """A place for each of the 256 bytes."""

    def __init__(self, smaller: _Indexed):
        self.nodes = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> _Direct:
        self.nodes[byte] = node
        return self

    def __iter__(self) -> Iterator[Node]:
        return (node for node in self.nodes if node is not None)


class Node:
    """The stretch ``key[start:end]`` below its parent, with the values of the keys that end there.

    Iterating over ``children`` gives them in the order of their bytes.
    """

    __slots__ = ("children", "end", "key", "start", "values")

    def __init__(self, key: bytes, start: int, end: int):
        self.key, self.start, self.end = key, start, end
        self.children, self.values = _Searched(), []


def _shared(a: bytes, b: bytes, start: int, stop: int) -> int:
    """Where two strings that are equal up to ``start`` first differ, ``stop`` at most."""
    a, b = a[start:stop], b[start:stop]
    if a == b:
        return stop
    differing = int.from_bytes(a) ^ int.from_bytes(b)
    return stop - (differing.bit_length() + 7) // 8


def new_tree() -> Node:
    return Node(b"", 0, 0)


def add(root: Node, key: bytes, value: object) -> None:
    node = root
    while node.end < len(key):
        byte = key[node.end]
        child = node.children.get(byte)
        if child is None:
            child = Node(key, node.end, len(key))
            node.children = node.children.put(byte, child)
        else:
            same = _shared(child.key, key, child.start, min(child.end, len(key)))
            if same < child.end:
                upper = Node(child.key, child.start, same)
                child.start = same
                upper.children = upper.children.put(child.key[same], child)
                node.children = node.children.put(byte, upper)
                child = upper
        node = child
    node.values.append(value)
