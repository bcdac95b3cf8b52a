"""An adaptive radix tree: byte strings that begin alike share their path.

A node's children lie in the smallest of three layouts that holds them, and a chain of bytes
without a fork is kept as one edge.
"""

from __future__ import annotations

from collections.abc import Iterator


class Sparse:
    """Up to 16 children, found by searching their first bytes."""

    ROOM = 16

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> None:
        at = self.bytes.find(byte)
        if at < 0:
            self.bytes.append(byte)
            self.nodes.append(node)
        else:
            self.nodes[at] = node


class Indexed(Sparse):
    """Up to 48 children, with a table from each byte to its child's place."""

    ROOM = 48

    def __init__(self):
        super().__init__()
        self.places = bytearray(256)

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> None:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
            self.bytes.append(byte)


class Full(Sparse):
    """A place for every byte."""

    ROOM = 256

    def __init__(self):
        super().__init__()
        self.all: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.all[byte]

    def put(self, byte: int, node: Node) -> None:
        if self.all[byte] is None:
            self.bytes.append(byte)
        self.all[byte] = node


LARGER = {Sparse: Indexed, Indexed: Full}


class Node:
    """``edge`` leads here from the parent; ``ends`` are the values of keys that end here, and
    ``member`` is the value of any key that passes."""

    __slots__ = ("edge", "children", "ends", "member")

    def __init__(self, edge: bytes, member: int):
        self.edge, self.member = edge, member
        self.children: Sparse | None = None
        self.ends: list[int] = []

    def put(self, child: Node) -> None:
        if self.children is None:
            self.children = Sparse()
        held, first = self.children, child.edge[0]
        if len(held.bytes) == held.ROOM and held.get(first) is None:
            self.children = LARGER[type(held)]()
            for byte in held.bytes:
                self.children.put(byte, held.get(byte))
        self.children.put(first, child)

    def below(self) -> Iterator[Node]:
        """The children, by their first byte."""
        held = self.children
        return (held.get(byte) for byte in sorted(held.bytes)) if held else iter(())


def _common(edge: bytes, key: bytes, at: int, stride: int = 64) -> int:
    """Number of bytes of ``edge`` that ``key`` shares from ``at`` on."""
    n, most = 0, min(len(edge), len(key) - at)
    while n < most and edge[n:n + stride] == key[at + n:at + n + stride]:
        n += stride
    while n < most and edge[n] == key[at + n]:
        n += 1
    return min(n, most)


def insert(root: Node, key: bytes, value: int) -> None:
    """Adds a key below ``root``, whose own edge is empty."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at]) if node.children else None
        if child is None:
            child = Node(key[at:], value)
            node.put(child)
        elif not key.startswith(child.edge, at):
            shared = _common(child.edge, key, at)
            fork = Node(child.edge[:shared], child.member)
            child.edge = child.edge[shared:]
            fork.put(child)
            node.put(fork)
            child = fork
        node, at = child, at + len(child.edge)
    node.ends.append(value)
