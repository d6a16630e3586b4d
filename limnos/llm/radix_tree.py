"""An adaptive radix tree over byte strings, with path compression."""

from __future__ import annotations

from collections.abc import Iterator


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class _Node:
    """A branching after `end` bytes of `key`, which any key below shares; bytes since the parent are not stored again.

    Children lie in one of three layouts that follow their number: up to 16 stand beside a
    list of their bytes, up to 48 are found through a table of 256 places, more fill a slot
    for each byte.
    """

    __slots__ = ("key", "end", "value", "index", "children")

    def __init__(self, key: bytes, end: int, value: int | None = None):
        self.key, self.end, self.value = key, end, value
        self.index: bytearray | None = bytearray()
        self.children: list[_Node | None] = []

    def _place(self, byte: int) -> int:
        """Where the child for a byte is in `children`, or -1."""
        if self.index is None:
            return byte if self.children[byte] else -1
        return self.index[byte] - 1 if len(self.index) == 256 else self.index.find(byte)

    def child(self, byte: int) -> _Node | None:
        at = self._place(byte)
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, child: _Node) -> None:
        at = self._place(byte)
        if at >= 0:
            self.children[at] = child
            return
        if self.index is not None and len(self.children) == 16:
            table = bytearray(256)
            for i, label in enumerate(self.index):
                table[label] = i + 1
            self.index = table
        elif self.index is not None and len(self.children) == 48:
            self.index, self.children = None, [self.children[i - 1] if i else None for i in self.index]
        if self.index is None:
            self.children[byte] = child
            return
        self.children.append(child)
        if len(self.index) == 256:
            self.index[byte] = len(self.children)
        else:
            self.index.append(byte)


class RadixTree:
    def __init__(self) -> None:
        self.root = _Node(b"", 0)

    def insert(self, key: bytes, value: int) -> None:
        """Set the value of a key."""
        parent, node, at = None, self.root, 0
        while True:
            shared = at + _common(key[at : node.end], node.key[at : node.end])
            if shared < node.end:
                upper = _Node(key, shared)
                upper.put(node.key[shared], node)
                parent.put(key[at], upper)
                node = upper
            if len(key) == node.end:
                node.value = value
                return
            below = node.child(key[node.end])
            if below is None:
                node.put(key[node.end], _Node(key, len(key), value))
                return
            parent, node, at = node, below, node.end

    def edges(self) -> Iterator[tuple[bytes, int, int, int | None, int]]:
        """Every node after its parent: a key through it, where its bytes start and end, its value and its parent's number."""
        stack, number = [(self.root, 0, -1)], 0
        while stack:
            node, start, parent = stack.pop()
            yield node.key, start, node.end, node.value, parent
            stack.extend((child, node.end, number) for child in node.children if child)
            number += 1
