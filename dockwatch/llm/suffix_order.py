"""Deep-shallow sorting of suffixes with long common prefixes.

Suffixes are first sorted by multikey quicksort, one eight-byte character at a time, down to
a shallow depth. Those still tied share a long prefix; a blind trie orders each such group,
comparing whole strings once per insertion instead of character by character.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 6  # eight-byte characters compared by the quicksort


class BlindTrie:
    """Distinct strings of one length as big integers, ordered by the bytes where they branch.

    An inner node is ``[depth, {byte: child}]``; only branching bytes are looked at on the
    way down, and one comparison with the leaf found there shows where a new string belongs.
    """

    def __init__(self, width: int, first: int):
        self.width = width
        self.root: list | int = first

    def _byte(self, value: int, depth: int) -> int:
        return (value >> 8 * (self.width - 1 - depth)) & 255

    def insert(self, value: int) -> None:
        node = self.root
        while not isinstance(node, int):
            below = node[1]
            branch = self._byte(value, node[0])
            node = below[branch] if branch in below else next(iter(below.values()))
        shared = self.width - (value ^ node).bit_length() / 8
        depth = int(shared // 1)
        above, branch, node = None, 0, self.root
        while not isinstance(node, int) and node[0] < depth:
            above, branch = node, self._byte(value, node[0])
            node = node[1][branch]
        if not isinstance(node, int) and node[0] == depth:
            node[1][self._byte(value, depth)] = value
            return
        leaf = node
        while not isinstance(leaf, int):
            leaf = next(iter(leaf[1].values()))
        fork = [depth, {self._byte(leaf, depth): node, self._byte(value, depth): value}]
        if above is None:
            self.root = fork
        else:
            above[1][branch] = fork

    def in_order(self) -> list[int]:
        out, stack = [], [self.root]
        while stack:
            node = stack.pop()
            if isinstance(node, int):
                out.append(node)
            else:
                stack.extend(child for _, child in sorted(node[1].items(), reverse=True))
        return out


def deep_shallow(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort equally long byte strings (one per row, a multiple of eight bytes wide).

    Returns their order and, for each place in it, the length of the prefix shared with the
    place before (0 for the first).
    """
    n, width = rows.shape
    characters = rows.view(">u8")
    order = np.arange(n)
    group = np.zeros(n, np.int64)  # by place: the first place of its tied group
    tied = np.arange(n)
    for depth in range(min(SHALLOW, characters.shape[1])):
        if not len(tied):
            break
        key = characters[order[tied], depth].astype(np.uint64)
        by = np.lexsort((key, group[tied]))
        order[tied] = order[tied[by]]
        new = np.flatnonzero((np.diff(key[by]) != 0) | (np.diff(group[tied]) != 0)) + 1
        starts = np.zeros(len(tied), np.int64)
        starts[new] = new
        group[tied] = tied[np.maximum.accumulate(starts)]
        size = np.bincount(group, minlength=n)
        tied = np.flatnonzero(size[group] > 1)
    if len(tied) and width > 8 * SHALLOW:
        deep = np.ascontiguousarray(rows[:, 8 * SHALLOW:])
        starts = tied[np.flatnonzero(np.diff(group[tied], prepend=-1))]
        for start, end in zip(starts.tolist(), (starts + np.bincount(group, minlength=n)[starts]).tolist()):
            _order_tied(deep, order, start, end)
    ranked = rows[order]
    differs = ranked[1:] != ranked[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), width)
    return order, np.concatenate(([0], shared)) if n else np.empty(0, np.int64)


def _order_tied(deep: np.ndarray, order: np.ndarray, start: int, end: int) -> None:
    """Order the places ``start`` to ``end``, whose rows agree up to the shallow depth."""
    rows = order[start:end]
    rest = deep[rows]
    if (rest == rest[0]).all():
        return
    places: dict[int, list[int]] = {}
    for row, tail in zip(rows.tolist(), rest):
        places.setdefault(int.from_bytes(tail.tobytes()), []).append(row)
    strings = iter(places)
    trie = BlindTrie(deep.shape[1], next(strings))
    for value in strings:
        trie.insert(value)
    order[start:end] = [row for value in trie.in_order() for row in places[value]]
