"""Signature trees: finding similar sets by bitmaps that bound their overlap.

Each set has a bitmap with the bits of its hashed elements.  The leaves of a
tree are sets; a node holds the OR of the bitmaps below it and the range of
their sizes.  Two trees (or one with itself) are traversed together, and a pair
of nodes is left as soon as no two sets below it can overlap enough.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Children of a node, and node pairs looked at together.
FAN_OUT = 8
PAIRS = 1 << 15


def signature_width(elements: int) -> int:
    """Two to four bits per element: a power of two, at least 64."""
    return max(64, 1 << max(0, 2 * int(elements) - 1).bit_length())


def signature(elements: np.ndarray, width: int | None = None) -> bytes:
    """A bitmap of the elements, by default as wide as suits their number."""
    width = width or signature_width(len(elements))
    bits = np.zeros(width, bool)
    bits[(elements & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def folded(signatures: list[bytes], width: int) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, each folded to ``width`` bits."""
    out = np.empty((len(signatures), width // 64), np.uint64)
    for row, bits in zip(out, signatures):
        words = np.frombuffer(bits, np.uint64).reshape(-1, width // 64)
        row[:] = words[0] if len(words) == 1 else np.bitwise_or.reduce(words)
    return out


class Links:
    """Which of n sets are connected so far."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.label[a], self.label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            parent = np.arange(len(self.label))
            np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := parent[parent], parent):
                parent = up
            self.label = parent[self.label]


def similar_sets(bits: np.ndarray, sizes: np.ndarray, percent: int, side: np.ndarray | None = None,
                 check: Callable[[int, int], bool] | None = None) -> np.ndarray:
    """Connect sets whose intersection may be at least ``percent`` % of their union.

    ``bits`` and ``sizes`` describe the sets.  With ``side`` (0 or 1 for each set)
    pairs within side 1 are left out.  Where ``check`` is given it decides on each
    pair that the bitmaps leave open.  Pairs that are connected already are
    skipped, so a group of copies costs about one check per set.  Returns the
    smallest position connected with each set.
    """
    n = len(sizes)
    links = Links(n)
    order = np.lexsort((bits[:, 0], sizes))
    crowded = sizes - np.bitwise_count(bits).sum(axis=1)
    other = np.zeros(n, np.int64) if side is None else side
    levels = [(bits[order], sizes[order], sizes[order], crowded[order], other[order])]
    while len(levels[-1][0]) > 1:
        below = levels[-1]
        cuts = np.arange(0, len(below[0]), FAN_OUT)
        levels.append(tuple(f.reduceat(x, cuts, axis=0) for f, x in zip(
            (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum), below)))

    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        depth, a, b = stack.pop()
        if len(a) > PAIRS:
            stack += [(depth, a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS)][::-1]
            continue
        union, least, most, extra, inner = levels[depth]
        open_ = ((100 * most[a] >= percent * least[b]) & (100 * most[b] >= percent * least[a])
                 & ~((inner[a] == 1) & (inner[b] == 1)))
        if depth == 0:
            open_ &= (a != b) & (links.label[order[a]] != links.label[order[b]])
        a, b = a[open_], b[open_]
        shared = np.bitwise_count(union[a] & union[b]).sum(axis=1) + np.minimum(extra[a], extra[b])
        near = (100 + percent) * shared >= percent * (least[a] + least[b])
        a, b = a[near], b[near]
        if depth:
            width, step = len(levels[depth - 1][0]), np.arange(FAN_OUT)
            x = np.repeat(a[:, None] * FAN_OUT + step, FAN_OUT, axis=1).ravel()
            y = np.tile(b[:, None] * FAN_OUT + step, FAN_OUT).ravel()
            fits = (x < width) & (y < width) & (x <= y)
            stack.append((depth - 1, x[fits], y[fits]))
        elif check is None:
            links.join(order[a], order[b])
        else:
            for i, j in zip(order[a].tolist(), order[b].tolist()):
                if links.label[i] != links.label[j] and check(i, j):
                    links.join(np.array([i]), np.array([j]))
    return links.label
