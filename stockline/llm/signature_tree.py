"""Links between similar sets, found with a tree of signatures.

A set's signature is a bitmap of its hashed tokens. A tree node holds the
bitmaps of the sets below it combined by OR, and the range of their sizes, so
two nodes give an upper bound for the overlap of any two sets below them. The
tree is walked against itself; node pairs whose bound is too low are dropped,
and only sets that stay are compared exactly.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8


class _Level:
    """Nodes of one height: bitmaps, size ranges and tokens hidden by shared bits."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, hidden: np.ndarray) -> None:
        self.bits, self.low, self.high, self.hidden = bits, low, high, hidden

    def above(self) -> _Level:
        first = np.arange(0, len(self.low), FANOUT)
        return _Level(np.bitwise_or.reduceat(self.bits, first), np.minimum.reduceat(self.low, first),
                      np.maximum.reduceat(self.high, first), np.maximum.reduceat(self.hidden, first))


def _signatures(sets: list[np.ndarray], sizes: np.ndarray) -> _Level:
    """Bitmaps with about eight bits for each token of the largest set."""
    width = 1 << max(6, int(8 * sizes.max() - 1).bit_length())
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, tokens in zip(bits, sets, strict=True):
        at = tokens & np.uint64(width - 1)
        np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return _Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64))


def similar_links(sets: list[np.ndarray], marks: np.ndarray, percent: int = 80) -> list[tuple[int, int]]:
    """Pairs of positions that link sets with a Jaccard similarity of `percent` or more.

    `sets` are sorted arrays of distinct token hashes, none empty. Sets with
    equal `marks` count as linked already. The pairs join all similar sets, but
    a pair is left out when earlier ones connect its two sets; so a group of n
    similar sets gives n - 1 pairs.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    group = np.unique(marks[order], return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets], np.int64)
    levels = [_signatures(sets, sizes)]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())
    links: list[tuple[int, int]] = []
    stack = [(len(levels) - 1, 0, 0)]
    while stack:
        height, i, j = stack.pop()
        span = FANOUT ** height
        left, right = group[i * span:(i + 1) * span], group[j * span:(j + 1) * span]
        if left.min() == left.max() == right.min() == right.max():
            continue
        if height == 0:
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((int(order[i]), int(order[j])))
                group[group == group[j]] = group[i]
            continue
        level = levels[height - 1]
        a = np.arange(i * FANOUT, min((i + 1) * FANOUT, len(level.low)))
        b = np.arange(j * FANOUT, min((j + 1) * FANOUT, len(level.low)))
        most = np.bitwise_count(level.bits[a][:, None] & level.bits[b][None]).sum(2, dtype=np.int64)
        most += np.minimum(level.hidden[a][:, None], level.hidden[b][None])
        low = level.low[a][:, None] + level.low[b][None]
        fits = (100 + percent) * most >= percent * low
        fits &= 100 * level.high[a][:, None] >= percent * level.low[b][None]
        fits &= 100 * level.high[b][None] >= percent * level.low[a][:, None]
        if i == j:
            fits &= a[:, None] < b[None] if height == 1 else a[:, None] <= b[None]
        stack.extend((height - 1, int(a[x]), int(b[y])) for x, y in np.argwhere(fits)[::-1])
    return links
