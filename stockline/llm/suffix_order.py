"""Suffix array by two-stage sorting.

A suffix smaller than its successor is sorted directly. All others follow by
scanning the buckets of first bytes in order: each suffix found there puts the
one that begins a byte earlier next in its own bucket.
"""

from __future__ import annotations

import numpy as np

from stockline.llm.text_arrays import BYTE_VALUES, mix, power_tables


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number that sorts like them."""
    padded = np.r_[text, np.zeros(8, np.uint8)].astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k:k + len(text)]
    return words


def _fingerprints(text: np.ndarray, depth: int, ends: np.ndarray) -> np.ndarray:
    """Hash of the `depth` bytes from each place on, or of those before the end of its part."""
    power, inverse = power_tables(len(text) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[text] * power[:len(text)])]
    places = np.arange(len(text))
    size = np.minimum(depth, ends - places)
    return mix((sums[places + size] - sums[:-1]) * inverse[:len(text)] + size.astype(np.uint64))


def _undecided(group: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Members of groups that don't all have the same fingerprint."""
    first = np.r_[True, group[1:] != group[:-1]]
    differs = np.r_[False, prints[1:] != prints[:-1]] & ~first
    return np.logical_or.reduceat(differs, np.flatnonzero(first))[np.cumsum(first) - 1]


def _sort_directly(places: np.ndarray, words: np.ndarray, prints: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the text from there on, as far as `depth` bytes tell.

    Five more bytes are compared at a time among places that are still tied.
    Those with equal fingerprints stay tied to the end, so they are let go early.
    """
    if not len(places):
        return places
    order = places[np.argsort(words[places], kind="stable")]
    value = words[order]
    group = np.cumsum(np.r_[False, value[1:] != value[:-1]]).astype(np.uint64)
    tied = np.arange(len(order))
    for step in range(8, depth, 5):
        same = group[tied][1:] == group[tied][:-1]
        tied = tied[np.r_[same, False] | np.r_[False, same]]
        if len(tied):
            tied = tied[_undecided(group[tied], prints[order[tied]])]
        if not len(tied):
            break
        at = order[tied] + step
        # The group and the next five bytes in one number.
        value = np.where(at < len(words), words[np.minimum(at, len(words) - 1)], 0) >> np.uint64(24) | group[tied] << np.uint64(40)
        best = np.argsort(value)
        order[tied], value = order[tied][best], value[best]
        group[tied] = np.cumsum(np.r_[False, value[1:] != value[:-1]])
    return order


def suffix_order(text: np.ndarray, depth: int, ends: np.ndarray | None = None) -> np.ndarray:
    """Starts of all suffixes of `text` (bytes), sorted by their first `depth` bytes.

    If the text is made of parts, `ends` has the end of the part at each place.
    Then bytes beyond a suffix's own part may be left out of its order, which
    changes nothing for suffixes with `depth` bytes in their part.
    """
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    # Equal neighbours take the side of the next byte that differs.
    differs = np.flatnonzero(text[1:] != text[:-1])
    smaller = np.zeros(size, bool)
    if len(differs):
        following = np.searchsorted(differs, np.arange(size))
        inside = following < len(differs)
        at = differs[following[inside]]
        smaller[inside] = text[at] < text[at + 1]
    direct = _sort_directly(np.flatnonzero(smaller), _words(text), _fingerprints(text, depth, np.full(size, size) if ends is None else ends), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([size - 1]))
    result = []
    for byte in range(256):
        newest = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(newest):
            bucket.append(newest)
            before = newest[newest > 0] - 1
            newest = before[(text[before] == byte) & ~smaller[before]]
        bucket.append(direct[bounds[byte]:bounds[byte + 1]])
        found = np.concatenate(bucket)
        result.append(found)
        before = found[found > 0] - 1
        before = before[(text[before] > byte)]
        for larger in np.unique(text[before]).tolist():
            induced[larger].append(before[text[before] == larger])
    return np.concatenate(result)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of `order` whether its first `depth` bytes equal those of the one before.

    All suffixes in `order` must have `depth` bytes.
    """
    equal = np.r_[False, np.ones(max(0, len(order) - 1), bool)][:len(order)]
    words = _words(text)
    for step in [*range(0, depth - 7, 8), max(0, depth - 8)]:
        at = np.flatnonzero(equal)
        equal[at] = words[order[at] + step] == words[order[at - 1] + step]
    return equal
