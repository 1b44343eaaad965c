"""Words and word shingles of many texts at once, as numpy arrays.

Texts arrive as Arrow columns. Words are the runs of bytes other than ASCII
white space (space and bytes 9 to 13), compared after A-Z became a-z. A word is
known by a 64-bit hash; work goes in pieces of about a megabyte, so that a very
long text needs no more memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: Hash value of each byte, 0 for those that separate words.
EXACT_WORDS = np.where(IS_SPACE, np.uint64(0), BYTE_VALUES)
FOLDED_WORDS = np.where(IS_SPACE, np.uint64(0), BYTE_VALUES[LOWER])
#: Words of letters alone: digits and signs separate too.
LETTER_WORDS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), BYTE_VALUES[LOWER], np.uint64(0))
_STEP = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(size, PIECE + 1), base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterable[pa.RecordBatch], size: int = 4 * PIECE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column `text` has about `size` bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE bytes that cut no word."""
    start, end = 0, len(data)
    while start < end:
        stop = min(start + PIECE, end)
        if stop < end:
            border = offsets[np.searchsorted(offsets, stop, side="right") - 1]
            if border > start:
                stop = int(border)
            else:
                spaces = np.flatnonzero(IS_SPACE[data[start:stop]])
                while not len(spaces) and stop < end:
                    first = stop
                    stop = min(stop + PIECE, end)
                    spaces = np.flatnonzero(IS_SPACE[data[first:stop]]) + (first - start)
                if len(spaces):
                    stop = start + int(spaces[-1]) + 1
        yield start, stop
        start = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = FOLDED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and the index of each text's first word.

    The third array has one entry more than there are texts. `values` says which
    bytes make words and which count as equal.
    """
    hashes, begins = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start, stop in _pieces(data, offsets):
        value = values[data[start:stop]]
        inside = value != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        borders = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)] - start
        first[borders] = inside[borders]
        at = np.flatnonzero(first)
        if len(at):
            power, inverse = power_tables(stop - start)
            value *= power[:stop - start]
            hashes.append(mix(np.add.reduceat(value, at) * inverse[at]))
            begins.append(at + start)
    begin = np.concatenate(begins)
    return np.concatenate(hashes), begin, np.searchsorted(begin, offsets)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of `width` neighbouring words; empty if there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, width * 0x51ED270B % (1 << 64), np.uint64)
    for k in range(width):
        total += hashes[k:k + count] * _STEP[k]
    return mix(total)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct word shingles.

    A text with fewer words than `width` has its whole word sequence as its one
    shingle; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    hashes, _, first = word_hashes(data, offsets)
    windows = window_hashes(hashes, width)
    for start, stop in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if stop - start >= width:
            yield np.unique(windows[start:stop - width + 1])
        else:
            yield window_hashes(hashes[start:stop], max(1, stop - start))
