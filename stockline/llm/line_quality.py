"""Quality rules for documents: word statistics and a line-labelling model.

A linear-chain conditional random field marks each line of a text as content or
boilerplate. Its line features are shares of letters, capitals, digits and signs,
and line lengths; its transition weights let neighbouring lines agree. Viterbi
decoding gives the best labels of the whole line sequence, and the share of words
in content lines decides whether the document stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockline.llm.labelled_sample import labelled_texts
from stockline.llm.text_arrays import EXACT_WORDS, IS_SPACE, small_batches, text_bytes, window_hashes, word_hashes
from stockline.sources.tables import read_table

#: Documents to learn from for each quality label, and the most characters of one.
TEXTS_PER_LABEL = 1500
LEARN_CHARS = 20_000
#: Least share of words in content lines.
CONTENT_SHARE = 0.5
LEAST_WORDS = 50


def _byte_set(chars: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(chars)] = 1
    return table


_SYMBOLS = _byte_set(b"#*$%&|<>")
_CHARACTER = np.ones(256, np.uint8)
_CHARACTER[128:192] = 0
_CHARACTER[IS_SPACE] = 0
_LINE_CLASSES = [_CHARACTER, _SYMBOLS, _byte_set(bytes(range(65, 91))), _byte_set(b"0123456789"), _byte_set(b"!?"), _byte_set(b".,;:")]


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features for content over boilerplate, and transition scores."""

    weights: np.ndarray
    transitions: np.ndarray


@dataclass(frozen=True)
class Lines:
    """Lines of many texts: features, words, and the index of each text's first line."""

    features: np.ndarray
    words: np.ndarray
    first: np.ndarray


def _lines(data: np.ndarray, offsets: np.ndarray, word_begins: np.ndarray) -> Lines:
    filled = np.flatnonzero(np.diff(offsets))
    starts = np.unique(np.r_[offsets[filled], np.flatnonzero(data == 10) + 1])
    starts = starts[starts < len(data)]
    if not len(starts):
        return Lines(np.zeros((0, 9)), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    chars, *counts = (np.add.reduceat(table[data], starts, dtype=np.int64) for table in _LINE_CLASSES)
    words = np.diff(np.searchsorted(word_begins, np.r_[starts, len(data)]))
    some = np.maximum(chars, 1)
    features = np.column_stack([np.ones(len(starts)), *(c / some for c in counts),
                                np.log1p(words), chars / np.maximum(words, 1) / 10, words == 0])
    return Lines(features, words, np.searchsorted(starts, offsets))


def _by_step(first: np.ndarray) -> Iterator[np.ndarray]:
    """First lines of all texts, then their second lines, and so on, longest text first."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, longest = first[:-1][order], counts[order]
    for step in range(int(longest[0]) if len(longest) else 0):
        yield begins[:np.searchsorted(-longest, -step)] + step


def decode_lines(lines: Lines, model: LineModel) -> np.ndarray:
    """Best label of each line by Viterbi decoding: true for content."""
    unary = lines.features @ model.weights
    came_from = np.zeros((len(unary), 2), np.int8)
    best = np.zeros((len(unary), 2))
    steps = list(_by_step(lines.first))
    for k, at in enumerate(steps):
        if k:
            options = best[at - 1][:, :, None] + model.transitions
            came_from[at] = options.argmax(1)
            best[at] = options.max(1)
        best[at, 1] += unary[at]
    labels = best.argmax(1)
    for k in range(len(steps) - 1, 0, -1):
        at = steps[k]
        labels[at - 1] = came_from[at, labels[at]]
    return labels.astype(bool)


def fit_line_model(lines: Lines, labels: np.ndarray, rounds: int = 150) -> LineModel:
    """Maximum likelihood with an L2 penalty, by gradient ascent over all texts at once.

    Probabilities come from the forward-backward recursion. The penalty keeps
    transitions mild, as the labels of a text's lines are all alike.
    """
    features, steps = lines.features, list(_by_step(lines.first))
    weights, transitions = np.zeros(features.shape[1]), np.zeros((2, 2))
    speed_w, speed_t = np.zeros_like(weights), np.zeros_like(transitions)
    seen = np.zeros((2, 2))
    for at in steps[1:]:
        np.add.at(seen, (labels[at - 1], labels[at]), 1)
    for _ in range(rounds):
        unary = np.stack([np.zeros(len(features)), features @ weights], 1)
        forward, backward = unary.copy(), np.zeros_like(unary)
        for at in steps[1:]:
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + transitions, axis=1)
        for at in reversed(steps[1:]):
            backward[at - 1] = np.logaddexp.reduce(transitions + (unary[at] + backward[at])[:, None, :], axis=2)
        total = np.logaddexp.reduce(forward + backward, axis=1)
        content = np.exp(forward[:, 1] + backward[:, 1] - total)
        expected = np.zeros((2, 2))
        for at in steps[1:]:
            pair = forward[at - 1][:, :, None] + transitions + (unary[at] + backward[at])[:, None, :] - total[at][:, None, None]
            expected += np.exp(pair).sum(0)
        speed_w = 0.9 * speed_w + features.T @ (labels - content) / len(features) - 1e-4 * weights
        speed_t = 0.9 * speed_t + (seen - expected) / len(features) - 0.05 * transitions
        weights, transitions = weights + 0.5 * speed_w, transitions + 0.5 * speed_t
    return LineModel(weights, transitions)


def learn_line_model(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> LineModel:
    """Train on texts of `docs` with the `quality` (1 good, 0 poor) that `labels` gives them.

    Each line takes its text's label. Without texts of both labels every line
    counts as content.
    """
    sample = labelled_texts(docs, labels.where("quality in (0, 1)"), "quality", per_label, LEARN_CHARS)
    if len({r.quality for r in sample}) < 2:
        return LineModel(np.eye(9)[0], np.zeros((2, 2)))
    data, offsets = text_bytes(pa.array([r.text for r in sample]))
    lines = _lines(data, offsets, word_hashes(data, offsets)[1])
    return fit_line_model(lines, np.repeat([r.quality for r in sample], np.diff(lines.first)))


def _repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = window_hashes(words, 3)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    starts = np.zeros(len(words), bool)
    starts[order[np.r_[same, False] | np.r_[False, same]]] = True
    covered = starts.copy()
    covered[1:] |= starts[:-1]
    covered[2:] |= starts[:-2]
    return int(covered.sum())


def judge_documents(docs: DataFrame, model: LineModel, content_share: float = CONTENT_SHARE) -> DataFrame:
    """Word statistics and verdict for each text of `docs` (`doc_id`, `text`).

    Returns one row for each input row: `doc_id`, `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (lines with a word that equal an earlier one),
    `n_repeat_words`, `base_failed` (under 50 words, or over half of them in
    repeated three-word windows), `kept` and `content_share`. A null text has no
    words and is not kept.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            hashes, begins, first = word_hashes(data, offsets, EXACT_WORDS)
            n_words = np.diff(first)
            lines = _lines(data, offsets, begins)
            content = np.r_[0, np.cumsum(np.where(decode_lines(lines, model), lines.words, 0))]
            share = (content[lines.first[1:]] - content[lines.first[:-1]]) / np.maximum(n_words, 1)
            dup_lines, repeats = [], []
            for a, b, u, v in zip(offsets[:-1].tolist(), offsets[1:].tolist(), first[:-1].tolist(), first[1:].tolist(), strict=True):
                worded = [line for line in data[a:b].tobytes().split(b"\n") if line.strip()]
                dup_lines.append(len(worded) - len(set(worded)))
                repeats.append(_repeated_words(hashes[u:v]))
            repeats = np.array(repeats, np.int64)
            failed = (n_words < LEAST_WORDS) | (100 * repeats > 50 * n_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words), pa.array(_sums(_CHARACTER, data, offsets)),
                 pa.array(_sums(_SYMBOLS, data, offsets)), pa.array(dup_lines, pa.int64()), pa.array(repeats),
                 pa.array(failed), pa.array(~failed & (share >= content_share)), pa.array(share)],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                       "kept", "content_share"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, kept boolean, content_share double")


def _sums(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes of a set in each text."""
    sums, filled = np.zeros(len(offsets) - 1, np.int64), np.flatnonzero(np.diff(offsets))
    if len(filled):
        sums[filled] = np.add.reduceat(table[data], offsets[filled], dtype=np.int64)
    return sums


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict for every row of `documents`, learned from its labelled rows."""
    docs = read_table(spark, tables_dir, "documents")
    return judge_documents(docs, learn_line_model(docs, read_table(spark, tables_dir, "labels")))
