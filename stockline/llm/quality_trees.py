"""Document quality by boosted trees over text statistics.

Each text becomes a row of numbers: what its characters, words and lines are
like. Trees are grown one after another on histograms of those numbers, and all
are stored as flat arrays, so that a batch of texts walks down every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.llm.labelled_sample import labelled_texts
from stockline.llm.text_arrays import EXACT_WORDS, small_batches, text_bytes, window_hashes, word_hashes
from stockline.sources.tables import read_table

#: Texts to learn from for each label, and the most characters of such a text.
TEXTS_PER_LABEL = 6000
LEARN_CHARS = 50_000
#: A text passes from this score on.
PASSES = 0.7

#: Kinds of bytes whose share of a text counts.
BYTE_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line_break": b"\n\v\f\r",
    "sentence_end": b".!?",
    "pause": b",;:",
    "quote": b"'\"()-",
    "symbol": b"#*$%&|<>@~^_=+/\\{}[]`",
}
STATISTICS = ("log_words", "word_bytes", "longest_word", "distinct_words", "commonest_word", "repeated_windows", "line_words",
              "repeated_lines", "non_ascii", *BYTE_KINDS)

_KIND = np.full(256, len(BYTE_KINDS), np.uint8)
for _number, _bytes in enumerate(BYTE_KINDS.values()):
    _KIND[list(_bytes)] = _number
_KIND[128:] = len(BYTE_KINDS) + 1


@dataclass(frozen=True)
class QualityTrees:
    """Complete binary trees, a row each; node k has the children 2k + 1 and 2k + 2.

    `feature` and `threshold` describe inner nodes (greater values go right) and
    `value` the leaves, which are the last nodes. The score is the logistic
    function of `start` plus one leaf of each tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float


def _per_text(keys: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: distinct keys, occurrences of keys that it holds twice or more, most occurrences of one."""
    order = np.lexsort((keys, text))
    keys, text = keys[order], text[order]
    first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])][:len(keys)])
    count, owner = np.diff(np.r_[first, len(keys)]), text[first]
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, owner, count)
    return np.bincount(owner, minlength=texts), np.bincount(owner, count * (count > 1), texts), most


def text_statistics(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A row of STATISTICS for each text; all are 0 for a null or empty text."""
    data, offsets = text_bytes(texts)
    size = len(offsets) - 1
    bytes_each = np.maximum(np.diff(offsets), 1)
    kinds = np.zeros((len(BYTE_KINDS) + 2, size))
    for start in range(0, len(data), 1 << 20):
        piece = _KIND[data[start:start + (1 << 20)]]
        inside = np.clip(offsets - start, 0, len(piece))
        held = np.flatnonzero(np.diff(inside))
        for kind in range(len(kinds)):
            kinds[kind, held] += np.add.reduceat(piece == kind, inside[held], dtype=np.int64)
    hashes, begins, first = word_hashes(data, offsets, EXACT_WORDS)
    words = np.diff(first)
    text = np.repeat(np.arange(size), words)
    some = np.maximum(words, 1)
    # A word's bytes, with the white space behind it.
    reach = np.diff(np.r_[begins, len(data)])
    reach[first[1:][words > 0] - 1] = (offsets[1:] - begins[np.maximum(first[1:] - 1, 0)])[words > 0] if len(begins) else 0
    longest = np.zeros(size)
    np.maximum.at(longest, text, reach)
    distinct, _, commonest = _per_text(hashes, text, size)
    windows = window_hashes(hashes, 3)
    whole = text[:len(windows)] == text[2:]
    _, repeated, _ = _per_text(windows[whole], text[:len(windows)][whole], size)
    # A line is known by the sum of its words' hashes, each taken with its place.
    breaks = np.searchsorted(np.flatnonzero(data == 10), begins)
    opens = np.flatnonzero(np.r_[True, (breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1])][:len(text)])
    place = (np.arange(len(text)) - np.repeat(opens, np.diff(np.r_[opens, len(text)]))).astype(np.uint64)
    lines = np.add.reduceat(hashes * (2 * place + np.uint64(1)), opens) if len(opens) else hashes
    different, again, _ = _per_text(lines, text[opens], size)
    line_count = np.bincount(text[opens], minlength=size)
    rows = [np.log1p(words), np.bincount(text, reach, size) / some, np.log1p(longest), distinct / some, commonest / some,
            repeated / some, np.log1p(words / np.maximum(line_count, 1)), again / np.maximum(line_count, 1),
            kinds[-1] / bytes_each, *(kinds[:len(BYTE_KINDS)] / bytes_each)]
    return np.stack(rows, 1).astype(np.float32)


def grow_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
               bins: int = 64, least: float = 2.0, penalty: float = 1.0) -> QualityTrees:
    """Boost trees on `rows` for the labels 0 and 1.

    Values are put in at most `bins` bins of about equally many rows. Each level
    of a tree adds up gradients by node, feature and bin and takes, for every
    node, the border that lowers the logistic loss most. `least` is the smallest
    sum of second derivatives on either side of a border.
    """
    size, features = rows.shape
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in rows.T]
    binned = np.stack([np.searchsorted(edge, column) for edge, column in zip(borders, rows.T, strict=True)], 1)
    edges = np.full((features, bins), np.inf, np.float32)
    for k, edge in enumerate(borders):
        edges[k, :len(edge)] = edge
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    model = QualityTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                         np.zeros((trees, inner + 1)), start)
    score = np.full(size, start)
    cell = np.arange(features) * bins + binned
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = chance - labels, chance * (1 - chance)
        node = np.zeros(size, np.int64)
        for level in range(depth):
            nodes = 2 ** level
            where = (node[:, None] * features * bins + cell).ravel()
            left = [np.bincount(where, np.repeat(x, features), nodes * features * bins).reshape(nodes, features, bins).cumsum(2)
                    for x in (slope, bend)]
            total = [x[:, :1, -1:] for x in left]
            right = [t - x for t, x in zip(total, left, strict=True)]
            gain = (left[0] ** 2 / (left[1] + penalty) + right[0] ** 2 / (right[1] + penalty)
                    - total[0] ** 2 / (total[1] + penalty))
            gain[(left[1] < least) | (right[1] < least)] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            useful = gain.reshape(nodes, -1).max(1) > 1e-6
            feature, border = best // bins, np.where(useful, best % bins, bins)
            at = nodes - 1 + np.arange(nodes)
            model.feature[tree, at] = feature
            model.threshold[tree, at] = np.where(useful, edges[feature, np.minimum(border, bins - 1)], np.inf)
            node = 2 * node + (binned[np.arange(size), feature[node]] > border[node])
        sums = [np.bincount(node, x, inner + 1) for x in (slope, bend)]
        model.value[tree] = -rate * sums[0] / (sums[1] + penalty)
        score += model.value[tree][node]
    return model


def score_rows(model: QualityTrees, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    trees, inner = np.arange(len(model.value)), model.feature.shape[1]
    node = np.zeros((len(rows), len(trees)), np.int64)
    at = np.arange(len(rows))[:, None]
    for _ in range(inner.bit_length()):
        node = 2 * node + 1 + (rows[at, model.feature[trees, node]] > model.threshold[trees, node])
    return 1 / (1 + np.exp(-model.start - model.value[trees, node - inner].sum(1)))


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> QualityTrees:
    """Train on texts of `docs` with the `quality` (0 or 1) that `labels` gives them.

    Without texts of both labels there is nothing to tell apart, and every text
    gets the same score.
    """
    sample = labelled_texts(docs, labels.where("quality in (0, 1)"), "quality", per_label, LEARN_CHARS)
    known = np.array([r.quality for r in sample], float)
    if len(set(known)) < 2:
        return grow_trees(np.zeros((1, len(STATISTICS)), np.float32), known[:1] if len(known) else np.ones(1), trees=1)
    return grow_trees(text_statistics(pa.array([r.text for r in sample])), known)


def score_quality(docs: DataFrame, model: QualityTrees) -> DataFrame:
    """Score (0 to 1, higher is better) of each text of `docs`.

    `docs` needs `doc_id` and `text`; other columns are ignored. Returns `doc_id`,
    `score` and `predicted` (1 from a score of PASSES), one row for each input
    row. A null text scores as an empty one does.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            result = score_rows(model, text_statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(result), pa.array((result >= PASSES).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of `documents`; a quarter of the labels is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
