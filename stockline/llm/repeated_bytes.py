"""Remove byte strings that occur more than once, found with suffix arrays.

Every window of `LENGTH` bytes is named by its anchor: the string of `GRAM` bytes
in it whose hash is smallest. Equal windows have equal anchors at equal places, so
only stretches of text whose anchor occurs twice need a closer look. A stretch
with the same bytes elsewhere repeats as a whole. Different stretches of one anchor
are put together, and a suffix array brings their equal windows side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.llm.membership import likely_members
from stockline.llm.near_copies import sorted_groups
from stockline.llm.suffix_order import common_prefixes, suffix_order
from stockline.llm.text_arrays import BYTE_VALUES, mix, power_tables, small_batches, text_bytes
from stockline.session import new_workspace
from stockline.sources.tables import materialize, read_table

LENGTH = 200
GRAM = 40
#: Windows handled at a time; also the most that one stretch can have.
PIECE = 1 << 19
#: Bytes of stretches that go into one suffix array, if groups are not larger.
SORTED_AT_ONCE = 1 << 20
#: Stretches of an anchor beyond which their windows are counted by hash.
CROWD = 5000


def _stretches(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Start, number of windows, anchor hash and content hash of each stretch of a text."""
    gram = min(GRAM, length)
    span = length - gram + 1
    for begin in range(0, len(text) - length + 1, PIECE):
        piece = text[begin:begin + PIECE + length - 1]
        power, inverse = power_tables(len(piece) + 1)
        sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[piece] * power[:len(piece)])]
        grams = mix((sums[gram:] - sums[:-gram]) * inverse[:len(sums) - gram])
        # Equal hashes in a window: the first one counts, so the low bits hold the place.
        ranked = (grams & ~np.uint64((1 << 20) - 1)) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max)
        blocks[:len(ranked)] = ranked
        blocks = blocks.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        windows = len(piece) - length + 1
        owner = np.minimum(ahead[:windows], behind[span - 1:span - 1 + windows])
        start = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        count = np.diff(np.r_[start, windows])
        anchor = grams[(owner[start] & np.uint64((1 << 20) - 1)).astype(np.int64)]
        content = mix((sums[start + count + length - 1] - sums[start]) * inverse[start] + count.astype(np.uint64))
        yield start + begin, count, anchor, content


def find_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, windows, anchor, content) of all stretches of all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            rows, parts = [], []
            for row in np.flatnonzero(np.diff(offsets) >= length).tolist():
                for part in _stretches(data[offsets[row]:offsets[row + 1]], length):
                    rows.append(np.full(len(part[0]), row))
                    parts.append(part)
            if parts:
                start, count, anchor, content = (np.concatenate(x) for x in zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(np.concatenate(rows))), pa.array(start), pa.array(count),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=["doc_id", "start", "windows", "anchor", "content"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, start long, windows long, anchor long, content long")


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last place of each run of true values."""
    edges = np.diff(np.r_[0, flags.astype(np.int8), 0])
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def shared_windows(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, which of its windows of `length` bytes any of the texts holds elsewhere."""
    whole = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.r_[0, ends[:-1]]
    inside = np.zeros(len(whole), bool)
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        inside[a:max(a, b - length + 1)] = True
    order = suffix_order(whole, length, np.repeat(ends, ends - starts))
    order = order[inside[order]]
    equal = common_prefixes(whole, order, length)
    shared = np.zeros(len(whole), bool)
    shared[order[equal | np.r_[equal[1:], False]]] = True
    return [shared[a:max(a, b - length + 1)] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _compare_stretches(stretches: DataFrame, length: int) -> DataFrame:
    """(anchor, content, first, last): runs of windows that another stretch of the anchor holds too."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in sorted_groups(batches, ["anchor"]):
            held.append(group)
            size += group.column("bytes").nbytes
            if size > SORTED_AT_ONCE:
                yield found(pa.concat_tables(held))
                held, size = [], 0
        if held:
            yield found(pa.concat_tables(held))

    def found(table: pa.Table) -> pa.RecordBatch:
        rows, first, last = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row, flags in enumerate(shared_windows(table.column("bytes").to_pylist(), length)):
            a, b = _runs(flags)
            rows.append(np.full(len(a), row))
            first.append(a)
            last.append(b)
        keys = table.select(["anchor", "content"]).take(pa.array(np.concatenate(rows))).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [*(pa.array(keys.column(k).to_numpy()) for k in range(2)), pa.array(np.concatenate(first)), pa.array(np.concatenate(last))],
            names=["anchor", "content", "first", "last"])

    return (stretches.select("anchor", "content", "bytes").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "anchor long, content long, first long, last long"))


def _count_windows(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many stretches, whose windows are counted across all tasks."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("bytes").to_pylist()):
                data = np.frombuffer(text, np.uint8)
                power, inverse = power_tables(len(data) + 1)
                sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * power[:len(data)])]
                window = mix((sums[length:] - sums[:-length]) * inverse[:len(sums) - length])
                keys = [pa.array(np.full(len(window), batch.column(k)[row].as_py())) for k in ("anchor", "content")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(np.arange(len(window))), pa.array(window.view(np.int64))],
                                                 names=["anchor", "content", "first", "window"])

    windows = stretches.select("anchor", "content", "bytes").mapInArrow(
        hashes, "anchor long, content long, first long, window long")
    shared = windows.groupBy("anchor", "window").count().where("count > 1").drop("count")
    return windows.join(shared, ["anchor", "window"]).select("anchor", "content", "first", F.col("first").alias("last"))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, first, last): runs of window starts whose `length` bytes start elsewhere too.

    `docs` needs `doc_id` (unique, not null) and `text`.
    """
    spark = docs.sparkSession
    every = materialize(find_stretches(docs, length), new_workspace(spark, "windows"))
    anchors = (every.groupBy("anchor")
               .agg(F.count("*").alias("places"), (F.min("content") != F.max("content")).alias("mixed")).where("places > 1"))
    anchors = materialize(anchors, new_workspace(spark, "anchors"))
    found = materialize(likely_members(every, "anchor", anchors).join(anchors.hint("merge"), "anchor"),
                        new_workspace(spark, "stretches"))
    kinds = (found.where("mixed").groupBy("anchor", "content")
             .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "start", "windows")).alias("at")))
    kinds = materialize(kinds, new_workspace(spark, "kinds"))
    # Anchors all of whose stretches have copies need no comparison.
    open_anchors = kinds.groupBy("anchor").agg(F.count("*").alias("members"), F.min("copies").alias("least")).where("least = 1")
    asked = (kinds.join(open_anchors, "anchor").groupBy("at.doc_id")
             .agg(F.collect_list(F.struct("anchor", "content", "members", "at.start", "at.windows")).alias("stretches")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            for begin, rows in zip(offsets.tolist(), batch.column("stretches"), strict=False):
                rows = rows.as_py()
                texts = [data[begin + r["start"]:begin + r["start"] + r["windows"] + length - 1].tobytes() for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([r[k] for r in rows], pa.int64()) for k in ("anchor", "content", "members")), pa.array(texts, pa.binary())],
                    names=["anchor", "content", "members", "bytes"])

    texts = likely_members(docs.select("doc_id", "text"), "doc_id", asked.select("doc_id"))
    stretches = materialize(
        texts.join(asked.hint("merge"), "doc_id").select("text", "stretches")
        .mapInArrow(cut, "anchor long, content long, members long, bytes binary"), new_workspace(spark, "bytes"))
    partly = (_compare_stretches(stretches.where(F.col("members") <= CROWD), length)
              .union(_count_windows(stretches.where(F.col("members") > CROWD), length)))
    copied = kinds.where("copies > 1").select("anchor", "content")
    whole = found.where("not mixed").unionByName(found.where("mixed").join(copied, ["anchor", "content"], "left_semi").select(found.columns))
    single = found.where("mixed").join(copied, ["anchor", "content"], "left_anti").join(partly, ["anchor", "content"])
    start = F.col("start")
    return whole.select("doc_id", start.alias("first"), (start + F.col("windows") - 1).alias("last")).union(
        single.select("doc_id", (start + F.col("first")).alias("first"), (start + F.col("last")).alias("last")))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text without the bytes of strings of `length` bytes that start anywhere else as well.

    Strings are judged on the input, so all copies go, in one text or in many.
    Returns one row for each input row: `doc_id`, `n_bytes`, `n_removed`,
    `n_spans` (runs of removed bytes) and `kept` (the bytes that stay; a cut may
    fall inside a character). A null text is empty.
    """
    spans = find_repeats(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            removed, runs, kept = [], [], []
            for a, b, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("spans"), strict=True):
                text = data[a:b]
                if spans.is_valid:
                    first, last = (spans.values.field(k).to_numpy() for k in range(2))
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, first, 1)
                    np.add.at(change, last + length, -1)
                    gone = np.cumsum(change[:-1]) > 0
                    removed.append(int(gone.sum()))
                    runs.append(len(_runs(gone)[0]))
                    text = text[~gone]
                else:
                    removed.append(0)
                    runs.append(0)
                kept.append(text.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").join(spans.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed bytes of every row of `documents`, with a checksum of what stays."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
