"""Runs of words that stand earlier elsewhere, wherever lines break.

Every window of `least` words is named by its anchor: the short word sequence in
it whose hash is smallest. Equal windows have equal anchors at equal places, so
borders depend on the words alone. Neighbouring windows of one anchor form a
stretch. A stretch with the same words elsewhere repeats as a whole; different
stretches of one anchor are compared window by window. Windows that follow each
other in both places are joined to the full shared run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockline.llm.membership import likely_members
from stockline.llm.text_arrays import mix, power_tables, small_batches, text_bytes, window_hashes, word_hashes
from stockline.session import new_workspace
from stockline.sources.tables import materialize

#: Shorter runs are left alone.
LEAST_RUN = 40
#: Words of an anchor.
GRAM = 8
#: Windows handled at a time; also the most that one stretch can have.
PIECE = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)


def _span_hashes(hashes: np.ndarray, start: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    """Hash of the `words` words from each `start` on."""
    power, inverse = power_tables(len(hashes) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * power[:len(hashes)])]
    return mix((sums[start + words] - sums[start]) * inverse[start])


def _stretches(hashes: np.ndarray, first: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, first word in it, number of windows, anchor and content hash of the stretches of many texts."""
    gram = min(GRAM, least)
    span = least - gram + 1
    for begin in range(0, len(hashes) - least + 1, PIECE):
        piece = hashes[begin:begin + PIECE + least - 1]
        grams = window_hashes(piece, gram)
        # Equal hashes in a window: the first one counts, so the low bits hold the place.
        ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max)
        blocks[:len(ranked)] = ranked
        blocks = blocks.reshape(-1, span)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(blocks, axis=1).ravel()
        windows = len(piece) - least + 1
        owner = np.minimum(ahead[:windows], behind[span - 1:span - 1 + windows])
        text = np.searchsorted(first, np.arange(begin, begin + windows), side="right") - 1
        start = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])])
        text = text[start]
        # Windows that run over a text's end are none.
        count = np.minimum(np.diff(np.r_[start, windows]), first[text + 1] - least + 1 - begin - start)
        start, text, count = (x[count > 0] for x in (start, text, count))
        anchor = grams[(owner[start] & _PLACE).astype(np.int64)]
        yield text, start + begin - first[text], count, anchor, _span_hashes(piece, start, count + least - 1)


def find_stretches(docs: DataFrame, least: int = LEAST_RUN) -> DataFrame:
    """(doc_id, start, windows, anchor, content) of all stretches of all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, _, first = word_hashes(*text_bytes(batch.column("text")))
            for text, start, count, anchor, content in _stretches(hashes, first, least):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), pa.array(start, pa.int32()), pa.array(count, pa.int32()),
                     pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                    names=["doc_id", "start", "windows", "anchor", "content"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, start int, windows int, anchor long, content long")


def _window_rows(docs: DataFrame, asked: DataFrame, least: int) -> DataFrame:
    """(doc_id, start, anchor, window): hash of each window of the `stretches` asked for."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            hashes, _, first = word_hashes(*text_bytes(batch.column("text")))
            spans = _span_hashes(hashes, np.arange(len(hashes) - least + 1), least).view(np.int64)
            lists = batch.column("stretches")
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            start, count, anchor = (lists.flatten().field(k).to_numpy() for k in range(3))
            ends = np.cumsum(count, dtype=np.int64)
            for a in range(0, len(count), PIECE >> 5):
                part = slice(a, a + (PIECE >> 5))
                n = count[part]
                at = np.repeat(start[part] - (ends[part] - n), n) + np.arange(ends[part][0] - n[0], ends[part][-1])
                row = np.repeat(text[part], n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(at, pa.int32()), pa.array(np.repeat(anchor[part], n)),
                     pa.array(spans[first[row] + at])],
                    names=["doc_id", "start", "anchor", "window"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = likely_members(docs.select("doc_id", "text"), "doc_id", asked.select("doc_id"))
    return (texts.join(asked.hint("merge"), "doc_id").select("doc_id", "text", "stretches")
            .mapInArrow(cut, f"doc_id {kind}, start int, anchor long, window long"))


def find_shared_runs(docs: DataFrame, least: int = LEAST_RUN) -> DataFrame:
    """Every run of `least` or more words that stands at an earlier place too.

    `docs` needs `doc_id` (unique, not null) and `text`. Places are ordered by
    doc_id, then by word. Returns `doc_id`, `first_word` (from 0), `n_words`,
    `keep_doc_id` and `keep_word` (where the same words stand earlier). A run
    that overlaps its earlier place begins after that place's first `least` words.
    """
    spark = docs.sparkSession
    every = materialize(find_stretches(docs, least), new_workspace(spark, "stretches"))
    anchors = (every.groupBy("anchor").agg(F.count("*").alias("places"), (F.min("content") != F.max("content")).alias("mixed"))
               .where("places > 1").select("anchor", "mixed"))
    anchors = materialize(anchors, new_workspace(spark, "anchors"))
    found = materialize(likely_members(every, "anchor", anchors).join(anchors.hint("merge"), "anchor"),
                        new_workspace(spark, "repeated"))
    place = F.struct("doc_id", "start")
    kinds = materialize(found.groupBy("anchor", "content", "mixed", "windows")
                        .agg(F.count("*").alias("copies"), F.min(place).alias("at")), new_workspace(spark, "kinds"))
    whole = (found.join(kinds.where("copies > 1").select("anchor", "content", "at"), ["anchor", "content"])
             .where(place > F.col("at")).select("doc_id", "start", "windows", "at"))
    # The first copy of each kind stands for all: its windows may stand earlier in another kind.
    asked = kinds.where("mixed").groupBy("at.doc_id").agg(F.collect_list(F.struct("at.start", "windows", "anchor")).alias("stretches"))
    windows = materialize(_window_rows(docs, asked, least), new_workspace(spark, "windows"))
    firsts = windows.groupBy("anchor", "window").agg(F.count("*").alias("copies"), F.min(place).alias("at")).where("copies > 1")
    single = (windows.join(firsts, ["anchor", "window"]).where(place > F.col("at"))
              .select("doc_id", "start", F.lit(1).alias("windows"), "at"))
    # Stretches and windows that follow each other in both places make one run.
    shift = F.col("start") - F.col("at.start")
    parts = whole.union(single).select("doc_id", F.col("at.doc_id").alias("keep_doc_id"), shift.alias("shift"), "start",
                                       (F.col("start") + F.col("windows") + least - 1).alias("end"))
    line = Window.partitionBy("doc_id", "keep_doc_id", "shift").orderBy("start", "end")
    before = F.max("end").over(line.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= F.col("before"), 0).otherwise(1)
    runs = (parts.withColumn("before", before).withColumn("run", F.sum(opens).over(line))
            .groupBy("doc_id", "keep_doc_id", "shift", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    overlap = F.when(F.col("doc_id") == F.col("keep_doc_id"), F.greatest(F.lit(0), least - F.col("shift"))).otherwise(0)
    return runs.withColumn("first_word", F.col("start") + overlap).select(
        "doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "keep_doc_id",
        (F.col("first_word") - F.col("shift")).alias("keep_word"))
