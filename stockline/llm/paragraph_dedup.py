"""Passages that documents repeat: similar paragraphs, and equal runs of words anywhere.

A paragraph is a line of a text. MinHash bands, tuned so that almost no pair at
the similarity threshold is missed, bring similar paragraphs to common buckets,
where their 5-word shingles are compared exactly. Linked paragraphs form a
component, of which the first paragraph stays: the one of the smallest doc_id,
and there the earliest. Runs of words that documents share inside otherwise
different lines, or over other line breaks, come from `shared_runs`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockline.llm.near_copies import Bands, similar_groups, sketch_rows, sketch_schema, tune_bands
from stockline.llm.shared_runs import LEAST_RUN, find_shared_runs
from stockline.llm.text_arrays import IS_SPACE, small_batches, text_bytes, window_hashes, word_hashes
from stockline.session import new_workspace
from stockline.sources.tables import materialize, read_table

#: Shorter paragraphs are left alone.
LEAST_WORDS = 20
#: Chance that a pair exactly at the threshold meets in no bucket.
MISS = 1e-4


def colliding_links(sets: list[np.ndarray], marks: np.ndarray, percent: int = 80) -> list[tuple[int, int]]:
    """Links among the paragraphs of a bucket by exact Jaccard similarity.

    Sets with equal `marks` count as linked. Pairs that earlier links connect
    are not compared.
    """
    group = np.unique(marks, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets], np.int64)
    links = []
    for i in range(1, len(sets)):
        near = (100 * sizes[:i] >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes[:i])
        for j in np.flatnonzero(near & (group[:i] != group[i])).tolist():
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((j, i))
                    group[group == group[i]] = group[j]
    return links


def paragraph_sketches(docs: DataFrame, bands: Bands, least_words: int = LEAST_WORDS, width: int = 5) -> DataFrame:
    """Sketch of each paragraph of `least_words` or more; its id is (doc_id, line)."""
    kind = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("line", T.IntegerType())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            hashes, begins, _ = word_hashes(data, offsets)
            windows = window_hashes(hashes, width)
            filled = np.flatnonzero(np.diff(offsets))
            starts = np.unique(np.r_[offsets[filled], np.flatnonzero(data == 10) + 1])
            words = np.searchsorted(begins, np.r_[starts, len(data)])
            long = np.flatnonzero(np.diff(words) >= max(width, least_words))
            texts = np.searchsorted(offsets, starts[long], side="right") - 1
            lines = long - np.searchsorted(starts, offsets[texts])
            sets = [np.unique(windows[a:b - width + 1]) for a, b in zip(words[long].tolist(), words[long + 1].tolist(), strict=True)]
            ids = pa.StructArray.from_arrays([batch.column("doc_id").take(pa.array(texts)), pa.array(lines, pa.int32())],
                                             names=["doc_id", "line"])
            yield sketch_rows(ids, sets, bands)

    return docs.select("doc_id", "text").mapInArrow(sketch, sketch_schema(kind))


def find_repeated_paragraphs(docs: DataFrame, percent: int = 80, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every paragraph that is nearly the same as another one, of any document.

    `docs` needs `doc_id` (unique, not null) and `text`. Returns one row for each
    such paragraph: `doc_id`, `line` (from 0), `keep_doc_id` and `keep_line` (the
    paragraph that stays) and `removed`. Documents without repeated passages, with
    null or short texts do not appear.
    """
    bands = tune_bands(percent, MISS)
    sketched = materialize(paragraph_sketches(docs, bands, least_words), new_workspace(docs.sparkSession, "paragraphs"))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    texts = lines.where(F.length("text") > 2 * least_words - 2).select(F.struct("doc_id", "line").alias("id"), "text")
    groups = similar_groups(texts, sketched, colliding_links, percent)
    copies = groups.where("id <> component").select("id", "component").checkpoint()
    kept = copies.select(F.col("component").alias("id"), "component").distinct()
    return copies.union(kept).select(
        "id.doc_id", "id.line", F.col("component.doc_id").alias("keep_doc_id"),
        F.col("component.line").alias("keep_line"), (F.col("id") != F.col("component")).alias("removed"))


def drop_repeated_paragraphs(docs: DataFrame, percent: int = 80, least_words: int = LEAST_WORDS) -> DataFrame:
    """`docs` without the paragraphs that repeat an earlier one.

    All columns stay; only `text` changes. A document that loses all its words is
    dropped. Documents without repeated paragraphs are as before.
    """
    gone_lines = _new_name(docs, "removed_lines")
    removed = (find_repeated_paragraphs(docs, percent, least_words).where("removed")
               .groupBy("doc_id").agg(F.collect_list("line").alias(gone_lines)))
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            keep = np.ones(len(texts), bool)
            for i, lines in enumerate(batch.column(gone_lines).to_pylist()):
                if lines:
                    gone = set(lines)
                    texts[i] = "\n".join(x for k, x in enumerate(texts[i].split("\n")) if k not in gone)
                    keep[i] = bool(texts[i].strip())
            columns = [pa.array(texts, batch.schema.field("text").type) if f.name == "text" else batch.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pa.array(keep))

    return docs.join(removed, "doc_id", "left").select(*docs.columns, gone_lines).mapInArrow(cut, schema)


def _new_name(docs: DataFrame, name: str) -> str:
    """`name`, with underscores behind it as long as `docs` has such a column."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def find_repeated_passages(docs: DataFrame, percent: int = 80, least_words: int = LEAST_WORDS, least_run: int = LEAST_RUN) -> DataFrame:
    """Repeated paragraphs, and runs of `least_run` or more words that stand earlier too.

    A paragraph has the columns of `find_repeated_paragraphs`. A run has no lines
    but `first_word` (from 0), `n_words` and `keep_word`, where the same words
    stand earlier; that place has a row of its own, with `removed` false.
    """
    none = F.lit(None).cast("int")
    paragraphs = find_repeated_paragraphs(docs, percent, least_words).select(
        "*", none.alias("first_word"), none.alias("n_words"), none.alias("keep_word"))
    runs = find_shared_runs(docs, least_run).checkpoint()
    kept = runs.select(F.col("keep_doc_id").alias("doc_id"), F.col("keep_word").alias("first_word"), "n_words", "keep_doc_id", "keep_word",
                       F.lit(False).alias("removed")).distinct()
    both = runs.withColumn("removed", F.lit(True)).unionByName(kept)
    return paragraphs.unionByName(both.withColumns({"line": none, "keep_line": none}))


def drop_repeated_passages(docs: DataFrame, percent: int = 80, least_words: int = LEAST_WORDS, least_run: int = LEAST_RUN) -> DataFrame:
    """`docs` without the paragraphs and runs of words that repeat earlier ones.

    All columns stay; only `text` changes. White space around a run stays. A
    document that loses all its words is dropped.
    """
    lines = find_repeated_paragraphs(docs, percent, least_words).where("removed").select(
        "doc_id", F.col("line").alias("first"), F.lit(0).alias("n_words"))
    runs = find_shared_runs(docs, least_run).select("doc_id", F.col("first_word").alias("first"), "n_words")
    gone_parts = _new_name(docs, "removed_parts")
    removed = lines.union(runs).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n_words")).alias(gone_parts))
    schema = docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            keep = np.ones(len(texts), bool)
            for i, parts in enumerate(batch.column(gone_parts).to_pylist()):
                if parts:
                    texts[i] = _without(batch.column("text").slice(i, 1), [(p["first"], p["n_words"]) for p in parts])
                    keep[i] = bool(texts[i].strip())
            columns = [pa.array(texts, batch.schema.field("text").type) if f.name == "text" else batch.column(f.name) for f in schema]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names).filter(pa.array(keep))

    return docs.join(removed, "doc_id", "left").select(*docs.columns, gone_parts).mapInArrow(cut, schema)


def _without(text: pa.Array, parts: list[tuple[int, int]]) -> str:
    """The one text without its (first word, words) runs; with 0 words, the first is a line's number."""
    data, offsets = text_bytes(text)
    begins = np.r_[word_hashes(data, offsets)[1], len(data)]
    starts = np.r_[0, np.flatnonzero(data == 10) + 1, len(data)]
    stays = np.ones(len(data), bool)
    for first, words in parts:
        if words:
            stop = int(begins[first + words])
            while IS_SPACE[data[stop - 1]]:
                stop -= 1
            stays[begins[first]:stop] = False
        else:
            stays[starts[first]:starts[first + 1]] = False
    rest = data[stays].tobytes().decode()
    return rest.removesuffix("\n") if (len(starts) - 2, 0) in parts else rest


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated paragraphs and word runs of all `documents`."""
    return find_repeated_passages(read_table(spark, tables_dir, "documents"))
