"""Align two tokenizers over all documents and weigh links by how common they are.

Texts are aligned in blocks of a few megabytes, and a block's links are stored
once. Links between tokens of equal bytes are counted in vectors as long as the
vocabulary. Of the others, each block asks once for every pair that it holds, so
a pair found in all documents still makes only one row for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.llm.text_arrays import small_batches
from stockline.llm.token_alignment import Aligner
from stockline.llm.word_tokens import read_tokenizer, tokenizer_path
from stockline.session import new_workspace
from stockline.sources.tables import materialize, read_table

#: Bytes of text that are aligned at once, and those that make up a block.
AT_ONCE = 1 << 20
BLOCK = 4 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


@lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _binary(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """A stretch of `values` for each row, as bytes."""
    ends = np.r_[first, first[-1:] + size[-1:]] * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Alignment of each text of `docs` (`doc_id`, `text`).

    Returns for each input row `block`, `doc_id`, the counts `n_a`, `n_b` (tokens),
    `n_groups` and `n_links`, `groups` (ids as `a1,a2|b1;a3|b2,b3`), and the
    distinct links with how often each occurs (`links`, 64-bit, and `times`,
    32-bit, as bytes). A null or empty text has no tokens, nor has one that a
    tokenizer doesn't give back byte by byte.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, aligned = _aligner(byte_level, pieces), TaskContext.get().partitionId() << 32, 0
        for batch in small_batches(batches, AT_ONCE):
            block = number + aligned // BLOCK
            aligned += batch.column("text").nbytes
            found = aligner.align_texts(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(batch.num_rows, block)), batch.column("doc_id"), *map(pa.array, found.counts.T),
                 pa.array([x[:-1] for x in found.groups], pa.large_binary()).cast(pa.large_string()),
                 _binary(found.links, found.first, found.size), _binary(found.times.astype(np.int32), found.first, found.size)],
                names=["block", "doc_id", *COUNTS, "groups", "links", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        align, f"block long, doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, groups string, links binary, times binary")


def _links_of(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All links of some documents in a row, and how many each document has."""
    column = batch.column("links")
    links = np.frombuffer(b"".join(column.to_pylist()), np.int64)
    return links, pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 8


def count_links(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """How many documents hold each link, for each block: (block, link, n).

    Links below `vocabulary`, which join tokens of equal bytes, are added up in one
    vector for each task and come with a null block.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(block: int | None, links: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([block] * len(links), pa.int64()), pa.array(links), pa.array(n)], names=["block", "link", "n"])

        same = np.zeros(vocabulary, np.int64)
        for batch in batches:
            links, size = _links_of(batch)
            blocks = np.repeat(batch.column("block").to_numpy(), size)
            equal = links < vocabulary
            same += np.bincount(links[equal], minlength=vocabulary)
            for block in np.unique(blocks).tolist():
                yield rows(block, *np.unique(links[~equal & (blocks == block)], return_counts=True))
        yield rows(None, np.flatnonzero(same), same[same > 0])

    return aligned.select("block", "links").mapInArrow(count, "block long, link long, n long")


def weigh_links(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """Add to each aligned document how common its links are.

    `aligned` is the stored result of `align_documents`, with any further columns;
    `vocabulary` is the size of the first tokenizer's. The columns `block`, `links`
    and `times` give way to `n_best` (link occurrences whose pair is the commonest
    of its first token, ties included) and `count_sum` (over link occurrences, the
    documents that hold the pair).
    """
    spark = aligned.sparkSession
    held = materialize(count_links(aligned, vocabulary), new_workspace(spark, "links"))
    counts = materialize(held.groupBy("link").agg(F.sum("n").alias("n")), new_workspace(spark, "counts"))
    same, best = np.zeros(vocabulary, np.int64), np.zeros(vocabulary, np.int64)
    # Both have one row for each id of the vocabulary at most.
    for vector, rows in ((same, counts.where(F.col("link") < vocabulary)),
                         (best, counts.groupBy((F.col("link") % vocabulary).alias("link")).agg(F.max("n").alias("n")))):
        found = rows.toArrow()
        vector[found.column("link").to_numpy()] = found.column("n").to_numpy()
    others = held.where("block is not null").select("block", "link").join(counts, "link")
    kept = [f for f in aligned.schema if f.name not in ("block", "links", "times")]

    def weigh(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        links, size = _links_of(docs)
        times = np.frombuffer(b"".join(docs.column("times").to_pylist()), np.int32).astype(np.int64)
        key, number = (pairs.column(c).to_numpy() for c in ("link", "n"))
        order = np.argsort(key)
        n, equal = np.zeros(len(links), np.int64), links < vocabulary
        n[equal] = same[links[equal]]
        n[~equal] = number[order][np.searchsorted(key[order], links[~equal])]
        ends = np.r_[0, np.cumsum(size)]
        for name, values in (("n_best", times * (n == best[links % vocabulary])), ("count_sum", times * n)):
            total = np.r_[0, np.cumsum(values)]
            docs = docs.append_column(name, pa.array(total[ends[1:]] - total[ends[:-1]]))
        return docs.select([f.name for f in kept] + ["n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return aligned.groupBy("block").cogroup(others.groupBy("block")).applyInArrow(weigh, f"{schema}, n_best long, count_sum long")


def document_token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two public vocabularies' tokens line up in every row of `documents`, with a checksum of the groups."""
    byte_level = read_tokenizer(tokenizer_path("byte_bpe_50k.json"))
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    aligned = align_documents(read_table(spark, tables_dir, "documents"), byte_level, pieces).withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
    stored = materialize(aligned, new_workspace(spark, "aligned"))
    return weigh_links(stored, len(_aligner(byte_level, pieces).twin)).select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
