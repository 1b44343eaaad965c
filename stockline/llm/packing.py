"""Pack tokenised documents into training sequences of a fixed length.

All documents are put in one long row of tokens, which is cut every
`sequence_tokens`. A first pass encodes each document and notes where it begins
among the tokens of its own task. Running totals over the tasks turn that into
its place in the whole row. The second pass cuts the documents there and records
each piece, so only the very last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.llm.text_arrays import small_batches, text_bytes
from stockline.llm.word_tokens import read_tokenizer, tokenizer_path, word_tokens
from stockline.session import new_workspace
from stockline.sources.tables import materialize, read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """(doc_id, part, before, ids): a document's tokens and `end_id`, and the number of
    tokens that its task `part` wrote before it. Two bytes a token if the ids allow."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_tokens(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            texts = (data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
            for start, ids in _some(ids + end for ids in encoder.encode(texts)):
                sizes = np.array([len(x) for x in ids]) // encoder.dtype.itemsize
                places = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(ids)), pa.array([part] * len(ids), pa.int32()),
                     pa.array(places, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "before", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, before long, doc_tokens long, ids binary")


def _some(items: Iterator[bytes], size: int = 8 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Lists of about `size` bytes, each with the index of its first item."""
    held, start, total = [], 0, 0
    for item in items:
        held.append(item)
        total += len(item)
        if total > size:
            yield start, held
            held, start, total = [], start + len(held), 0
    if held:
        yield start, held


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Cut all documents into pieces that fill sequences of `sequence_tokens`.

    `docs` needs `doc_id` and `text`; `tokenizer` is a definition for the
    tokenizers library. Each document is its token ids and then `end_id`; a null
    or empty text is `end_id` alone. Returns one row for each piece: `doc_id`,
    `start` (tokens of the document before it), `length`, `doc_tokens`,
    `sequence_id`, `offset` (place in the sequence) and `ids` (little-endian
    32-bit). Sequences are full but for the last. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    # The stored copy fixes the order of documents, so a repeated task cuts at the same places.
    encoded = materialize(encode_documents(docs, tokenizer, end_id), new_workspace(docs.sparkSession, "tokens"))
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    # One row for each task of the first pass, so it is small at any input size.
    placed = encoded.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("place"), "doc_tokens", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, pieces = [], []
            places, sizes = (batch.column(c).to_pylist() for c in ("place", "doc_tokens"))
            held = 0
            for row, (place, size) in enumerate(zip(places, sizes, strict=True)):
                stored = batch.column("ids")[row].as_buffer()
                ids = np.frombuffer(stored, f"<u{len(stored) // size}").astype("<u4")
                start = 0
                while start < size:
                    offset = (place + start) % sequence_tokens
                    length = min(size - start, sequence_tokens - offset)
                    rows.append((row, start, length, size, (place + start) // sequence_tokens, offset))
                    pieces.append(ids[start:start + length].tobytes())
                    start += length
                    held += length
                if held > 2 << 20:
                    yield _pieces(batch, rows, pieces)
                    rows, pieces, held = [], [], 0
            if rows:
                yield _pieces(batch, rows, pieces)

    return placed.mapInArrow(cut, f"doc_id {kind}, start long, length long, doc_tokens long, "
                                  "sequence_id long, offset long, ids binary")


def _pieces(batch: pa.RecordBatch, rows: list[tuple], ids: list[bytes]) -> pa.RecordBatch:
    row, *numbers = (pa.array(column, pa.int64()) for column in zip(*rows, strict=True))
    return pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), *numbers, pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all `documents`, with a checksum in place of the ids."""
    tokenizer = read_tokenizer(tokenizer_path("word_bpe_49k.json"))
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
