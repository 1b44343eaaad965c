"""Count tokens of documents of any length.

Ordinary texts are encoded whole. A huge one is cut into overlapping chunks that
are encoded with offsets, so no task holds the tokens of the whole text. Two
neighbouring chunks are spliced at a place in their overlap where both begin a
token right after white space: no token spans white space, so from there on both
encodings are the same. If the overlap has no such place, it is doubled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stockline.llm.text_arrays import small_batches, text_bytes
from stockline.llm.word_tokens import WordTokens, read_tokenizer, tokenizer_path, word_tokens
from stockline.sources.tables import read_table

#: Characters of a chunk; texts of more UTF-8 bytes than this are cut.
CHUNK = 32_768
OVERLAP = 256
LIMIT = 2048


def _chunk(encoder: WordTokens, text: str, first: int, size: int) -> np.ndarray:
    """Where in `text` each token of a chunk starts."""
    offsets = encoder.tokenizer.encode(text[first:first + size], add_special_tokens=False).offsets
    return np.array([a for a, _ in offsets], np.int64) + first


def _after_space(text: str, first: int, starts: np.ndarray) -> list[int]:
    """Starts right after white space that the chunk at `first` has seen."""
    return [s for s in np.unique(starts).tolist() if s > first and text[s - 1] in " \t\n\v\f\r"]


def count_huge(encoder: WordTokens, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one long text, from overlapping chunks."""
    total, first, counted = 0, 0, 0
    current = _chunk(encoder, text, first, chunk)
    while first + chunk < len(text):
        end, shared, common = first + chunk, overlap, []
        while not common:
            begin = max(counted, end - shared)
            following = _chunk(encoder, text, begin, chunk)
            near = current[current >= begin]
            common = np.intersect1d(_after_space(text, begin, near), _after_space(text, begin, following)).tolist()
            if begin == counted:
                break
            shared *= 2
        if not common:
            # What is left of this chunk is a single word: go on with longer chunks.
            return total + count_huge(encoder, text[counted:], 2 * chunk, overlap)
        splice = int(common[-1])
        total += int((current < splice).sum())
        current, first, counted = following[following >= splice], begin, splice
    return total + len(current)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT, chunk: int = CHUNK) -> DataFrame:
    """Tokens of each document as the tokenizers library counts them.

    `docs` needs `doc_id` and `text`; a null text is empty and has 0 tokens.
    Returns `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than
    `limit` tokens), one row for each input row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer)
        for batch in small_batches(batches):
            data, offsets = text_bytes(batch.column("text"))
            sizes = np.diff(offsets)
            texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            huge = np.flatnonzero(sizes > chunk).tolist()
            long = {i: count_huge(encoder, texts[i].decode("utf-8", "replace"), chunk) for i in huge}
            for i in huge:
                texts[i] = b""
            tokens = np.array([len(x) for x in encoder.encode(texts)], np.int64) // encoder.dtype.itemsize
            tokens[huge] = [long[i] for i in huge]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)],
                                             names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every row of `documents`."""
    return count_tokens(read_table(spark, tables_dir, "documents"), read_tokenizer(tokenizer_path("word_bpe_49k.json")))
