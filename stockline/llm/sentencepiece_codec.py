"""SentencePiece models run by the tokenizers library.

A model file is a protobuf message. Its pieces, scores and normaliser settings
are read here and rebuilt as a tokenizers pipeline: clean-up of characters and
spaces, the `▁` marker for spaces, a unigram or BPE model with bytes for unknown
characters, and a decoder that turns ids back into text.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.llm.text_arrays import small_batches
from stockline.llm.word_tokens import KNOWN_WORDS, tokenizer_path
from stockline.sources.tables import read_table

MARK = "▁"
#: Kinds of pieces, and of models, as numbered in the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass(frozen=True)
class SentencePieceModel:
    """What a model file says."""

    pieces: tuple[tuple[str, float, int], ...]
    kind: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    trim_spaces: bool


def _fields(message: bytes) -> Iterator[tuple[int, Any]]:
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, wire = divmod(varint(), 8)
        if wire == 0:
            yield number, varint()
        elif wire == 2:
            size = varint()
            at += size
            yield number, message[at - size:at]
        elif wire in (1, 5):
            size = 8 if wire == 1 else 4
            at += size
            yield number, struct.unpack("<d" if wire == 1 else "<f", message[at - size:at])[0]
        else:
            raise ValueError("not a SentencePiece model file")


def parse_model(content: bytes) -> SentencePieceModel:
    """Read a model file's content; left-out fields have the format's defaults."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(content):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return SentencePieceModel(tuple(pieces), trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normaliser.get(2, b""),
                              bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))


def _merges(model: SentencePieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best score of the result first."""
    known = {piece: i for i, (piece, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    found = [(-score, i, known[piece[:k]], known[piece[k:]], piece[:k], piece[k:])
             for i, (piece, score, kind) in enumerate(model.pieces) if kind == NORMAL
             for k in range(1, len(piece)) if piece[:k] in known and piece[k:] in known]
    return [x[4:] for x in sorted(found)]


def build_tokenizer(model: SentencePieceModel) -> Any:
    """The model as a `tokenizers.Tokenizer`.

    Texts are cut before each run of markers when no piece goes over such a
    place, which lets the library remember words and changes no result.
    """
    from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    # Control pieces never match text; a name no text contains keeps them out of reach.
    names = [piece if kind in (NORMAL, USER_DEFINED, BYTE) else f"\x00{i}" for i, (piece, _, kind) in enumerate(model.pieces)]
    if model.kind == BPE:
        core = models.BPE(vocab={name: i for i, name in enumerate(names)}, merges=_merges(model), unk_token=names[unknown],
                          fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        core = models.Unigram([(name, score) for name, (_, score, _) in zip(names, model.pieces, strict=True)],
                              unk_id=unknown, byte_fallback=model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.trim_spaces:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex(r"\A | \z"), "")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    if not any(MARK in piece.lstrip(MARK) for piece, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)):
        cuts = [pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")]
        if model.kind == UNIGRAM and model.byte_fallback:
            # A text that spells the name of a byte piece must not match that piece.
            cuts.append(pre_tokenizers.Split(Regex("<(?=0x[0-9A-F]{2}>)"), "isolated"))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(cuts)
    strip = [decoders.Strip(" ", 1 << 30 if model.trim_spaces else 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    tokenizer.add_tokens([AddedToken(piece, normalized=False) for piece, _, kind in model.pieces if kind == USER_DEFINED])
    return tokenizer


class PieceCodec:
    """Encode and decode texts with one model.

    Where the model allows texts to be cut before markers, every such part goes
    through the library once, many at a time on all threads that a task may use,
    and is then looked up.
    """

    def __init__(self, content: bytes) -> None:
        model = parse_model(content)
        self.tokenizer = build_tokenizer(model)
        self.parts = None
        if self.tokenizer.pre_tokenizer is not None and not any(kind == USER_DEFINED for *_, kind in model.pieces):
            self.parts = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+").findall
            self.inner = build_tokenizer(model)
            self.inner.normalizer = None
        self.known: dict[str, bytes] = {}
        self.prefix, self.trim = model.dummy_prefix, model.trim_spaces
        # Text of each piece; None for bytes that only make a character with others.
        self.texts = [piece.replace(MARK, " ") if kind in (NORMAL, USER_DEFINED) else
                      chr(int(piece[3:5], 16)) if kind == BYTE and piece[3] < "8" else None for piece, _, kind in model.pieces]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        if self.parts is None:
            return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        clean = self.tokenizer.normalizer.normalize_str
        parts = [self.parts(clean(text)) if text else [] for text in texts]
        unknown = list(set().union(*parts) - self.known.keys())
        found = self.inner.encode_batch_fast(unknown, add_special_tokens=False)
        self.known.update((part, np.array(x.ids, np.int32).tobytes()) for part, x in zip(unknown, found, strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, x)), np.int32) for x in parts]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """Text of each row of ids; control pieces have none."""
        texts = []
        for row in ids:
            try:
                text = "".join(map(self.texts.__getitem__, row.tolist()))
                texts.append(text if not self.prefix else text.lstrip(" ") if self.trim else text.removeprefix(" "))
            except TypeError:
                texts.append(self.tokenizer.decode(row.tolist()))
        return texts


@lru_cache(maxsize=2)
def _codec(content: bytes) -> PieceCodec:
    return PieceCodec(content)


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """The texts in lists of about a million characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > 1 << 20:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of each text of `docs` (`doc_id`, `text`) by the model file's content.

    Returns `doc_id`, `ids` (array of int) and `lossless`: whether decoding the
    ids gives the text back. Models that clean up texts lose what they clean. A
    null or empty text has no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in small_batches(batches):
            start = 0
            for texts in _slices([text or "" for text in batch.column("text").to_pylist()]):
                ids = codec.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                same = [a == b for a, b in zip(codec.decode(ids), texts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(ids)), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids))),
                     pa.array(same, pa.bool_())], names=["doc_id", "ids", "lossless"])
                start += len(ids)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Text of each row of `encoded` (`doc_id`, `ids`); null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _codec(model).decode([np.array(ids or [], np.int32) for ids in batch.column("ids").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of the piece ids of every row of `documents`, and whether they decode to its text."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        encoded = encode_pieces(read_table(spark, tables_dir, "documents"), file.read())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), F.xxhash64("ids").alias("ids_hash"), "lossless")
