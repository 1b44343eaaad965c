"""The rebuilt SentencePiece pipeline against the sentencepiece library."""

import struct

import numpy as np
import pytest
import sentencepiece

from stockline.llm.sentencepiece_codec import BYTE, CONTROL, UNIGRAM, UNKNOWN, PieceCodec, decode_pieces, encode_pieces
from stockline.llm.word_tokens import tokenizer_path

#: Made-up texts with odd spaces, signs and scripts.
ODD = ["", " ", "  a  b ", "\n\n x\ty", "你好 🙂\x00 é é", "<s> </s> <unk> <0x0A>", "▁a ▁▁b", "a" * 300, "  def f():\n    return 1",
       " x\xa0y", "the cat sat on the mat", "trailing  "]


def field(number, value):
    """One protobuf field."""
    if isinstance(value, bytes):
        size, at = bytearray(), len(value)
        while at > 127:
            size.append(at & 127 | 128)
            at >>= 7
        return varint(number * 8 + 2) + bytes([*size, at]) + value
    return varint(number * 8 + 5) + struct.pack("<f", value) if isinstance(value, float) else varint(number * 8) + varint(value)


def varint(value):
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def small_unigram_model(trim):
    """A hand-made unigram model with byte fallback."""
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), *[(f"<0x{i:02X}>", -20.0, BYTE) for i in range(256)]]
    pieces += [(p, -float(k) - 1.5, 1) for k, p in enumerate(["▁", "▁the", "▁c", "at", "a", "t", "h", "e", "▁s", "on", "o", "n", "m", "▁m", "s", "c"])]
    body = b"".join(field(1, field(1, p.encode()) + field(2, score) + field(3, kind)) for p, score, kind in pieces)
    return body + field(2, field(3, UNIGRAM) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, int(trim)))


@pytest.fixture(scope="module")
def model():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def same(content, texts):
    codec, library = PieceCodec(content), sentencepiece.SentencePieceProcessor(model_proto=content)
    ids = [x.tolist() for x in codec.encode(texts)]
    assert ids == library.encode(texts)
    assert codec.decode([np.array(x, np.int32) for x in ids]) == library.decode(ids)


def test_bpe_model(model, spark, data_dir):
    same(model, ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()])


@pytest.mark.parametrize("trim", [False, True])
def test_unigram_model(trim):
    same(small_unigram_model(trim), ODD)


def test_table_round_trip(model, spark):
    docs = spark.createDataFrame([*enumerate(ODD), (99, None)], "doc_id long, text string")
    encoded = encode_pieces(docs, model)
    # The marker itself reads as a space.
    assert {r.doc_id: r.lossless for r in encoded.collect()} == {**{i: "▁" not in t for i, t in enumerate(ODD)}, 99: True}
    assert {r.doc_id: r.text for r in decode_pieces(encoded, model).collect()} == {**{i: t.replace("▁", " ") for i, t in enumerate(ODD)}, 99: ""}
    assert encode_pieces(docs.limit(0), model).collect() == []
