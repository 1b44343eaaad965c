"""Token counts, ids and packing against the tokenizers library on whole texts."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stockline.llm.packing import pack_documents
from stockline.llm.token_counts import count_huge, count_tokens
from stockline.llm.word_tokens import WordTokens, read_tokenizer, tokenizer_path

#: Made-up texts with odd white space, accents, special strings and signs.
ODD = [None, "", "   ", "a", "It's we're I'll 12,5 x_y -- ok?!", "<|endoftext|> a<|startoftext|>b <|endoftext|>",
       "É é é İstanbul ΣΑΣ ß ﬁ", "a b c\x1cd\x85e", "你好，世界 🙂🙂 x🙂y", "tab\tnew\nline\vfeed\fend\r\n",
       "don't. don't, WON'T! l'école d'été", "́x ý .́", "..., ;; !?", "x" * 900]


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(tokenizer_path("word_bpe_49k.json"))


def whole(definition, text):
    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_word_by_word_ids(definition, spark, data_dir):
    encoder = WordTokens(definition)
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    got = [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode((t or "").encode() for t in texts)]
    full = Tokenizer.from_str(definition)
    assert got == [full.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_huge_texts_are_spliced(definition):
    rng, encoder = random.Random(2), WordTokens(definition)
    words = ["the", "a<|endoftext|>b", "don't", "é" * 9, "x1y2", "...", "supercalifragilistic", "\n", "y" * 150]
    for chunk, overlap in ((64, 4), (100, 16), (37, 1), (1000, 50)):
        text = " ".join(rng.choices(words, k=700))
        assert count_huge(encoder, text, chunk, overlap) == len(whole(definition, text))


def test_counts(definition, spark):
    texts = [*ODD, "word " * 2048, "word " * 2049]
    rows = count_tokens(docs_of(spark, texts), definition, chunk=300).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {
        i: (len((t or "").encode()), n := len(whole(definition, t)), n > 2048) for i, t in enumerate(texts)}


@pytest.mark.parametrize("length", [7, 2048])
def test_packing_round_trip(definition, spark, length):
    texts = [*ODD, "many words here " * 3000]
    rows = pack_documents(docs_of(spark, texts), definition, length).collect()
    expected = {i: [*whole(definition, t), 1] for i, t in enumerate(texts)}
    found = {i: [] for i in expected}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(found[r.doc_id]) and r.doc_tokens == len(expected[r.doc_id])
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert len(r.ids) == 4 * r.length
    assert found == expected
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    total = sum(map(len, expected.values()))
    assert filled == {i: min(length, total - i * length) for i in range(-(-total // length))}


def test_checksum_is_of_32_bit_ids(definition, spark):
    row = pack_documents(docs_of(spark, ["hello"]), definition).selectExpr("crc32(ids) c").first()
    assert row.c == zlib.crc32(np.array([*whole(definition, "hello"), 1], "<u4").tobytes())


def test_empty_table(definition, spark):
    empty = spark.createDataFrame([], "doc_id long, text string, ids int, part int")
    assert pack_documents(empty, definition).collect() == [] == count_tokens(empty, definition).collect()
