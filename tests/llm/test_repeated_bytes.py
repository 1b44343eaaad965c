"""Removed byte strings against a brute-force count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from stockline.llm import repeated_bytes
from stockline.llm.repeated_bytes import remove_repeats
from stockline.llm.suffix_order import common_prefixes, suffix_order


def brute(texts, length):
    texts = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(t[k:k + length] for t in texts.values() for k in range(len(t) - length + 1))
    result = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\x01" * length
        result[i] = (len(t), sum(gone), len([x for x in bytes(gone).split(b"\x00") if x]), bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return result


def made_up_texts():
    rng = random.Random(4)
    word = lambda: rng.choice(["ab", "é", "the", "\n", "x1", "zebra", "on"])
    shared = [" ".join(word() for _ in range(n)) for n in (30, 90, 160)]
    texts = {0: None, 1: "", 2: "short", 3: "na" * 400, 4: "b" * 59, 5: "c" * 61}
    for i in range(10, 70):
        parts = [" ".join(word() for _ in range(rng.randrange(60))) for _ in range(3)]
        texts[i] = rng.choice(shared).join(parts)
    texts[80] = texts[81] = shared[0] + "unlike anything else " + shared[1]
    return texts


@pytest.mark.parametrize(("length", "crowd"), [(60, 5000), (60, 2), (200, 5000)])
def test_made_up_texts(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, start int, content string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length).collect()}
    assert got == brute(texts, length)


def test_real_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect()}
    assert got == brute({r.doc_id: r.text for r in docs.collect()}, 200)
    assert remove_repeats(docs.limit(0)).collect() == []


def test_suffix_order():
    rng = random.Random(1)
    for case in range(200):
        text = bytes(rng.randrange(rng.choice([2, 3, 250])) for _ in range(rng.randrange(1, 100))) if case % 3 else b"abcab" * rng.randrange(1, 20)
        whole = np.frombuffer(text, np.uint8)
        assert suffix_order(whole, 200).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        order = suffix_order(whole, 16)
        order = order[order <= len(text) - 16]
        pieces = [text[i:i + 16] for i in order]
        assert common_prefixes(whole, order, 16).tolist() == [a == b for a, b in zip(pieces, [None, *pieces])]
