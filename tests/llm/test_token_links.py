"""Alignment of two tokenizers against a plain version on whole texts."""

import hashlib
from collections import Counter

import pytest

from stockline.llm.token_alignment import Aligner
from stockline.llm.token_links import align_documents, document_token_links, weigh_links
from stockline.llm.word_tokens import read_tokenizer, tokenizer_path

ODD = [None, "", " ", "  ", "a", "  two  spaces \n after\n\n x ", "tab\t x \t y", "▁mark", "<s> </s> <unk> <|endoftext|> x", "<0x41> b", "\x00 nul",
       "你好 世界，再见", "x" * 3000, "　 wide \xa0 nb  y\x85 z \x1c q", "trail ", "\r\n x", "😀 👩‍👩‍👧 ok", "a" * 50 + " \n" * 20 + "b", "é ́x", "a", "a"]


@pytest.fixture(scope="module")
def files():
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return read_tokenizer(tokenizer_path("byte_bpe_50k.json")), file.read()


def groups_of(aligner, text):
    """Groups (ids of A, ids of B) of a whole text, each tokenizer run once over all of it."""
    whole = f" {text}".encode()
    a, b = aligner.a.encode(f" {text}", add_special_tokens=False).ids, aligner.b.encode(text or "")
    if not text or any(b"".join(map(x.__getitem__, ids)) != whole for x, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))):
        return []
    ends = [[0], [0]]
    for side, ids, names in ((0, a, aligner.a_bytes), (1, b, aligner.b_bytes)):
        for i in ids:
            ends[side].append(ends[side][-1] + len(names[i]))
    common = sorted(set(ends[0]) & set(ends[1]))
    places = [{end: k for k, end in enumerate(x)} for x in ends]
    return [(a[places[0][x]:places[0][y]], b[places[1][x]:places[1][y]]) for x, y in zip(common, common[1:])]


def brute_force(aligner, rows):
    groups = {i: groups_of(aligner, text) for i, text in rows}
    links = {i: Counter((x, y) for a, b in g for x in a for y in b) for i, g in groups.items()}
    held = Counter(pair for x in links.values() for pair in x)
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    for i, g in groups.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        yield (i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), links[i].total(),
               sum(n for p, n in links[i].items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in links[i].items()),
               hashlib.sha256(text.encode()).hexdigest() if g else "")


def test_documents_equal_plain_version(spark, data_dir, files):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    got = document_token_links(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(Aligner(*files), docs))


def test_odd_rows(spark, files):
    rows = list(enumerate(ODD))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, links string").repartition(3)
    aligned = align_documents(docs, *files).cache()
    aligner = Aligner(*files)
    assert {r.doc_id: r.groups for r in aligned.collect()} == {
        i: ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups_of(aligner, t)) for i, t in rows}
    got = weigh_links(aligned, len(aligner.twin)).drop("groups").collect()
    assert sorted(map(tuple, got)) == sorted(x[:-1] for x in brute_force(aligner, rows))
    assert weigh_links(align_documents(docs.limit(0), *files), len(aligner.twin)).collect() == []
