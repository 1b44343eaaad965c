"""Repeated paragraphs against a brute-force comparison."""

import random

from stockline.llm.paragraph_dedup import drop_repeated_paragraphs, drop_repeated_passages, find_repeated_paragraphs
from test_near_copies import brute_components, edited


def made_up_docs():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(900)]
    shared = [rng.choices(words, k=60) for _ in range(6)]
    texts = {0: None, 1: "", 2: "short line\nshort line"}
    for i in range(10, 90):
        lines = [" ".join(rng.choices(words, k=rng.choice([3, 25, 70]))) for _ in range(4)]
        if i % 3:
            lines.insert(rng.randrange(5), " ".join(edited(rng, rng.choice(shared), rng.choice([0, 0.01, 0.03]))))
        texts[i] = "\n".join(lines)
    texts[95] = texts[96] = " ".join(shared[0])
    return texts


def brute(texts, least=20):
    lines = {(i, k): x for i, t in texts.items() for k, x in enumerate((t or "").split("\n")) if len(x.split()) >= least}
    found = {at: root for at, (_, root) in brute_components(lines).items()}
    groups = {}
    for at, root in found.items():
        groups.setdefault(root, []).append(at)
    return {(*at, *root, at != root) for root, g in groups.items() if len(g) > 1 for at in g}


def test_made_up_passages(spark):
    texts = made_up_docs()
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in texts.items()], "doc_id long, text string, line int, id string").repartition(6)
    expected = brute(texts)
    assert {tuple(r) for r in find_repeated_paragraphs(docs).collect()} == expected
    rest = drop_repeated_paragraphs(docs)
    assert rest.schema == docs.schema
    gone = {(i, k) for i, k, _, _, removed in expected if removed}
    left = {i: None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in gone) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in rest.collect()} == {i: t for i, t in left.items() if t or i < 2}


def test_real_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    expected = brute({r.doc_id: r.text for r in docs.collect()})
    assert expected and {tuple(r) for r in find_repeated_paragraphs(docs).collect()} == expected
    assert find_repeated_paragraphs(docs.limit(0)).collect() == []


def test_clashing_column_names(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text, 5, "a"), (2, f"{text}\nmore", 6, "b")], "doc_id long, text string, removed_parts int, Removed_Lines string")
    for drop in (drop_repeated_passages, drop_repeated_paragraphs):
        assert sorted(map(tuple, drop(docs).collect())) == [(1, text, 5, "a"), (2, "more", 6, "b")]
