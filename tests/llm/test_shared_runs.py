"""Shared word runs against a brute-force comparison of all windows."""

import random

from stockline.llm.paragraph_dedup import drop_repeated_passages, find_repeated_passages
from stockline.llm.shared_runs import find_shared_runs


def brute(texts, least):
    """Words (doc_id, place) of windows that stand earlier too; an overlapped earlier window stays whole."""
    seen, found = {}, set()
    for i in sorted(texts):
        words = (texts[i] or "").encode().lower().split()
        for k in range(len(words) - least + 1):
            doc, at = seen.setdefault(tuple(words[k:k + least]), (i, k))
            if (doc, at) != (i, k):
                found |= {(i, x) for x in range(max(k, at + least) if doc == i else k, k + least)}
    return found


def made_up_texts():
    """Passages planted inside longer lines, over other line breaks and in short lines."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(700)]
    shared = [rng.choices(words, k=k) for k in (40, 41, 55, 90, 300)]
    texts = {0: None, 1: "", 2: "one two", 3: "same " * 130, 4: "a b c " * 50}
    for i in range(10, 110):
        passage = rng.choice(shared)
        cut = rng.choice([0, 0, 5, 20])
        line = rng.choices(words, k=rng.randrange(90)) + passage[cut:] + rng.choices(words, k=rng.randrange(90))
        width = rng.choice([7, 33, 10_000])
        texts[i] = "\n".join(" ".join(line[k:k + width]) for k in range(0, len(line), width))
    return texts


def covered(rows):
    return {(r.doc_id, k) for r in rows for k in range(r.first_word, r.first_word + r.n_words)}


def test_planted_runs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    runs = find_shared_runs(docs, 40).collect()
    assert covered(runs) == brute(texts, 40)
    for r in runs:
        here, there = (texts[i].lower().split()[k:k + r.n_words] for i, k in ((r.doc_id, r.first_word), (r.keep_doc_id, r.keep_word)))
        assert here == there and (r.keep_doc_id, r.keep_word) < (r.doc_id, r.first_word)


def test_real_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    expected = brute({r.doc_id: r.text for r in docs.collect()}, 40)
    assert expected and covered(find_shared_runs(docs, 40).collect()) == expected
    assert find_shared_runs(docs.limit(0)).collect() == []


def test_passage_inside_longer_lines_is_cut(spark):
    rng = random.Random(4)
    new = lambda k: " ".join(f"n{rng.randrange(10**9)}" for _ in range(k))
    passage, a, b, c, d = new(60), new(100), new(100), new(100), new(100)
    line = new(30)
    texts = {1: f"{a} {passage} {b}\n{line}", 2: f"{c} {passage.replace(' ', chr(10), 3)}\n{d}\n{line}", 3: passage}
    docs = spark.createDataFrame([(i, "x", t) for i, t in texts.items()], "doc_id long, source string, text string")
    rest = drop_repeated_passages(docs)
    assert rest.schema == docs.schema
    assert {r.doc_id: r.text for r in rest.collect()} == {1: texts[1], 2: f"{c} \n{d}"}
    rows = {(r.doc_id, r.first_word, r.n_words, r.keep_doc_id, r.removed) for r in find_repeated_passages(docs).collect()}
    assert {(1, 100, 60, 1, False), (2, 100, 60, 1, True), (3, 0, 60, 1, True)} <= rows
