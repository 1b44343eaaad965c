"""Exact-copy groups against plain Python."""

import hashlib
import re

from stockline.llm.exact_dedup import drop_exact_copies, find_exact_copies


def expected(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return sorted((i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g)


def test_small_rows(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "a\t\nb"), (4, " a b"), (5, None), (6, ""), (7, "  "), (8, "a b"), (9, "A b"),
            (10, "x" * 300_000), (11, "x" * 300_000), *[(100 + i, "same\vtext") for i in range(500)]]
    docs = spark.createDataFrame([(i, t, 1, "d") for i, t in rows], "doc_id long, text string, rows int, digest string").repartition(7)
    assert sorted(tuple(r) for r in find_exact_copies(docs, salts=3).collect()) == expected(rows)
    stay = drop_exact_copies(docs)
    assert stay.columns == docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == [i for i, _, _, kept, _ in expected(rows) if kept]


def test_real_documents_and_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(tuple(r) for r in find_exact_copies(docs).collect()) == expected(rows)
    assert find_exact_copies(docs.limit(0)).collect() == []
