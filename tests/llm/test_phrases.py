"""Phrase counts and scores against a plain version."""

import re
from collections import Counter, defaultdict

import pytest

from stockline.llm import phrases

SEPARATORS = re.compile(r"[.,;:!?\x0A-\x0D]")


def brute_force(rows, best=phrases.BEST):
    found, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in SEPARATORS.split(lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if a >= 30 and len(p) > 1}
        covered = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * n >= 80 * f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                   for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(result)


def test_equals_plain_version(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text", "lang")
    assert sorted(map(tuple, phrases.find_collocations(docs).collect())) == brute_force(docs.collect())


@pytest.fixture()
def odd_rows():
    # Made-up texts: one pair in every text, odd white space, control characters, nulls and repeated rows.
    rows = [("New York is BIG, new york\tis\x01 big", "en")] * 40 + [("a a a a a a a", None)] * 9 + [(None, "en"), ("", None), (" .\n ", "xx")]
    return rows + [(f"hot pair w{i % 7} x{i % 3} é{i % 2}\x85z", "en") for i in range(500)] + [("x" * 100_000, "en")]


def test_odd_rows_and_heavy_pairs(spark, odd_rows, monkeypatch):
    docs = spark.createDataFrame([(t, x, 1) for t, x in odd_rows], "text string, lang string, phrase int")
    expected = brute_force(odd_rows)
    assert sorted(map(tuple, phrases.find_collocations(docs).collect())) == expected
    # Small groups: the commonest pairs no longer fit one and are spread.
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", 64)
    monkeypatch.setattr(phrases, "HEAVY_PART", 16)
    assert sorted(map(tuple, phrases.find_collocations(docs).collect())) == expected
    assert sorted(map(tuple, phrases.find_collocations(docs, best=3).collect())) == brute_force(odd_rows, 3)


def test_empty_table(spark):
    assert phrases.find_collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
