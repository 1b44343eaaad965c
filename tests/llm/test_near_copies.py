"""Near-copy groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest

from stockline.llm.ngram_join import join_near_copies
from stockline.llm.near_copies import similar_groups, sketches, tune_bands
from stockline.llm.signature_tree import similar_links


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_components(texts):
    """Smallest id reachable by links, from every pair that shares a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders, parent = {}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            common = len(s & sets[j])
            if 100 * common >= 80 * (len(s) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def edited(rng, words, share):
    return [rng.choice("uvwxyz") * 3 if rng.random() < share else w for w in words]


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {900: None, 901: "", 902: " \n\t ", 903: "one two", 904: "ONE  two\n", 905: "one two three four five", 906: "é É ß"}
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([8, 40, 300]))
        for copy in range(9):
            texts[family * 10 + copy] = " ".join(edited(rng, base, copy * 0.007))
    base = rng.choices(vocabulary, k=120)
    texts |= {1000 + i: " ".join(edited(rng, base, 0.012)) for i in range(150)}
    return texts


@pytest.mark.parametrize("block_rows", [1000, 20])
def test_made_up_families(spark, block_rows):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "id long, text string").repartition(5)
    sketched = sketches(docs, tune_bands(80, 1e-8)).checkpoint()
    got = {r.id: (r.n_shingles, r.component) for r in similar_groups(docs, sketched, similar_links, 80, block_rows).collect()}
    assert got == brute_components(texts)


def test_unlinked_members_of_a_large_bucket_meet_in_small_groups(spark):
    rng = random.Random(6)
    common = [f"c{i}" for i in range(300)]
    texts = {i: " ".join(common + [f"w{rng.randrange(10**9)}" for _ in range(90)]) for i in range(400)}
    texts |= {400 + i: texts[i * 7] + " more" for i in range(40)}

    def bounded(sets, marks, percent):
        if len(sets) > 100:
            raise ValueError(f"{len(sets)} sets compared at once")
        return similar_links(sets, marks, percent)

    docs = spark.createDataFrame(list(texts.items()), "id long, text string").repartition(5)
    sketched = sketches(docs, tune_bands(80, 1e-8)).checkpoint()
    got = {r.id: (r.n_shingles, r.component) for r in similar_groups(docs, sketched, bounded, 80, 20).collect()}
    assert got == brute_components(texts)


def test_real_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_near_copies(docs).collect()}
    assert got == brute_components({r.doc_id: r.text for r in docs.collect()})


def test_empty_table_and_clashing_columns(spark):
    schema = "doc_id long, text string, id string, keys int, component string"
    assert join_near_copies(spark.createDataFrame([], schema)).collect() == []
    one = spark.createDataFrame([(4, "a b c", None, None, "x")], schema)
    assert [tuple(r) for r in join_near_copies(one).collect()] == [(4, 1, 4)]


def test_tree_finds_what_all_pairs_find():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 200, np.uint64)
    sets = []
    for _ in range(120):
        kept = base[rng.random(200) > rng.choice([0.02, 0.1, 0.2])]
        sets.append(np.unique(np.r_[kept, rng.integers(0, 1 << 63, int(rng.integers(0, 40)), np.uint64)]))
    group = list(range(120))
    for i in range(120):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j]))
            if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                group = [group[i] if g == group[j] else g for g in group]
    found = list(range(120))
    links = similar_links(sets, np.arange(120))
    for i, j in links:
        assert found[i] != found[j]
        found = [found[i] if g == found[j] else g for g in found]
    same = lambda x: [x.index(g) for g in x]
    assert same(found) == same(group)
