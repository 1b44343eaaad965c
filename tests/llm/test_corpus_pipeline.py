"""The whole pipeline: each stage works on what the one before it kept, and its decisions take effect."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect_in_order(spark, data_dir, scratch):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "exact_copies", "near_copies", "passages", "packing"]
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    # Made-up texts: an original, a copy with other white space, a near copy, one that shares a long passage, and one without letters.
    words = [f"{a}{b}ing" for a in ("read", "walk", "sing", "build", "teach", "learn", "hold", "bring", "stand", "speak") for b in "abcdefghijklmnopqrst"]
    passage = " ".join(words[:70])
    own = " ".join(reversed(words[70:]))
    texts = {900_001: " ".join(words), 900_002: "  ".join(words), 900_003: " ".join([*words[:-1], "ended"]), 900_004: f"{own}\n{passage}",
             900_005: "123 456 !", 900_006: None}
    first = docs.where("lang = 'en'").limit(1)
    planted = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").join(first.drop("doc_id", "text")).select(docs.columns)
    # Enough texts of the made-up words for the language to be known.
    known = spark.createDataFrame([(910_000 + k, " ".join(words[k:] + words[:k:2]) + f" text{k}") for k in range(0, 200, 7)], "doc_id bigint, text string").join(
        first.drop("doc_id", "text")).select(docs.columns)
    docs.union(planted).union(known).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch)
    kept = {r.doc_id: r.n for r in pieces.where("doc_id between 900001 and 900006").groupBy("doc_id").agg(F.max("doc_tokens").alias("n")).collect()}
    assert set(kept) == {900_001, 900_004}
    # The shared passage stays in the earlier document only.
    assert kept[900_004] < 0.75 * kept[900_001]
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).orderBy("sequence_id").collect()
    assert all(r.n == 2048 for r in filled[:-1])
