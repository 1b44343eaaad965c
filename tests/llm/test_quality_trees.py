"""Quality trees: statistics and scores against plain versions, and held-out accuracy."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from stockline.llm.quality_trees import STATISTICS, document_quality_scores, grow_trees, learn_quality, score_quality, score_rows, text_statistics

ODD = [None, "", " \n\t ", "a", "a a a a\na a a a\n\nb", "Ünïcode 你好 wörds! 12 #$%", "x" * 50_000, "a\n" * 3000, "one two three one two three", "last\n"]


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    lines = Counter(tuple(x) for line in (text or "").split("\n") if (x := re.findall(r"[^\x20\x09-\x0D]+", line)))
    count, most = Counter(words), max(1, len(words))
    return {"log_words": np.log1p(len(words)), "distinct_words": len(count) / most, "commonest_word": max(count.values(), default=0) / most,
            "repeated_windows": sum(n for n in windows.values() if n > 1) / most,
            "line_words": np.log1p(len(words) / max(1, lines.total())), "repeated_lines": sum(n for n in lines.values() if n > 1) / max(1, lines.total()),
            "digit": len(re.findall("[0-9]", text or "")) / max(1, len((text or "").encode())),
            "non_ascii": sum(b > 127 for b in (text or "").encode()) / max(1, len((text or "").encode()))}


def test_statistics_equal_plain_version(spark, data_dir):
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()] + ODD
    for row, text in zip(text_statistics(pa.array(texts)), texts, strict=True):
        found = dict(zip(STATISTICS, row.tolist(), strict=True))
        expected = brute_statistics(text)
        assert np.allclose([found[k] for k in expected], list(expected.values()), atol=1e-5), (text or "")[:80]


def test_trees_find_steps_and_walk_as_told():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(4000, 3)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.5)).astype(float)
    model = grow_trees(rows, labels)
    fresh = rng.normal(size=(2000, 3)).astype(np.float32)
    scores = score_rows(model, fresh)
    assert ((scores > 0.5) == ((fresh[:, 0] > 0.3) ^ (fresh[:, 2] > -0.5))).mean() > 0.97
    inner = model.feature.shape[1]
    for row, score in zip(fresh[:50], scores, strict=False):
        total = model.start
        for feature, threshold, value in zip(model.feature, model.threshold, model.value, strict=True):
            node = 0
            while node < inner:
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += value[node - inner]
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def test_held_out_labels(spark, data_dir):
    found = document_quality_scores(spark, f"{data_dir}/sf0.1").where("held_out")
    passed = {r.quality: r.share for r in found.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
              .groupBy("quality").agg(F.avg("predicted").alias("share")).collect()}
    assert passed[1] > 0.99 and passed[0] < 0.05


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(ODD)], "doc_id long, text string, score double")
    nothing = learn_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    # Made-up labels: one text for each, and one without a document.
    few = learn_quality(docs, spark.createDataFrame([(3, 1), (7, 0), (99, 0), (1, None)], "doc_id long, quality int"))
    for model in (nothing, few):
        got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
        assert len(got) == len(ODD) and all(0 <= s <= 1 for s in got.values()) and got[0] == got[1]
    assert score_quality(docs.limit(0), nothing).collect() == []
