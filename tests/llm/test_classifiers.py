"""Held-out accuracy of the trained operators, and their behaviour on odd rows."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockline.llm.language import document_languages, drop_rejected, identify_languages, learn_languages
from stockline.llm.line_quality import Lines, LineModel, decode_lines, document_quality, judge_documents, learn_line_model
from stockline.llm.toxicity import document_toxicity, label_posteriors, learn_toxicity, score_toxicity

ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "123 !?"), (5, "é"), (6, "你好"), (7, "x" * 200_000), (8, "a\n" * 3000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "z", 1.5) for i, t in ODD], "doc_id long, text string, lang_pred string, score double")


def test_languages_held_out(spark, data_dir):
    found = document_languages(spark, f"{data_dir}/sf0.01")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = found.join(labels, "doc_id").where("held_out")
    right, accepted = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.98 and accepted > 0.99


def test_languages_of_odd_rows(spark, data_dir, odd):
    model = learn_languages(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    got = {r.doc_id: r for r in identify_languages(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4)] == ["und"] * 4
    assert all(got[i].lang_pred in model.languages and 0 < got[i].score <= 1 for i in (5, 6, 7, 8))
    kept = drop_rejected(odd, model)
    assert kept.schema == odd.schema and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.accepted}
    nothing = learn_languages(odd.limit(0).withColumnRenamed("lang_pred", "lang"))
    assert {(r.lang_pred, r.accepted) for r in identify_languages(odd, nothing).collect()} == {("und", False)}


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_unknown_language_is_rejected(spark, data_dir, unknown):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("length(text) > 100 and lang is not null")
    model = learn_languages(docs.where(F.col("lang") != unknown))
    accepted = {r.strange: r.share for r in identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
                .groupBy((F.col("lang") == unknown).alias("strange")).agg(F.avg(F.col("accepted").cast("int")).alias("share")).collect()}
    assert accepted[False] > 0.99 and accepted[True] < 0.05


def test_voters_mend_wrong_labels():
    # Made-up votes: 30 voters that seldom fire on clean texts, ten of them alike, and a fifth of the labels turned round.
    rng = np.random.default_rng(4)
    truth = rng.random(3000) < 0.3
    votes = rng.random((3000, 30)) < np.where(truth[:, None], 0.35, 0.005)
    votes[:, 20:] = votes[:, [0]]
    wrong = rng.random(3000) < 0.2
    found = label_posteriors(votes, truth ^ wrong) > 0.5
    assert (found == truth)[wrong].mean() > 0.9 and (found == truth)[~wrong].mean() > 0.9


def test_toxicity_learned_from_partly_wrong_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    # Every seventh label is turned round for this test.
    turned = labels.withColumn("toxic", F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    rows = score_toxicity(docs, learn_toxicity(docs, turned)).join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in rows}
    assert share[1] > 0.85 and share[0] < 0.02


def test_toxicity_held_out(spark, data_dir):
    found = document_toxicity(spark, f"{data_dir}/sf0.1").where("held_out")
    rows = found.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id").select("score", "predicted", "toxic").toPandas()
    bad, good = rows[rows.toxic == 1], rows[rows.toxic == 0]
    assert bad.predicted.mean() > 0.85 and good.predicted.mean() < 0.02


def test_toxicity_of_odd_rows(spark, odd):
    # Made-up labels: too few to learn from.
    few = spark.createDataFrame([(1, "fine", 0), (2, None, 1)], "doc_id long, text string, toxic int")
    model = learn_toxicity(few, few)
    texts = odd.select("doc_id", "text").union(spark.createDataFrame([(20, "you stupid idiot"), (21, "a kind word")], "doc_id long, text string"))
    got = {r.doc_id: (r.score, r.predicted) for r in score_toxicity(texts, model).collect()}
    assert len(got) == 10 and got[20][1] == 1 and got[21][1] == 0 and got[1] == got[2] == got[3]


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w in set(windows) if windows.count(w) > 1} if len(windows) < 5000 else {windows[0]}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    n, repeated = len(words), len(covered)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated,
            n < 50 or 100 * repeated > 50 * n)


def test_quality_statistics(spark, data_dir, odd):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    texts = docs.union(odd.selectExpr("doc_id + 1000000", "text"))
    model = learn_line_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = {r.doc_id: tuple(r)[1:7] for r in judge_documents(texts, model).collect()}
    assert got == {r.doc_id: brute_statistics(r.text) for r in texts.collect()}


def test_quality_separates_labels(spark, data_dir):
    found = document_quality(spark, f"{data_dir}/sf0.1").where("not base_failed")
    kept = {r.quality: r.kept for r in found.join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
            .groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.99 and kept[0] < 0.4


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(1)
    model = LineModel(np.array([1.0]), rng.normal(size=(2, 2)))
    first = np.array([0, 1, 1, 8, 12])
    unary = rng.normal(size=(12, 1)) * 2
    got = decode_lines(Lines(unary, np.ones(12, int), first), model).astype(int)
    for a, b in zip(first[:-1], first[1:], strict=True):
        def value(labels):
            return sum(u * x for u, x in zip(unary[a:b, 0], labels, strict=True)) + sum(model.transitions[x, y] for x, y in zip(labels, labels[1:]))
        options = [[n >> k & 1 for k in range(b - a)] for n in range(1 << (b - a))]
        assert np.isclose(value(got[a:b].tolist()), max(map(value, options)))
