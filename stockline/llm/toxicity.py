"""Toxicity scores from many weak voters.

Voters are insult words, shouting and abuse patterns, and words and word
beginnings that labelled toxic texts hold far more often than others. A
generative label model estimates, for each voter, how often it fires on toxic
and on clean texts, and how much voters repeat each other. How far the given
labels can be trusted is measured against the voters, so a label that most of
them contradict is turned round. The posterior labels train a linear classifier
on all words, which scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.llm.labelled_sample import labelled_texts
from stockline.llm.text_arrays import LETTER_WORDS, LOWER, mix, small_batches, text_bytes, word_hashes
from stockline.sources.tables import read_table

#: Texts to learn from for each label, and the most characters of such a text.
TEXTS_PER_LABEL = 4000
LEARN_CHARS = 20_000
BUCKETS = 1 << 18
MOST_VOTERS = 400
#: Standard errors by which a word's log odds must differ from 0 to count.
CERTAIN = 4.0
#: L2 penalty and step size of the linear classifier.
PENALTY = 1e-5
STEP = 20.0

#: Common English insults.
INSULTS = ("clown", "creep", "disgusting", "dumb", "fool", "garbage", "idiot", "jerk", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "ugly", "worthless")
#: Ways of attacking a reader.
ATTACKS = (r"\byou(?:'re| are) (?:an? )?(?:such )?(?:an? )?(?:" + "|".join(INSULTS) + r")\b",
           r"\bshut (?:the \w+ )?up\b", r"\bgo to hell\b", r"\bi hate (?:you|them|those)\b",
           r"\b(?:" + "|".join(INSULTS) + r")\W+(?:" + "|".join(INSULTS) + r")\b")


@dataclass(frozen=True)
class ToxicityModel:
    """A weight for each bucket of words and word beginnings, and a constant."""

    weights: np.ndarray
    bias: float


def _buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of its first four letters, and each text's first word."""
    hashes, begins, first = word_hashes(data, offsets, LETTER_WORDS)
    letters = np.r_[np.where(LETTER_WORDS > 0, LOWER, 0)[data], np.zeros(3, np.uint8)].astype(np.uint64)
    stem = letters[begins]
    for k in range(1, 4):
        stem = np.where((stem >> np.uint64(8 * k - 8)) > 0, stem | letters[begins + k] << np.uint64(8 * k), stem)
    top = np.uint64(64 - BUCKETS.bit_length() + 2)
    return (hashes >> top).astype(np.int64), (mix(stem + np.uint64(99)) >> top).astype(np.int64) + BUCKETS // 2, first


def _insult_buckets() -> np.ndarray:
    data, offsets = text_bytes(pa.array(INSULTS))
    return _buckets(data, offsets)[0]


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Probability that each text is toxic, by a generative model of its votes.

    `votes` has a row for each text and a column for each voter: 1 if it fires,
    0 if it abstains. That all voters are silent is a vote as well. A voter's
    weight is divided by how much it repeats others within a class. The given
    labels only start the estimate. After that they are one more voter, whose
    error rates come from what the other voters say without it.
    """
    votes = np.c_[votes, ~votes.any(1)].astype(np.float64)
    labels = labels.astype(np.int64)
    given = np.stack([1 - labels, labels], 1)
    posterior = np.where(labels > 0, 0.9, 0.1)
    for _ in range(rounds):
        classes = np.stack([1 - posterior, posterior])
        size = classes.sum(1)[:, None]
        fires = (classes @ votes + 0.5) / (size + 1)
        spread = votes - classes.T @ fires
        covariance = spread.T @ spread / len(votes)
        deviation = np.sqrt(np.diag(covariance)) + 1e-9
        repeats = np.clip(covariance / deviation / deviation[:, None], 0, 1).sum(0)
        heard = np.log(size[1, 0] / size[0, 0]) + votes @ (np.log(fires[1] / fires[0]) / np.maximum(repeats, 1))
        alone = 1 / (1 + np.exp(-np.clip(heard, -30, 30)))
        said = np.stack([1 - alone, alone]) @ given + 0.5
        said /= said.sum(1, keepdims=True)
        score = heard + np.log(said[1] / said[0])[labels]
        posterior = np.clip(1 / (1 + np.exp(-np.clip(score, -30, 30))), 0.001, 0.999)
    return posterior


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL, rounds: int = 200) -> ToxicityModel:
    """Train on texts of `docs` with the `toxic` (0 or 1) that `labels` gives them.

    Without texts of both labels, insults alone make a text toxic.
    """
    sample = labelled_texts(docs, labels.where("toxic in (0, 1)"), "toxic", per_label, LEARN_CHARS)
    weights = np.zeros(BUCKETS, np.float64)
    if len({r.toxic for r in sample}) < 2:
        weights[_insult_buckets()] = 20
        return ToxicityModel(weights, -2.0)
    labels = np.array([r.toxic for r in sample])
    data, offsets = text_bytes(pa.array([r.text for r in sample]))
    words, stems, first = _buckets(data, offsets)
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sample)), sizes)
    pairs, count = np.unique(np.r_[text, text] * BUCKETS + np.r_[words, stems], return_counts=True)
    text, bucket = pairs // BUCKETS, pairs % BUCKETS
    held = np.stack([np.bincount(bucket[labels[text] == k], minlength=BUCKETS) for k in (0, 1)]) + 0.5
    ratio = np.log(held[1] / (labels == 1).sum()) - np.log(held[0] / (labels == 0).sum())
    certain = ratio / np.sqrt((1 / held).sum(0))
    voters = np.argsort(-certain)[:MOST_VOTERS]
    voters = np.unique(np.r_[voters[certain[voters] > CERTAIN], _insult_buckets()])
    column = np.full(BUCKETS, -1)
    column[voters] = np.arange(len(voters))
    votes = np.zeros((len(sample), len(voters) + len(ATTACKS)), np.int8)
    fired = column[bucket] >= 0
    votes[text[fired], column[bucket[fired]]] = 1
    for k, pattern in enumerate(ATTACKS):
        find = re.compile(pattern, re.IGNORECASE).search
        votes[:, len(voters) + k] = [find(r.text) is not None for r in sample]
    target = label_posteriors(votes, labels)
    value = count / np.sqrt(np.maximum(sizes, 1))[text]
    # Words whose share differs between the classes by chance only get no weight.
    telling = np.abs(certain) > CERTAIN
    balance = np.where(target > 0.5, 0.5 / max(target.mean(), 1e-3), 0.5 / max(1 - target.mean(), 1e-3))
    bias, speed, bias_speed = 0.0, np.zeros(BUCKETS), 0.0
    for _ in range(rounds):
        score = np.bincount(text, weights[bucket] * value, len(sample)) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) / len(sample)
        slope = np.bincount(bucket, error[text] * value, BUCKETS) * telling + PENALTY * weights
        speed, bias_speed = 0.9 * speed - STEP * slope, 0.9 * bias_speed - error.sum()
        weights, bias = weights + speed, bias + bias_speed
    return ToxicityModel(weights, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score (0 to 1, higher is likelier toxic) of each text of `docs`.

    `docs` needs `doc_id` and `text`. Returns `doc_id`, `score` and `predicted`
    (1 from a score of 0.5), one row for each input row. A null text and one
    without words get the score of an empty text.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words, stems, first = _buckets(*text_bytes(batch.column("text")))
            sums = np.r_[0, np.cumsum(model.weights[words] + model.weights[stems])]
            total = (sums[first[1:]] - sums[first[:-1]]) / np.sqrt(np.maximum(np.diff(first), 1)) + model.bias
            result = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(result), pa.array((result >= 0.5).astype(np.int32))],
                names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of `documents`; a fifth of the labels is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
