"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its hashed byte 3-grams and 4-grams, and
a linear softmax reads the language from that mean. Both are trained together by
stochastic gradient descent on a bounded sample. As the model is linear after
the mean, embeddings and softmax weights are multiplied once, and a task only
adds up one number for each n-gram and language.

A softmax is sure of itself even on a language that it has never seen. Rejection
therefore asks how usual the text's n-grams are in the language it was given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.llm.text_arrays import LOWER, small_batches, text_bytes
from stockline.sources.tables import read_table

#: Texts to learn from for each language, and the most characters of such a text.
TEXTS_PER_LANGUAGE = 1500
LEARN_CHARS = 20_000
#: Share of right texts that rejection may cost.
LOSS = 0.002
BUCKETS = 1 << 16
DIMENSIONS = 16
UNKNOWN = "und"

_LETTERS = np.zeros(256, np.uint32)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS = _LETTERS[LOWER]
_ASCII_LETTER = (_LETTERS > 0) & (np.arange(256) < 128)


@dataclass(frozen=True)
class LanguageModel:
    """`weights` and `usual` have a row for each language and a column for each n-gram.

    `usual` is the logarithm of how much more common an n-gram is in the language
    than by chance. A text whose mean is below `border` is rejected.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    usual: np.ndarray
    border: float


def _ngrams(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bucket of the 3-gram and the 4-gram at each byte, one row for each length.

    Bucket 0 marks what doesn't count: n-grams that would reach past the text's
    end and those that begin in white space or signs and go on so.
    """
    letters = np.r_[_LETTERS[data], np.zeros(3, np.uint32)]
    size = len(data)
    three = letters[:size] | letters[1:size + 1] << 8 | letters[2:size + 2] << 16
    rows = np.empty((2, size), np.uint32)
    for row, gram, length in ((rows[0], three, 3), (rows[1], three | letters[3:size + 3] << 24, 4)):
        np.right_shift(gram * np.uint32(0x9E3779B1 + 2 * length), 16, out=row)
        row[(gram & 0xFFFF) == 0] = 0
        for back in range(1, length):
            row[np.maximum(ends - back, 0)] = 0
    return rows


def _learning_sample(labelled: DataFrame, per_language: int) -> list:
    """At most about `per_language` texts of each language."""
    rows = labelled.where(f"lang is not null and length(text) between 1 and {LEARN_CHARS}")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, per_language / n) for lang, n in counts.items()}
    return rows.select("lang", "text").sampleBy("lang", shares, seed=11).collect() if shares else []


def learn_languages(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, rounds: int = 4) -> LanguageModel:
    """Train on the columns `text` and `lang`; rows with a null in either are left out.

    A tenth of the sample is held back to calibrate: a temperature makes scores
    match how often they are right. For rejection each of these texts is measured
    against its own language and, as if that were unknown, against the nearest
    other one; the border lies half way between, or lower if it would cost more
    than LOSS of the texts.
    """
    sample = _learning_sample(labelled, per_language)
    languages = tuple(sorted({r.lang for r in sample}))
    if not sample:
        nothing = np.zeros((0, 2 * BUCKETS), np.float32)
        return LanguageModel((), nothing, np.zeros(0, np.float32), nothing, 0.0)
    rng = np.random.default_rng(5)
    examples = []
    for row in sample:
        data = np.frombuffer(row.text.encode("utf-8", "replace"), np.uint8)
        grams = _ngrams(data, np.array([len(data)]))
        grams[1, grams[1] > 0] += BUCKETS
        at, count = np.unique(grams[grams > 0], return_counts=True)
        if len(at):
            examples.append((at, (count / count.sum()).astype(np.float32), languages.index(row.lang)))
    rng.shuffle(examples)
    held, learn = examples[:len(examples) // 10], examples[len(examples) // 10:]
    vectors = rng.uniform(-0.5, 0.5, (2 * BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    softmax, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps = rounds * len(learn)
    for step in range(steps):
        at, share, language = learn[step % len(learn)]
        rate = np.float32(2 * (1 - step / steps))
        mean = share @ vectors[at]
        error = _softmax(mean @ softmax + bias)
        error[language] -= 1
        back = softmax @ error
        softmax -= rate * np.outer(mean, error)
        bias -= rate * np.float32(0.01) * error
        vectors[at] -= (rate * len(at) ** 0.5) * share[:, None] * back
    weights = (vectors @ softmax).T.copy()
    usual = _usual_ngrams(learn, len(languages))
    border = 0.0
    if held:
        logits = np.array([weights[:, at] @ share + bias for at, share, _ in held])
        right = np.array([language for _, _, language in held])
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(right)), right] + 1e-9).mean() for t in np.geomspace(0.1, 10, 41)}
        temperature = np.float32(min(loss, key=loss.get))
        weights, bias = weights / temperature, bias / temperature
        near = np.array([usual[:, at] @ share for at, share, _ in held])
        own = near[np.arange(len(right)), right]
        near[np.arange(len(right)), right] = -np.inf
        other = np.median(near.max(1)) if len(languages) > 1 else 0.0
        border = float(min(np.quantile(own, LOSS), (np.median(own) + other) / 2))
    return LanguageModel(languages, weights, bias, usual, border)


def _usual_ngrams(examples: list, languages: int) -> np.ndarray:
    """How much commoner than by chance each n-gram is in each language (logarithm); every text weighs the same."""
    held = np.full((languages, 2 * BUCKETS), 0.0005)
    for at, share, language in examples:
        held[language, at] += share
    of_length = held.reshape(languages, 2, BUCKETS)
    return np.log(BUCKETS * of_length / of_length.sum(2, keepdims=True)).reshape(held.shape).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _means(tables: list[np.ndarray], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean over each text's n-grams of what each of `tables` has for them; 0 for texts without any."""
    sums = np.zeros((len(offsets) - 1, len(tables)), np.float64)
    counts = np.zeros(len(offsets) - 1)
    step = 1 << 20
    for start in range(0, len(data), step):
        piece = data[start:start + step + 3]
        inside = np.clip(offsets - start, 0, min(step, len(data) - start))
        texts = np.flatnonzero(np.diff(inside))
        first = inside[texts]
        # A cut between pieces is no end of text: the next three bytes are there.
        ends = offsets[1:][(offsets[1:] > start) & (offsets[1:] <= start + len(piece))] - start
        for part, grams in enumerate(_ngrams(piece, ends)[:, :inside[-1]]):
            counts[texts] += np.add.reduceat((grams > 0).astype(np.int64), first)
            for k, row in enumerate(tables):
                table = row[part * BUCKETS:(part + 1) * BUCKETS].copy()
                table[0] = 0
                sums[texts, k] += np.add.reduceat(table[grams], first, dtype=np.float64)
    return sums / np.maximum(counts, 1)[:, None]


def _identify(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of each text's language (the number of languages for none), score, whether accepted."""
    data, offsets = text_bytes(texts)
    letters = np.r_[0, np.cumsum(_ASCII_LETTER[data])]
    known = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~known).tolist():
        known[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
    count = len(model.languages)
    best, score, accepted = np.full(len(known), count), np.zeros(len(known)), np.zeros(len(known), bool)
    if count and len(known):
        means = _means([*model.weights, *model.usual], data, offsets)
        scores = _softmax(means[:, :count] + model.bias)
        found = scores.argmax(1)
        best[known], score[known] = found[known], scores.max(1)[known]
        accepted = known & (means[np.arange(len(known)), count + found] > model.border)
    return best, score, accepted


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of each text of `docs` (columns `doc_id`, `text`).

    Returns `doc_id`, `lang_pred`, `score` (0 to 1) and `accepted`, one row for
    each input row. A text that is null or has no letter is `und`, scored 0 and
    rejected, as is any text if the model has seen no language. Texts in a
    language that the model hasn't seen are rejected too, under the name of the
    nearest one, and so are those of one or two letters.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in small_batches(batches):
            best, score, accepted = _identify(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(accepted)],
                names=["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model accepts, all columns as they were."""

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(_identify(batch.column("text"), model)[2]))

    return docs.mapInArrow(accepted, docs.schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of `documents`; a quarter of them is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
