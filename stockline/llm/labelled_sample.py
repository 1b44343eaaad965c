"""A bounded sample of labelled texts to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int, most_chars: int) -> list[Row]:
    """About `per_label` rows (label, text) at most for each value of `label`.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `label`. Rows are
    drawn from `labels` first, so the join broadcasts no more than the sample.
    Null labels, empty texts and those of more than `most_chars` are left out.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    counts = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    drawn = known.sampleBy(label, {k: min(1.0, per_label / n) for k, n in counts.items()}, seed=7)
    return (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .where(F.length("text").between(1, most_chars)).select(label, "text").collect())
