"""N-gram Jaccard join: which documents are near copies of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.llm.near_copies import similar_groups, sketches, tune_bands
from stockline.llm.signature_tree import similar_links
from stockline.session import new_workspace
from stockline.sources.tables import materialize, read_table

#: Chance that a pair exactly at the threshold meets in no bucket.
MISS = 1e-8


def join_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Link documents whose distinct 5-word shingles overlap by `percent` or more.

    `docs` needs the columns `doc_id` (unique, not null) and `text`; others are
    ignored. Returns one row for each document: `doc_id`, `n_shingles` and
    `component_id`, the smallest doc_id reachable by links. Words are compared
    with A-Z lower-cased. A text of one to four words is its own single shingle.
    A null text or one without words has no shingles and links with nothing.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    bands = tune_bands(percent, MISS)
    sketched = materialize(sketches(texts, bands), new_workspace(docs.sparkSession, "sketches"))
    return similar_groups(texts, sketched, similar_links, percent).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, that of the smallest doc_id; all columns as they were."""
    dropped = join_near_copies(docs, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy component of every row of `documents`."""
    return join_near_copies(read_table(spark, tables_dir, "documents"))
