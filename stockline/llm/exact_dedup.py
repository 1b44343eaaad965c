"""Exact deduplication of documents, with Spark SQL functions only.

Copies are combined in three steps, and every step compares the whole text: the
rows of one input task first, then groups salted by task, then the salts'
winners. A text that fills a third of the table so reaches the last step as a
few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.sources.tables import read_table

SALTS = 16


def find_exact_copies(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """Group documents whose texts are equal up to runs of ASCII white space.

    `docs` needs `doc_id` and `text`; other columns are ignored. A null text
    counts as empty. Returns one row for each input row: `doc_id`, `keep_id`
    (smallest doc_id of the group), `group_size`, `kept` and `text_sha256`, the
    SHA-256 of the normalised text. Rows that repeat a doc_id with the same text
    count as copies and share one verdict.
    """
    content = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    texts = docs.select("doc_id", content.alias("content")).withColumn("digest", F.unhex(F.sha2("content", 256)))
    groups = (texts.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "salt", "content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("rows"))
              .groupBy("digest", "content").agg(F.min("keep_id").alias("keep_id"), F.sum("rows").alias("rows")))
    # Most texts have no copy; only groups of two or more are looked up.
    copied = groups.where("rows > 1").select("digest", "keep_id", "rows")
    found = texts.select("doc_id", "digest").join(copied, "digest", "left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("rows", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, all columns as they were. `doc_id` must be unique: rows that share one stay or go together."""
    dropped = find_exact_copies(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-copy group of every row of `documents`."""
    return find_exact_copies(read_table(spark, tables_dir, "documents"))
