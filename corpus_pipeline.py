"""Clean a document table and pack it into training sequences.

Each stage takes the documents that the one before it kept. Between stages they
are written as Parquet to the session's shared checkpoint folder and read again,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.llm.exact_dedup import drop_exact_copies
from stockline.llm.language import drop_rejected, learn_languages
from stockline.llm.ngram_join import drop_near_copies
from stockline.llm.packing import pack_documents
from stockline.llm.paragraph_dedup import drop_repeated_passages
from stockline.llm.word_tokens import read_tokenizer, tokenizer_path
from stockline.session import new_workspace
from stockline.sources.tables import materialize, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those in no language that the table's labels name."""
    return drop_rejected(docs, learn_languages(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts that are equal up to white space, keep the one with the smallest doc_id."""
    return drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by a shingle similarity of 0.8 or more, keep the one with the smallest doc_id."""
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove paragraphs and runs of words that repeat earlier ones."""
    cut = drop_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the remaining texts, cut into full training sequences."""
    return pack_documents(docs, read_tokenizer(tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", keep_one_exact_copy),
    ("near_copies", keep_one_near_copy),
    ("passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed sequences of `documents` after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), new_workspace(spark, name))
    return STAGES[-1][1](spark, docs, tables_dir)
