"""Readers for the input tables, always with an explicit schema (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockline.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its declared schema.

    Tables without a declared schema are read as stored (Parquet carries its own).
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a stage to shared storage and continue from the written copy.

    This cuts the lineage (a lost executor does not recompute earlier stages)
    and lets later jobs reuse the stage without recomputing it.
    """
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)
