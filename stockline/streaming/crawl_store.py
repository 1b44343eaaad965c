"""A crawl store whose small files are merged while the crawl goes on.

Appends and merges write their rows to a folder of their own, which nobody reads
yet. One file in the log then makes these rows visible and, after a merge, takes
the merged ones out of sight. So readers and appends at work during a merge, or
a stop in its middle, neither lose nor double a row. Replaced files stay for
readers that still need them; nothing here deletes any. One merge may be at work
at a time.

The log has one entry for each make, year and write. Like the file list that
Spark itself keeps, the visible entries pass the driver, so that only their
folders are read.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stockline.functions.joins import null_safe_anti_join
from stockline.operators.crawl import ITEM_COLUMNS, clean_items
from stockline.schema import CATALOG_ITEMS

log = logging.getLogger(__name__)

#: Merged files hold up to about so many bytes.
TARGET_BYTES = 128 << 20

LOG_SCHEMA = "make string, year int, build string, appended boolean, items bigint, files bigint, bytes bigint, replaced array<string>"
STORED_SCHEMA = "model string, engine string, category string, subcategory string, part_number string, description string, build string, make string, year int"


def _entries(spark: SparkSession, store_dir: str) -> DataFrame:
    """The log; empty before the first append."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{store_dir}/log")
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def _visible(entries: DataFrame) -> DataFrame:
    """Entries that no merge has replaced."""
    gone = entries.select("make", "year", F.explode("replaced").alias("build"))
    return null_safe_anti_join(entries, gone, ["make", "year", "build"])


def _folder_name(make: object, year: object, build: object) -> str:
    return "/".join("" if value is None else str(value) for value in (build, make, year))


def _read(spark: SparkSession, store_dir: str, entries: list[Row]) -> DataFrame:
    """Stored rows of some entries, with their `build`."""
    if not entries:
        return spark.createDataFrame([], STORED_SCHEMA)
    # All three are partition columns, so this filter only picks folders.
    name = F.concat_ws("/", "build", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("make", "year")])
    return spark.read.schema(STORED_SCHEMA).parquet(f"{store_dir}/data").where(name.isin([_folder_name(e.make, e.year, e.build) for e in entries]))


def _write(rows: DataFrame, store_dir: str) -> tuple[str, DataFrame]:
    """Write rows to a new folder; returns its name and the written rows, files and bytes by make and year."""
    build = uuid.uuid4().hex[:12]
    path = f"{store_dir}/data/build={build}"
    rows.select(ITEM_COLUMNS).write.partitionBy("make", "year").parquet(path)
    written = rows.sparkSession.read.option("basePath", f"{store_dir}/data").schema(STORED_SCHEMA).parquet(path)
    files = written.groupBy("make", "year", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).count()
    return build, files.groupBy("make", "year").agg(
        F.sum("count").alias("items"), F.count("*").alias("files"), F.sum("size").cast("bigint").alias("bytes"))


def _make_visible(entries: DataFrame, store_dir: str) -> None:
    """Add entries to the log, as one file that appears whole or not at all."""
    names = [part.split()[0] for part in LOG_SCHEMA.split(", ")]
    entries.select(names).coalesce(1).write.mode("append").parquet(f"{store_dir}/log")


def append_items(items: DataFrame, store_dir: str) -> None:
    """Add the distinct clean items that the store does not hold yet. Repeating an append changes nothing."""
    spark = items.sparkSession
    new = clean_items(items).distinct()
    touched = new.select("make", "year").distinct()
    held = _visible(_entries(spark, store_dir)).alias("e").join(
        touched.alias("t"), F.expr("e.make <=> t.make and e.year <=> t.year"), "left_semi").collect()
    # Rebalanced, an append adds one file per make and year (more only where it brings very many items).
    missing = null_safe_anti_join(new, _read(spark, store_dir, held), ITEM_COLUMNS).hint("rebalance", "make", "year")
    build, written = _write(missing, store_dir)
    _make_visible(written.select("*", F.lit(build).alias("build"), F.lit(True).alias("appended"), F.expr("cast(array() as array<string>)").alias("replaced")), store_dir)


def merge_small_files(spark: SparkSession, store_dir: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge what appends have left behind; returns the number of makes and years that changed.

    Writes of `target_bytes` or more stay as they are, so a large make and year
    isn't written again for every append. Without new appends nothing changes.
    """
    small = _visible(_entries(spark, store_dir)).where((F.col("bytes") < target_bytes) & F.col("make").isNotNull() & F.col("year").isNotNull())
    plan = (small.groupBy("make", "year")
            .agg(F.collect_list("build").alias("replaced"), F.sum("files").alias("files"), F.bool_or("appended").alias("new"),
                 F.ceil(F.sum("bytes") / target_bytes).cast("int").alias("slots"))
            .where("files > 1 and new").collect())
    if not plan:
        return 0
    merged = spark.createDataFrame([(p.make, p.year, p.slots, p.replaced) for p in plan], "make string, year int, slots int, replaced array<string>")
    old = _read(spark, store_dir, [Row(make=p.make, year=p.year, build=b) for p in plan for b in p.replaced])
    slot = F.pmod(F.xxhash64(*ITEM_COLUMNS), F.col("slots"))
    rows = old.join(merged.select("make", "year", "slots"), ["make", "year"]).withColumn("slot", slot)
    build, written = _write(rows.repartition("make", "year", "slot"), store_dir)
    _make_visible(written.join(merged.drop("slots"), ["make", "year"]).select(
        "*", F.lit(build).alias("build"), F.lit(False).alias("appended")), store_dir)
    log.info("merged the files of %d makes and years under %s", len(plan), store_dir)
    return len(plan)


def read_items(spark: SparkSession, store_dir: str) -> DataFrame:
    """All stored items, once each."""
    return _read(spark, store_dir, _visible(_entries(spark, store_dir)).collect()).select(ITEM_COLUMNS)


def file_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """By make and year: stored items, files that appends wrote, and files that readers see now."""
    entries = _entries(spark, store_dir)
    written = entries.where("appended").groupBy("make", "year").agg(F.sum("files").alias("files_written"))
    seen = _read(spark, store_dir, _visible(entries).collect()).select("make", "year", F.input_file_name().alias("file"))
    now = seen.groupBy("make", "year").agg(F.count("*").alias("items"), F.count_distinct("file").alias("files_left"))
    return now.join(written, ["make", "year"]).select("make", "year", "items", "files_written", "files_left")


def ingest_and_merge(spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, merge_every: int = 5,
                     files_per_append: int = 1) -> DataFrame:
    """Append the crawl files not yet processed, merging after every `merge_every` appends and at the end.

    An append takes up to `files_per_append` of the files that wait.

    A restart goes on after the last append. Returns the stored items.
    """

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        append_items(batch, store_dir)
        if (epoch_id + 1) % merge_every == 0:
            merge_small_files(spark, store_dir)

    stream = spark.readStream.schema(CATALOG_ITEMS).option("maxFilesPerTrigger", files_per_append).parquet(landing_dir)
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    merge_small_files(spark, store_dir)
    return read_items(spark, store_dir)
