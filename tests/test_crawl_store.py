"""Merging a crawl store's small files: no row is lost or doubled, whatever happens meanwhile."""

import pytest

from stockline.operators.crawl import ITEM_COLUMNS, clean_items
from stockline.schema import CATALOG_ITEMS
from stockline.sources.tables import read_table
from stockline.streaming import crawl_store
from stockline.streaming.crawl_store import append_items, file_report, ingest_and_merge, merge_small_files, read_items


def crawled(spark, numbers, make="Halden", year=2019):
    """Made-up crawl items, one for each number."""
    rows = [(1, None, make, year, "M1", "2.0L", 7, "Brakes", "Pads", 9, "u", f" p{n} ", f"pad {n}") for n in numbers]
    return spark.createDataFrame(rows, CATALOG_ITEMS).repartition(3)


def stored(spark, store):
    return sorted(r.part_number for r in read_items(spark, store).collect())


def files(spark, store):
    return {(r.make, r.year): (r["items"], r.files_written >= r.files_left, r.files_left) for r in file_report(spark, store).collect()}


def test_appends_and_merges(spark, scratch):
    append_items(crawled(spark, range(30)), scratch)
    append_items(crawled(spark, range(20, 50)), scratch)
    append_items(crawled(spark, [1], make="Istra & Co/2", year=2001), scratch)
    rows = sorted(f"p{n}" for n in [*range(50), 1])
    assert stored(spark, scratch) == rows and files(spark, scratch)["Halden", 2019][2] > 1
    reader = read_items(spark, scratch)
    assert merge_small_files(spark, scratch) == 1
    assert files(spark, scratch) == {("Halden", 2019): (50, True, 1), ("Istra & Co/2", 2001): (1, True, 1)}
    assert stored(spark, scratch) == rows == sorted(r.part_number for r in reader.collect())
    assert merge_small_files(spark, scratch) == 0
    append_items(crawled(spark, range(50)), scratch)
    assert merge_small_files(spark, scratch) == 0 and stored(spark, scratch) == rows


def test_stop_in_the_middle_of_a_merge_or_append(spark, scratch, monkeypatch):
    append_items(crawled(spark, range(5)), scratch)
    append_items(crawled(spark, range(9)), scratch)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(crawl_store, "_make_visible", stop)
        with pytest.raises(InterruptedError):
            merge_small_files(spark, scratch)
        with pytest.raises(InterruptedError):
            append_items(crawled(spark, range(12)), scratch)
    assert len(stored(spark, scratch)) == 9
    append_items(crawled(spark, range(12)), scratch)
    merge_small_files(spark, scratch)
    assert files(spark, scratch) == {("Halden", 2019): (12, True, 1)}


def test_append_during_a_merge(spark, scratch, monkeypatch):
    append_items(crawled(spark, range(5)), scratch)
    append_items(crawled(spark, range(9)), scratch)
    publish = crawl_store._make_visible

    def append_first(entries, store):
        monkeypatch.setattr(crawl_store, "_make_visible", publish)
        append_items(crawled(spark, range(5, 15)), store)
        publish(entries, store)

    monkeypatch.setattr(crawl_store, "_make_visible", append_first)
    assert merge_small_files(spark, scratch) == 1
    assert len(stored(spark, scratch)) == 15
    merge_small_files(spark, scratch)
    assert files(spark, scratch) == {("Halden", 2019): (15, True, 1)}


def test_large_writes_are_left_alone(spark, scratch):
    append_items(crawled(spark, range(400)), scratch)
    append_items(crawled(spark, range(400, 402)), scratch)
    append_items(crawled(spark, range(402, 404)), scratch)
    large = max(r.bytes for r in spark.read.parquet(f"{scratch}/log").collect())
    assert merge_small_files(spark, scratch, target_bytes=large) == 1
    assert files(spark, scratch) == {("Halden", 2019): (404, True, 2)}
    assert merge_small_files(spark, scratch, target_bytes=large) == 0


def test_crawl_with_merges_equals_the_whole_table(spark, data_dir, scratch):
    items = read_table(spark, f"{data_dir}/sf0.001", "catalog_items")
    items.repartition("batch_id").write.partitionBy("batch_id").parquet(f"{scratch}/landing")
    args = (spark, f"{scratch}/landing/batch_id=*", f"{scratch}/store", f"{scratch}/checkpoint")
    ingest_and_merge(*args, merge_every=2)
    got = sorted(map(str, ingest_and_merge(*args, merge_every=2).collect()))
    assert got == sorted(map(str, clean_items(items).distinct().select(ITEM_COLUMNS).collect()))
    assert {left for _, _, left in files(spark, f"{scratch}/store").values()} == {1}


def test_waiting_crawl_files_share_an_append(spark, scratch):
    for k in range(6):
        crawled(spark, range(5 * k, 5 * k + 8)).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    ingest_and_merge(spark, f"{scratch}/landing", f"{scratch}/store", f"{scratch}/checkpoint", files_per_append=3)
    report = file_report(spark, f"{scratch}/store").collect()
    assert [(r["items"], r.files_written, r.files_left) for r in report] == [(33, 2, 1)]
