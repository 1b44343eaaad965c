"""A dealer and a part number holding a third of all lines: results still equal the SQL statements."""

import os

import duckdb
import numpy as np
from pyspark.sql import functions as F

from stockline.operators.clean import clean_extract
from stockline.operators.ingest import ingest_lines
from stockline.operators.metrics import feature_table
from stockline.plans import inventory_sql as sql
from stockline.sources.tables import read_table


def test_hot_dealer_and_part(spark, data_dir, scratch):
    base = read_table(spark, os.path.join(data_dir, "sf0.01"), "stock_extract")
    n = base.count()
    # Made-up skew: every third line is moved to dealer 7 under one part number.
    hot = base.withColumn("dealer_id", F.when(F.col("line_no") % 3 == 0, F.lit(7)).otherwise(F.col("dealer_id"))) \
        .withColumn("part_number", F.when((F.col("line_no") % 3 == 0) & F.col("part_number").isNotNull()
                                          & ~F.col("part_number").startswith("Parts"), F.lit("HX-1"))
                    .otherwise(F.col("part_number")))
    path = os.path.join(scratch, "stock_extract.parquet")
    hot.coalesce(1).write.parquet(path)
    table = spark.read.parquet(path)
    assert table.filter(F.col("part_number") == "HX-1").count() > n // 4

    cleaned = clean_extract(ingest_lines(table)).toPandas()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW stock_extract AS SELECT * FROM read_parquet('{path}/*.parquet')")
    expected = con.execute(sql.CLEANED_SQL).df()
    key = ["dealer_id", "part_number"]
    cleaned = cleaned.sort_values(key).reset_index(drop=True)
    expected = expected.sort_values(key).reset_index(drop=True)
    assert len(cleaned) == len(expected)
    for c in ["quantity", "negative_on_hand", "months_no_sale", "sales_aug", "first_line_no"]:
        assert (cleaned[c].values == expected[c].values).all(), c
    assert np.allclose(cleaned.price.values, expected.price.values, equal_nan=True)
    hot_row = cleaned[(cleaned.dealer_id == 7) & (cleaned.part_number == "hx-1")]
    assert len(hot_row) == len(expected[(expected.dealer_id == 7) & (expected.part_number == "hx-1")]) == 1

    feats = feature_table(spark.createDataFrame(cleaned)).toPandas()
    assert len(feats) == len(cleaned)
