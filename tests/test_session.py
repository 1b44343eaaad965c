"""Session settings that the inventory stages rely on."""

from stockline.plans.inventory import InventoryRun


def test_row_code_stays_compilable(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key, None)
    try:
        for own, expected in ((None, "8000"), ("9000", "9000")):
            spark.conf.unset(key) if own is None else spark.conf.set(key, own)
            InventoryRun(spark, "tables", "work")
            assert spark.conf.get(key) == expected
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
