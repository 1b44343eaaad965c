import hashlib
import uuid

from pyspark.sql import functions as F

from stockline.functions.text import parse_money, salted_sha256, sentence_case, squeeze_ws, title_case, uuid5_dns


def _one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_money(spark):
    values = ["1,234", "1,234,567", "1,2,3,4", "20 000,50", None, " 8.00 ", "$9.99", "N/A", "", "-3.50", "12.",
              "1,234.50", " 7.25\t"]
    expected = [1234.0, 1234567.0, None, None, None, 8.0, None, None, None, -3.5, None, 1234.5, 7.25]
    assert _one_col(spark, values, parse_money) == expected


def test_squeeze_ws_unicode(spark):
    # made-up text with a no-break space, tab and newline
    got = _one_col(spark, ["  Foo \t Bar \n", None, "x"], squeeze_ws)
    assert got == ["Foo Bar", None, "x"]


def test_title_and_sentence_case(spark):
    vals = ["cr-v", "TORV8", "grand vista", "o'neil 2.0l", None]
    assert _one_col(spark, vals, title_case) == [v.title() if v else None for v in vals]
    vals = ["mount HOUSING", "x", None]
    assert _one_col(spark, vals, sentence_case) == [v.capitalize() if v else None for v in vals]


def test_uuid5_matches_python(spark):
    names = ["honda", "bmw parts direct", "zellman trim", "ü-brand", None]
    got = _one_col(spark, names, uuid5_dns)
    assert got[0] == "b8361376-d413-5956-b2d9-56cd33241c42"
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) if n else None for n in names]


def test_salted_sha256(spark):
    df = spark.createDataFrame([("a08b", "12a-0001-b1"), ("a08b", None)], "salt string, v string")
    got = [r[0] for r in df.select(salted_sha256(F.col("salt"), F.col("v"))).collect()]
    assert got == [hashlib.sha256(b"a08b12a-0001-b1").hexdigest(), None]
