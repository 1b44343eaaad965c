"""Thin out a large table before a join, with a filter of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the filter; as many rows are broadcast at most.
WORDS = 1 << 19


def likely_members(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose `key` is among the keys of `wanted`, and a few others.

    A Bloom filter with one hash: each wanted key sets a bit of a table whose
    size doesn't grow with the data, so it can always be broadcast. An exact
    join must follow; it then shuffles the rows that stay instead of all.
    """
    place, bit = F.expr(f"pmod(xxhash64({key}), {WORDS})"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({key}, 1), 64) as int))")
    words = wanted.select(place.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (rows.withColumn("_word", place).join(F.broadcast(words), "_word")
            .where(F.col("_bits").bitwiseAND(bit) != 0).select(rows.columns))
