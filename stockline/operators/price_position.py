"""Price levels per dealer and part category, from stored summaries that can be merged.

A summary holds at most about a thousand prices of one dealer and category, each
with the number of parts it stands for. Quantiles over any set of dealers follow
from their summaries alone, without another look at the parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockline.operators.reports import first_word
from stockline.sources.tables import materialize

#: A summary is exact up to this many parts; beyond, no position is off by more than this part of them.
POINTS = 1000
QUANTILES = {"median_price": 0.5, "p75_price": 0.75}


def summarise_prices(parts: DataFrame, points: int = POINTS) -> DataFrame:
    """One summary for each dealer_id and category of `parts` (dealer_id, description, price).

    Parts without a category (first word of the description) or price are left
    out. Equal prices are counted first. Neighbouring prices that begin within
    the same `points`-th part of a dealer's parts are then represented by the
    highest of them.
    """
    group = ["dealer_id", "category"]
    priced = parts.select("dealer_id", first_word(F.col("description")).alias("category"), "price").where("category is not null and price is not null")
    counts = priced.groupBy(*group, "price").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*group).orderBy("price")) - F.col("n")
    place = F.floor(before * points / F.sum("n").over(Window.partitionBy(*group)))
    kept = counts.withColumn("_place", place).groupBy(*group, "_place").agg(F.max("price").alias("price"), F.sum("n").alias("n"))
    return kept.groupBy(*group).agg(F.sum("n").alias("parts"), F.sort_array(F.collect_list(F.struct("price", "n"))).alias("prices"))


def merged_quantiles(summaries: DataFrame, group: list[str]) -> DataFrame:
    """Number of parts and QUANTILES for each `group` of summaries."""
    prices = summaries.select(*group, F.inline("prices")).groupBy(*group, "price").agg(F.sum("n").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("price"))
    placed = prices.withColumn("_upto", upto).withColumn("_all", F.sum("n").over(Window.partitionBy(*group)))
    return placed.groupBy(*group).agg(F.sum("n").alias("parts"), *[
        F.min(F.when(F.col("_upto") >= F.ceil(F.col("_all") * share), F.col("price"))).alias(name) for name, share in QUANTILES.items()])


def price_position(parts: DataFrame, path: str) -> DataFrame:
    """Each dealer's price level per category beside that of all dealers; summaries are stored under `path`."""
    summaries = materialize(summarise_prices(parts), path)
    everywhere = merged_quantiles(summaries, ["category"])
    everywhere = everywhere.select("category", *[F.col(c).alias(f"all_{c}") for c in everywhere.columns if c != "category"])
    return merged_quantiles(summaries, ["dealer_id", "category"]).join(everywhere, "category").select(
        "dealer_id", "category", "parts", "all_parts", *QUANTILES, *[f"all_{name}" for name in QUANTILES])
