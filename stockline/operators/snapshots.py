"""The same extract seen at an earlier date, and how demand scores moved since."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.schema import active_cols

KEY = ["dealer_id", "part_number"]


def lines_as_seen(lines: DataFrame, earlier: dt.date, as_of: dt.date) -> DataFrame:
    """Typed lines of `as_of` without the sales of the months after `earlier`.

    The reported months without sale fall by the months between; stock, money and orders stay.
    """
    later = active_cols(as_of)[len(active_cols(earlier)):]
    months = F.col("months_no_sale") - len(later)
    return lines.withColumns({c: F.lit(0).cast(lines.schema[c].dataType) for c in later} | {
        "months_no_sale": months.cast(lines.schema["months_no_sale"].dataType)})


def demand_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per dealer, mean demand before and after and its changes, over the parts that both snapshots hold.

    Both need dealer_id, part_number, months_no_sale and demand.
    """
    old, new = (side.select(*KEY, F.col("demand").alias(f"demand_{name}"), F.col("months_no_sale").alias(f"months_{name}"))
                for side, name in ((before, "before"), (after, "after")))
    change = F.col("demand_after") - F.col("demand_before")
    lapsed = (F.col("months_before") < 12) & (F.col("months_after") >= 12)
    means = old.join(new, KEY).groupBy("dealer_id").agg(
        F.count("*").alias("parts"), F.avg("demand_before").alias("demand_before"), F.avg("demand_after").alias("demand_after"),
        F.avg(F.abs(change)).alias("mean_abs_change"), F.count_if(lapsed).alias("lapsed_parts"))
    return means.select("dealer_id", "parts", "demand_before", "demand_after", change.alias("demand_change"), "mean_abs_change", "lapsed_parts")
