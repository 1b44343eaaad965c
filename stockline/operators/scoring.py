"""Demand and obsolescence-risk scores for every part of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.functions.joins import attach_small
from stockline.functions.stats import fit_yeo_johnson, normal_cdf, yeo_johnson
from stockline.operators.learn import RISK_FEATURES, DemandModel, RiskModel

KEY = ["dealer_id", "part_number"]


def missing_features(df: DataFrame, features: list[str]) -> list[str]:
    return [c for c in features if c not in df.columns]


def feature_null_counts(df: DataFrame, features: list[str]) -> DataFrame:
    """Null count per model feature, in one aggregation (for the scoring warning)."""
    return df.agg(*[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in features])


def demand_attribution(features: DataFrame, model: DemandModel) -> DataFrame:
    """One row per part and model feature: its contribution to the log prediction."""
    rows = features
    for name in model.features:
        rows = rows.filter(F.col(name).isNotNull())
    contrib = model.attributions()
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), c.alias("attribution")) for n, c in contrib.items()])
    return rows.select(*KEY, F.explode(pairs).alias("a")).select(*KEY, "a.feature", "a.attribution")


def attribution_total(model: DemandModel):
    """Sum of absolute feature contributions (null features contribute 0), as a column expression."""
    total = None
    for c in model.attributions().values():
        total = F.abs(c) if total is None else total + F.abs(c)
    return total


def with_demand(features: DataFrame, model: DemandModel) -> DataFrame:
    """Feature rows plus attribution_total and demand.

    Per dealer: Yeo-Johnson transform with the fitted lambda, standardise with
    mean and population deviation, normal CDF; 0 after a year unsold.  The
    per-dealer fit is one small table attached by a size-checked join, so the
    feature rows are never shuffled.
    """
    missing = missing_features(features, model.features)
    if missing:
        raise ValueError(f"demand features missing from the feature table: {missing}")
    totals = features.withColumn("attribution_total", attribution_total(model))
    fit = fit_yeo_johnson(totals, ["dealer_id"], "attribution_total")
    joined = attach_small(totals, fit, ["dealer_id"])
    y = yeo_johnson(F.col("attribution_total"), F.col("lambda"))
    std = F.col("std_transformed")
    z = F.when(std > 0, (y - F.col("mean_transformed")) / std).otherwise(F.lit(0.0))
    demand = F.when(F.col("months_no_sale") >= 12, F.lit(0.0)).otherwise(normal_cdf(z))
    return joined.withColumn("demand", demand).drop("lambda", "mean_transformed", "std_transformed")


def demand_scores(features: DataFrame, model: DemandModel) -> DataFrame:
    """dealer_id, part_number, months_no_sale, attribution_total, demand for every feature row."""
    return with_demand(features, model).select(*KEY, "months_no_sale", "attribution_total", "demand")


def with_risk(df: DataFrame, model: RiskModel) -> DataFrame:
    """Rows plus obsolescence_risk: the calibrated probability, or 1.0 a year or more unsold (or unknown).

    Scoring is a row-wise model transform, so no join is needed.
    """
    missing = missing_features(df, RISK_FEATURES)
    if missing:
        raise ValueError(f"risk features missing from the feature table: {missing}")
    months = F.col("months_no_sale")
    scored = model.score(df)
    risk = F.when(months < 12, F.col("probability")).otherwise(F.lit(1.0))
    return scored.withColumn("obsolescence_risk", risk).drop("probability", "_raw_prob")


def obsolescence_risk(features: DataFrame, model: RiskModel) -> DataFrame:
    """dealer_id, part_number, months_no_sale, obsolescence_risk for every feature row."""
    return with_risk(features.select(*KEY, "months_no_sale", *RISK_FEATURES), model).select(
        *KEY, "months_no_sale", "obsolescence_risk")
