"""Model training on the feature table with Spark MLlib.

* Demand: Tweedie GLM (variance power 1.88, log link) on min-max scaled
  features, predicting 12-month sales of parts sold within the last year.
* Obsolescence: class-weighted gradient-boosted trees on four turnover and
  trend features; calibration (isotonic, sigmoid or none) chosen by
  validation AUC, calibrators fitted on out-of-fold training predictions.

Splits are fixed by a hash of (dealer_id, part_number).  Split thresholds are
approximate quantiles of that hash (per label when stratified), so split
shares are exact up to the quantile accuracy instead of only in expectation.
Fitted models and their settings are saved under the given folder.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import MinMaxScaler, QuantileDiscretizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockline.functions.stats import hash_fraction
from stockline.session import new_workspace
from stockline.sources.tables import materialize

KEY = ["dealer_id", "part_number"]

DEMAND_FEATURES = [
    "margin", "quantity_ordered_ytd", "cost_per_unit", "total_cost", "gross_profit", "seasonality_strength",
    "anomaly_score", "recurrence_score", "twelve_m_days_supply", "one_m_days_supply", "sell_through_rate",
    "sales_trend",
]
RISK_FEATURES = ["turnover", "three_m_turnover", "days_of_inventory_outstanding", "sales_trend"]

DEMAND_PARAMS = {"family": "tweedie", "variancePower": 1.88, "linkPower": 0.0, "maxIter": 50, "regParam": 0.01}
RISK_PARAMS = {"maxIter": 40, "maxDepth": 4, "stepSize": 0.1, "seed": 42, "minInstancesPerNode": 5}

#: Up to so many rows, MLlib's trees take their borders from every row; larger tables are counted (``tree_rows``).
COUNT_FROM = 10_000


def _write_details(spark, path: str, details: dict) -> None:
    spark.createDataFrame([(json.dumps(details, sort_keys=True),)], "details string").coalesce(1).write.mode(
        "overwrite").text(path)


def assign_split(df: DataFrame, fractions: list[tuple[str, float]], strata: str | None = None,
                 salt: str = "split") -> DataFrame:
    """Add ``split`` by cumulative shares of a key hash, per stratum when given.

    The cut points are approximate quantiles of the hash (one aggregation,
    a handful of numbers per stratum), so each split holds its share of every
    stratum to within the quantile accuracy.
    """
    u = hash_fraction(F.lit(salt), *KEY)
    with_u = df.withColumn("_u", u)
    cuts = []
    total = 0.0
    for _, share in fractions[:-1]:
        total += share
        cuts.append(total)
    q = F.percentile_approx("_u", cuts, 100000).alias("q")
    if strata is None:
        rows = {None: with_u.agg(q).first()["q"]}
    else:
        rows = {r[strata]: r["q"] for r in with_u.groupBy(strata).agg(q).collect()}
    expr = None
    for stratum, qs in rows.items():
        cond_base = F.lit(True) if strata is None else (F.col(strata) == F.lit(stratum))
        branch = None
        for (name, _), cut in zip(fractions[:-1], qs):
            branch = (F.when(F.col("_u") < cut, F.lit(name)) if branch is None
                      else branch.when(F.col("_u") < cut, F.lit(name)))
        branch = branch.otherwise(F.lit(fractions[-1][0])) if branch is not None else F.lit(fractions[-1][0])
        expr = F.when(cond_base, branch) if expr is None else expr.when(cond_base, branch)
    return with_u.withColumn("split", expr).drop("_u")


# ---------------------------------------------------------------------------
# Demand regression
# ---------------------------------------------------------------------------
@dataclass
class DemandModel:
    path: str
    pipeline: PipelineModel
    features: list[str]
    mins: list[float]
    maxs: list[float]
    coefficients: list[float]
    intercept: float
    train_means: list[float]
    predictions: DataFrame = field(repr=False)

    def scaled(self, name: str) -> Column:
        j = self.features.index(name)
        lo, hi = self.mins[j], self.maxs[j]
        if hi > lo:
            return (F.col(name) - F.lit(lo)) / F.lit(hi - lo)
        return F.when(F.col(name).isNotNull(), F.lit(0.5))

    def attributions(self) -> dict[str, Column]:
        """Per feature: coefficient x (scaled value - training mean), on the log scale.

        A null feature is taken at its training mean and contributes 0.
        """
        out = {}
        for j, name in enumerate(self.features):
            mean = F.lit(self.train_means[j])
            out[name] = F.lit(self.coefficients[j]) * (F.coalesce(self.scaled(name), mean) - mean)
        return out

    @property
    def base_value(self) -> float:
        return self.intercept + sum(b * m for b, m in zip(self.coefficients, self.train_means))


def demand_training_rows(features: DataFrame) -> DataFrame:
    eligible = features.filter(F.col("months_no_sale") < 12)
    for name in DEMAND_FEATURES:
        eligible = eligible.filter(F.col(name).isNotNull())
    return eligible


def train_demand_model(features: DataFrame, path: str) -> DemandModel:
    """Fit the demand GLM on 70 % of eligible parts and keep held-out predictions."""
    spark = features.sparkSession
    rows = assign_split(demand_training_rows(features), [("train", 0.7), ("test", 0.3)], salt="demand")
    rows = materialize(rows.select(*KEY, "split", F.col("rolling_12m_sales").cast("double").alias("label"), *DEMAND_FEATURES), f"{path}/rows")
    train = rows.filter(F.col("split") == "train")
    scaling = Pipeline(stages=[
        VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="raw_features"),
        MinMaxScaler(inputCol="raw_features", outputCol="features"),
    ]).fit(train)
    # The fit passes over its rows up to 50 times; kept, they are read and scaled once.
    scaled = scaling.transform(train).select("label", "features").persist()
    regression = GeneralizedLinearRegression(labelCol="label", featuresCol="features", predictionCol="prediction",
                                             **DEMAND_PARAMS).fit(scaled)
    scaled.unpersist()
    pipeline = PipelineModel([*scaling.stages, regression])
    pipeline.write().overwrite().save(f"{path}/pipeline")
    scaler, glm = pipeline.stages[1], pipeline.stages[2]
    mins = [float(v) for v in scaler.originalMin.toArray()]
    maxs = [float(v) for v in scaler.originalMax.toArray()]
    raw_means = train.agg(*[F.avg(c).alias(c) for c in DEMAND_FEATURES]).first()
    train_means = [
        (float(raw_means[c]) - lo) / (hi - lo) if hi > lo else 0.5
        for c, lo, hi in zip(DEMAND_FEATURES, mins, maxs)
    ]
    coefficients = [float(v) for v in glm.coefficients.toArray()]
    _write_details(spark, f"{path}/details", {"model": "GeneralizedLinearRegression", "params": DEMAND_PARAMS,
                                                "features": DEMAND_FEATURES, "target": "rolling_12m_sales",
                                                "feature_min": mins, "feature_max": maxs,
                                                "coefficients": coefficients, "intercept": float(glm.intercept),
                                                "train_means": train_means})
    predictions = materialize(
        pipeline.transform(rows).select(*KEY, "split", F.col("label").alias("actual"),
                                        F.col("prediction").alias("predicted")),
        f"{path}/predictions",
    )
    return DemandModel(path, pipeline, list(DEMAND_FEATURES), mins, maxs, coefficients, float(glm.intercept),
                       train_means, predictions)


def _read_details(spark, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/details").first()[0])


def load_demand_model(spark, path: str) -> DemandModel:
    """The demand model saved by ``train_demand_model`` under ``path``."""
    d = _read_details(spark, path)
    return DemandModel(path, PipelineModel.load(f"{path}/pipeline"), d["features"], d["feature_min"],
                       d["feature_max"], d["coefficients"], d["intercept"], d["train_means"],
                       spark.read.parquet(f"{path}/predictions"))


# ---------------------------------------------------------------------------
# Obsolescence classification
# ---------------------------------------------------------------------------
def _p1(col: str) -> Column:
    return vector_to_array(F.col(col)).getItem(1)


@dataclass
class RiskModel:
    path: str
    classifier: PipelineModel
    method: str
    calibrator: object
    validation_auc: dict
    importances: list[tuple[str, float]]
    predictions: DataFrame = field(repr=False)

    def raw_probability(self, df: DataFrame) -> DataFrame:
        return self.classifier.transform(df).select(*df.columns, _p1("_gbt_probability").alias("_raw_prob"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``: calibrated chance of becoming obsolete."""
        raw = self.raw_probability(df)
        return _apply_calibration(raw, self.method, self.calibrator)


def _logit_vector(df: DataFrame) -> DataFrame:
    p = F.least(F.greatest(F.col("_raw_prob"), F.lit(1e-6)), F.lit(1 - 1e-6))
    return VectorAssembler(inputCols=["_logit"], outputCol="_logit_vec").transform(
        df.withColumn("_logit", F.log(p / (F.lit(1.0) - p))))


def _apply_calibration(df: DataFrame, method: str, calibrator) -> DataFrame:
    if method == "isotonic":
        out = calibrator.transform(df).withColumnRenamed("_iso_prob", "probability")
    elif method == "sigmoid":
        out = calibrator.transform(_logit_vector(df)).withColumn("probability", _p1("_lr_probability")).drop(
            "_logit", "_logit_vec", "_lr_probability", "_lr_raw", "_lr_prediction")
    else:
        out = df.withColumn("probability", F.col("_raw_prob"))
    clipped = F.least(F.greatest(F.col("probability"), F.lit(0.0)), F.lit(1.0))
    return out.withColumn("probability", clipped)


def _gbt() -> GBTClassifier:
    gbt = GBTClassifier(featuresCol="_risk_features", labelCol="label", weightCol="_w",
                        predictionCol="_gbt_prediction", **RISK_PARAMS)
    return gbt.setProbabilityCol("_gbt_probability").setRawPredictionCol("_gbt_raw")


@dataclass
class TreeRows:
    """Input of boosted trees: ``rows`` with a feature vector, weight ``_w`` and number of parts ``_n``.

    ``shape`` makes the vector from the feature columns; ``settings`` go with these rows.
    """

    shape: PipelineModel
    rows: DataFrame = field(repr=False)
    settings: dict

    def fit(self, rows: DataFrame, **settings) -> GBTClassificationModel:
        """A classifier trained on some of the rows."""
        return _gbt().setParams(**self.settings, **settings).fit(rows)


def tree_rows(rows: DataFrame, features: list[str], by: list[str], count_from: int = COUNT_FROM) -> TreeRows:
    """Training rows for boosted trees on ``features``, with ``by`` (the label among them).

    Trees only see which of 32 bins a value lies in. Parts with equal bins and
    equal ``by`` are therefore one row that weighs as much as all of them, so the
    many passes of a fit don't grow with the number of parts.
    """
    columns = features
    stages, settings = [], {}
    total = rows.count()
    if total > count_from:
        columns = [f"_bin_{c}" for c in features]
        bins = QuantileDiscretizer(inputCols=features, outputCols=columns, numBuckets=32, handleInvalid="keep").fit(rows)
        stages.append(bins)
        counted = bins.transform(rows).groupBy(*by, *columns).agg(F.sum("_w").alias("_w"), F.count("*").cast("double").alias("_n"))
        rows = materialize(counted, new_workspace(rows.sparkSession, "tree-rows"))
        rows = rows.coalesce(1 + rows.count() // 100_000)
        # A row may now stand for many parts, so the least size of a node is one of weight.
        settings = {"minInstancesPerNode": 1, "minWeightFractionPerNode": min(0.4, RISK_PARAMS["minInstancesPerNode"] / total)}
    else:
        rows = rows.withColumn("_n", F.lit(1.0))
    stages.append(VectorAssembler(inputCols=columns, outputCol="_risk_features", handleInvalid="keep"))
    shape = PipelineModel(stages)
    return TreeRows(shape, stages[-1].transform(rows), settings)


def obsolescence_rows(features: DataFrame) -> DataFrame:
    eligible = features.filter(F.col("months_no_sale") < 12)
    return eligible.withColumn("label", (F.col("months_no_sale") >= 6).cast("int"))


def balanced(rows: DataFrame) -> DataFrame:
    """Add ``_w``, a weight under which both labels count the same."""
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = float(sum(counts.values()))
    weight = F.lit(1.0)
    for lab, n in counts.items():
        weight = F.when(F.col("label") == lab, F.lit(total / (len(counts) * n))).otherwise(weight)
    return rows.withColumn("_w", weight)


def train_obsolescence_model(features: DataFrame, path: str, folds: int = 3) -> RiskModel:
    """Fit the class-weighted classifier and choose its calibration by validation AUC."""
    spark = features.sparkSession
    rows = assign_split(obsolescence_rows(features),
                        [("train", 0.70), ("validation", 0.15), ("test", 0.15)], strata="label", salt="risk")
    rows = balanced(rows).withColumn("_fold", F.floor(hash_fraction(F.lit("fold"), *KEY) * folds))
    rows = materialize(rows.select(*KEY, "label", "split", "_w", "_fold", *RISK_FEATURES), f"{path}/rows")
    data = tree_rows(rows.filter(F.col("split") == "train"), RISK_FEATURES, ["label", "_fold"])
    train = data.rows

    # Out-of-fold probabilities on the training rows (for fitting the calibrators) and the final
    # classifier; the fits are independent, so they run as concurrent Spark jobs.
    subsets = [train.filter(F.col("_fold") != f) for f in range(folds)] + [train]
    with ThreadPoolExecutor(max_workers=len(subsets)) as pool:
        fitted = list(pool.map(data.fit, subsets))
    classifier = PipelineModel([*data.shape.stages, fitted[-1]])
    oof_parts = [fitted[f].transform(train.filter(F.col("_fold") == f)) for f in range(folds)]
    oof = oof_parts[0]
    for part in oof_parts[1:]:
        oof = oof.unionByName(part)
    oof = materialize(oof.select("label", "_n", _p1("_gbt_probability").alias("_raw_prob")), f"{path}/oof")

    # Equal scores count once, with their mean label and number: the same fit from far fewer rows.
    scores = oof.groupBy("_raw_prob").agg((F.sum(F.col("label") * F.col("_n")) / F.sum("_n")).alias("label"), F.sum("_n").alias("_n"))
    isotonic = IsotonicRegression(featuresCol="_raw_prob", labelCol="label", weightCol="_n", predictionCol="_iso_prob").fit(scores)
    sigmoid = LogisticRegression(featuresCol="_logit_vec", labelCol="label", weightCol="_n", probabilityCol="_lr_probability",
                                 rawPredictionCol="_lr_raw", predictionCol="_lr_prediction").fit(_logit_vector(oof))

    base = RiskModel(path, classifier, "none", None, {}, [], None)
    validation = materialize(base.raw_probability(rows.filter(F.col("split") == "validation")),
                             f"{path}/validation")
    calibrators = {"isotonic": isotonic, "sigmoid": sigmoid, "none": None}
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                              metricName="areaUnderROC", numBins=0)
    aucs = {}
    for method, cal in calibrators.items():
        scored = _apply_calibration(validation, method, cal).withColumn("label", F.col("label").cast("double"))
        aucs[method] = float(evaluator.evaluate(scored))
    method = max(aucs, key=lambda m: (aucs[m], -list(calibrators).index(m)))
    chosen = calibrators[method]

    classifier.write().overwrite().save(f"{path}/classifier")
    if chosen is not None:
        chosen.write().overwrite().save(f"{path}/calibrator_{method}")
    importances = list(zip(RISK_FEATURES, [float(v) for v in fitted[-1].featureImportances.toArray()]))
    _write_details(spark, f"{path}/details", {"model": "GBTClassifier", "params": RISK_PARAMS,
                                                "features": RISK_FEATURES, "calibration": method,
                                                "validation_auc": aucs, "importances": importances})
    model = RiskModel(path, classifier, method, chosen, aucs, importances, None)
    predictions = model.score(rows).select(*KEY, "split", F.col("label").cast("int").alias("label"),
                                           "probability")
    model.predictions = materialize(predictions, f"{path}/predictions")
    return model


def load_risk_model(spark, path: str) -> RiskModel:
    """The obsolescence classifier and calibrator saved by ``train_obsolescence_model``."""
    from pyspark.ml.classification import LogisticRegressionModel
    from pyspark.ml.regression import IsotonicRegressionModel

    d = _read_details(spark, path)
    method = d["calibration"]
    loaders = {"isotonic": IsotonicRegressionModel, "sigmoid": LogisticRegressionModel}
    calibrator = loaders[method].load(f"{path}/calibrator_{method}") if method in loaders else None
    return RiskModel(path, PipelineModel.load(f"{path}/classifier"), method, calibrator,
                     d["validation_auc"], [tuple(x) for x in d["importances"]],
                     spark.read.parquet(f"{path}/predictions"))
