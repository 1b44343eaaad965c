"""Demand forecast by boosted trees, with an exact share of every feature.

Each round fits one MLlib regression tree to the Newton step of the Tweedie
deviance: the step is the target and the curvature the weight, so a leaf's mean
is its best step and the tree's splits are those that lower the deviance most.
Trees add up to the logarithm of expected sales.

A forecast is explained by Shapley values. A leaf depends on no more features
than its tree is deep, so its contributions for every combination of fulfilled
and unfulfilled conditions are tabulated once, and rows only look them up.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.operators.learn import DEMAND_FEATURES, KEY, DemandModel, demand_training_rows
from stockline.operators.model_reports import regression_metrics
from stockline.sources.tables import materialize

#: Rounds between two written copies of the running scores, so that no plan grows with the number of trees.
ROUNDS_A_STAGE = 8


@dataclass(frozen=True)
class BoostSettings:
    """`power` is the variance power of the Tweedie distribution; no leaf moves a score by more than `rate` times `longest_step`."""

    trees: int = 40
    depth: int = 4
    rate: float = 0.15
    bins: int = 32
    least_rows: int = 10
    power: float = 1.88
    longest_step: float = 3.0


@dataclass(frozen=True)
class Leaf:
    """A leaf's value, and for each feature on its path the range (low, high] and the share of training rows that took that path."""

    value: float
    conditions: dict[str, tuple[float, float, float]]


@dataclass(frozen=True)
class BoostedTrees:
    """The logarithm of a forecast is `start` plus the value of every leaf whose conditions hold."""

    features: list[str]
    start: float
    leaves: list[Leaf]

    @cached_property
    def width(self) -> int:
        return max([1, *(len(leaf.conditions) for leaf in self.leaves)])

    @property
    def base_value(self) -> float:
        """The mean logarithm when no feature is known."""
        return self.start + sum(leaf.value * math.prod(share for *_, share in leaf.conditions.values()) for leaf in self.leaves)

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Feature, low and high of each leaf's conditions, and its contributions by which of them hold.

        Leaves with fewer conditions than the widest are filled up with ones that always hold.
        """
        size = len(self.leaves), self.width
        feature, low, high = np.zeros(size, np.int64), np.full(size, -np.inf), np.full(size, np.inf)
        parts = np.zeros((size[0], 2 ** self.width, self.width))
        for row, leaf in enumerate(self.leaves):
            count, free = len(leaf.conditions), 2 ** self.width - 2 ** len(leaf.conditions)
            for k, (name, (below, above, _)) in enumerate(leaf.conditions.items()):
                feature[row, k], low[row, k], high[row, k] = self.features.index(name), below, above
            for holds in range(2 ** count):
                parts[row, holds + free, :count] = leaf_contributions(
                    leaf.value, [holds >> k & 1 for k in range(count)], [share for *_, share in leaf.conditions.values()])
        return feature, low, high, parts

    def explain(self, rows: np.ndarray) -> np.ndarray:
        """One column for each feature's contribution and a last one for the logarithm of the forecast."""
        feature, low, high, parts = self.tables
        to_feature = np.eye(len(self.features))[feature.ravel()]
        found = np.empty((len(rows), len(self.features) + 1))
        for start in range(0, len(rows), 512):
            value = rows[start:start + 512][:, feature]
            holds = ((value > low) & (value <= high)) @ (1 << np.arange(self.width))
            found[start:start + 512, :-1] = parts[np.arange(len(parts)), holds].reshape(len(value), -1) @ to_feature
        found[:, -1] = found[:, :-1].sum(1) + self.base_value
        return found


def leaf_contributions(value: float, holds: list[int], shares: list[float]) -> list[float]:
    """Shapley value of each condition of a leaf: an unknown condition holds for its share of rows."""
    found, count = [], len(holds)
    for k in range(count):
        others, total = [j for j in range(count) if j != k], 0.0
        for size in range(count):
            weight = math.factorial(size) * math.factorial(count - size - 1) / math.factorial(count)
            for known in combinations(others, size):
                total += weight * math.prod(holds[j] if j in known else shares[j] for j in others)
        found.append(value * total * (holds[k] - shares[k]))
    return found


def newton_step(label: Column, score: Column, power: float) -> tuple[Column, Column]:
    """Best step and curvature of half the Tweedie deviance at the logarithm `score`."""
    seen, expected = label * F.exp(score * (1 - power)), F.exp(score * (2 - power))
    bend = (power - 1) * seen + (2 - power) * expected
    return (seen - expected) / bend, bend


def _read_leaves(root, features: list[str], counts: dict[int, int], scale) -> list[Leaf]:
    """Leaves of a fitted tree from left to right; `counts` has the training rows of each."""
    order: list = []

    def visit(node, path: tuple) -> int:
        """Rows below `node`. Each split on the way is noted as [feature, low, high, rows on this side, rows at the split]."""
        if node.subtreeDepth() == 0:
            rows = counts.get(len(order), 0)
            order.append((scale(node.prediction()), path))
            return rows
        name, border = features[node.split().featureIndex()], node.split().threshold()
        sides = [[name, -math.inf, border, 0, 0], [name, border, math.inf, 0, 0]]
        below = [visit(child, (*path, side)) for child, side in zip((node.leftChild(), node.rightChild()), sides, strict=True)]
        for side, rows in zip(sides, below, strict=True):
            side[3:] = rows, sum(below)
        return sum(below)

    visit(root, ())
    leaves = []
    for value, path in order:
        conditions: dict[str, tuple[float, float, float]] = {}
        for name, low, high, rows, whole in path:
            before = conditions.get(name, (-math.inf, math.inf, 1.0))
            conditions[name] = max(low, before[0]), min(high, before[1]), before[2] * rows / max(1, whole)
        leaves.append(Leaf(value, conditions))
    return leaves


def fit_boosted_trees(rows: DataFrame, features: list[str], path: str, settings: BoostSettings = BoostSettings()) -> BoostedTrees:
    """Boost trees on the columns `features` and `label` (not negative, not null) of `rows`.

    Running scores are written under `path`. Without any sales there is nothing to
    learn: the forecast is then next to 0 for every row.
    """
    mean = rows.agg(F.avg("label")).first()[0] or 0.0
    start, leaves = math.log(max(mean, 1e-6)), []
    if mean <= 0:
        return BoostedTrees(features, start, leaves)
    current = VectorAssembler(inputCols=features, outputCol="features").transform(rows).select("features", "label", F.lit(start).alias("score"))
    step, bend = newton_step(F.col("label"), F.col("score"), settings.power)

    def scale(value: float) -> float:
        return settings.rate * max(-settings.longest_step, min(settings.longest_step, value))

    for first in range(0, settings.trees, ROUNDS_A_STAGE):
        current, roots = materialize(current, f"{path}/scores-{first}"), []
        for number in range(first, min(first + ROUNDS_A_STAGE, settings.trees)):
            tree = DecisionTreeRegressor(labelCol="step", weightCol="bend", predictionCol="_move", leafCol=f"leaf{number}", maxDepth=settings.depth,
                                         maxBins=settings.bins, minInstancesPerNode=settings.least_rows, seed=1).fit(
                current.select("features", step.alias("step"), bend.alias("bend")))
            roots.append((number, tree._java_obj.rootNode()))
            move = F.least(F.greatest("_move", F.lit(-settings.longest_step)), F.lit(settings.longest_step))
            current = tree.transform(current).withColumn("score", F.col("score") + settings.rate * move).drop("_move")
        current = materialize(current, f"{path}/leaves-{first}")
        reached = F.explode(F.array(*[F.struct(F.lit(n).alias("tree"), F.col(f"leaf{n}").cast("int").alias("leaf")) for n, _ in roots]))
        counts: dict[int, dict[int, int]] = {}
        for r in current.select(reached.alias("at")).groupBy("at.tree", "at.leaf").count().collect():
            counts.setdefault(r["tree"], {})[r["leaf"]] = r["count"]
        for number, root in roots:
            leaves += _read_leaves(root, features, counts.get(number, {}), scale)
        current = current.select("features", "label", "score")
    return BoostedTrees(features, start, leaves)


def save_boosted_trees(spark: SparkSession, model: BoostedTrees, settings: BoostSettings, path: str) -> None:
    text = json.dumps({"features": model.features, "settings": asdict(settings), "start": model.start, "leaves": [asdict(x) for x in model.leaves]})
    spark.createDataFrame([(text,)], "details string").coalesce(1).write.mode("overwrite").text(path)


def load_boosted_trees(spark: SparkSession, path: str) -> BoostedTrees:
    saved = json.loads(spark.read.text(path).first()[0])
    leaves = [Leaf(x["value"], {k: tuple(v) for k, v in x["conditions"].items()}) for x in saved["leaves"]]
    return BoostedTrees(saved["features"], saved["start"], leaves)


def explain_forecasts(rows: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `predicted`, `base_value` and `attributions`, an array with every feature's part in log(predicted).

    `rows` has the model's features, none of them null.
    """

    @F.pandas_udf("array<double>")
    def explain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(model.explain(np.stack(batch.to_numpy())))) if len(batch) else pd.Series([], dtype=object)

    found = rows.withColumn("_found", explain(F.array(*[F.col(c).cast("double") for c in model.features])))
    parts = F.array(*[F.struct(F.lit(name).alias("feature"), F.col("_found")[model.features.index(name)].alias("attribution"))
                      for name in sorted(model.features)])
    return found.select(*rows.columns, F.exp(F.col("_found")[len(model.features)]).alias("predicted"),
                        F.lit(model.base_value).alias("base_value"), parts.alias("attributions"))


def forecast_demand(features: DataFrame, linear: DemandModel, path: str, settings: BoostSettings = BoostSettings()) -> DataFrame:
    """12-month sales of every eligible part by boosted trees, beside the linear model's forecast.

    Both learn from the same training rows. The fitted trees are saved under
    `path/model` and the held-out errors of both models under `path/comparison`.
    """
    known = linear.predictions.select(*KEY, "split", F.col("actual").alias("label"), F.col("predicted").alias("linear_predicted"))
    rows = materialize(demand_training_rows(features).select(*KEY, *DEMAND_FEATURES).join(known, KEY), f"{path}/rows")
    model = fit_boosted_trees(rows.where("split = 'train'"), list(DEMAND_FEATURES), f"{path}/rounds", settings)
    save_boosted_trees(features.sparkSession, model, settings, f"{path}/model")
    found = explain_forecasts(rows, model).select(
        *KEY, "split", F.col("label").alias("actual"), "linear_predicted", "predicted", "base_value", "attributions")
    found = materialize(found, f"{path}/forecasts")
    held = found.where("split = 'test'")
    errors = [regression_metrics(held.select("actual", F.col(column).alias("predicted"))).withColumn("model", F.lit(name))
              for name, column in (("linear", "linear_predicted"), ("boosted", "predicted"))]
    materialize(errors[0].unionByName(errors[1]), f"{path}/comparison")
    return found
