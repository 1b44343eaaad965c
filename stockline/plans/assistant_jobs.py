"""Assistant and model-report jobs; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.operators import assistant, model_reports
from stockline.operators.boosted_demand import forecast_demand
from stockline.operators.learn import DEMAND_FEATURES, RISK_FEATURES
from stockline.operators.scoring import demand_attribution as attribution_rows
from stockline.operators.star import STAR_COLUMNS
from stockline.operators.vector_index import build_index, search_index
from stockline.plans.inventory_jobs import inventory_run
from stockline.session import new_workspace
from stockline.sources.tables import materialize, read_table

KEY = ["dealer_id", "part_number"]

TABLE_DESCRIPTIONS = {
    "parts": "One row per dealer part: description, supplier, price and unit cost.",
    "inventory": "Stock on hand, reorder point, safety stock, oversold units and stock status per part.",
    "part_metrics": "Return on investment, demand, obsolescence risk, inventory days and seasonality per part.",
    "temporal_metrics": "Months without sale, sales trend and volatility, days of supply and turnover per part.",
    "supplier_orders": "Units ordered and special orders this year per part.",
    "sales": "Units sold per part and month over the active months.",
    "update_times": "When each published table was last refreshed.",
}


# ---- assistant -----------------------------------------------------------------

def copilot_sql_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assistant.extract_sql(read_table(spark, tables_dir, "copilot_log"))


def question_text_normalisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "copilot_log")
    return log.select("log_id", assistant.normalise_question(F.col("question")).alias("question_clean"))


def _assistant_views(run) -> dict[str, DataFrame]:
    """Tables that answers may read: star tables, summaries, and ``parts`` with all per-part columns."""
    tables = dict(run.star)
    wide = tables["parts"]
    for name in ["inventory", "part_metrics", "temporal_metrics", "supplier_orders"]:
        wide = wide.join(tables[name], KEY, "left")
    tables["parts"] = materialize(wide, new_workspace(run.spark, "assistant-parts"))
    return tables | assistant.summary_views(run.with_status(), run.as_of.month)


def copilot_answer_execution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows returned by each extracted statement, run read-only over the published tables."""
    run = inventory_run(spark, tables_dir)
    extracted = assistant.extract_sql(read_table(spark, tables_dir, "copilot_log"))
    return assistant.execute_answers(spark, extracted, _assistant_views(run), new_workspace(spark, "answers"))


def catalogue_introspection(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    keys = {name: KEY for name in STAR_COLUMNS}
    keys["sales"] = KEY + ["year", "month"]
    keys["update_times"] = ["table_name"]
    return assistant.introspect(run.star, keys, TABLE_DESCRIPTIONS)


def table_description_retrieval(spark: SparkSession, tables_dir: str, query_ids: int = 3, k: int = 3) -> DataFrame:
    """Three most similar stored vectors for each query vector (vec_id below ``query_ids``)."""
    vectors = read_table(spark, tables_dir, "embeddings")
    queries = [(r["vec_id"], list(r["embedding"])) for r in
               vectors.filter(F.col("vec_id") < query_ids).select("vec_id", "embedding").collect()]
    return assistant.nearest_descriptions(vectors, queries, k)


def batch_description_retrieval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most similar stored vectors for every stored vector, through an index that stays in the work folder."""
    vectors, folder = read_table(spark, tables_dir, "embeddings"), new_workspace(spark, "vector-index")
    build_index(vectors, folder)
    return search_index(vectors.select(F.col("vec_id").alias("query_id"), "embedding"), folder)


# ---- model training and reports --------------------------------------------------

def demand_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_run(spark, tables_dir).demand_model.predictions


def demand_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return attribution_rows(run.features, run.demand_model)


def boosted_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """12-month sales by boosted trees, with every feature's part, beside the linear model's forecast."""
    run = inventory_run(spark, tables_dir)
    return forecast_demand(run.features, run.demand_model, run.path("models/boosted_demand"))


def regression_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = inventory_run(spark, tables_dir).demand_model.predictions
    return model_reports.regression_metrics(preds.filter(F.col("split") == "test"))


def feature_scaling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = inventory_run(spark, tables_dir).features.filter(F.col("months_no_sale") < 12)
    return model_reports.scaling_stats(features, DEMAND_FEATURES)


def yeo_johnson_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from stockline.functions.stats import fit_yeo_johnson

    return fit_yeo_johnson(inventory_run(spark, tables_dir).demand, ["dealer_id"], "attribution_total")


def obsolescence_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory_run(spark, tables_dir).risk_model.predictions


def classification_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = inventory_run(spark, tables_dir).risk_model.predictions
    return model_reports.classification_metrics(preds.filter(F.col("split") == "test"))


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = inventory_run(spark, tables_dir).risk_model.predictions
    return model_reports.calibration_curve(preds.filter(F.col("split") == "test"))


def feature_vif_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = inventory_run(spark, tables_dir).features.filter(F.col("months_no_sale") < 12)
    return model_reports.variance_inflation(features, RISK_FEATURES)


def feature_importance_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = inventory_run(spark, tables_dir).risk_model
    return model_reports.importance_table(spark, model.importances)


def _risk_rows(run) -> DataFrame:
    return run.spark.read.parquet(f"{run.risk_model.path}/rows")


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return model_reports.learning_curve(run.risk_model, _risk_rows(run))


def hyperparameter_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = inventory_run(spark, tables_dir)
    return model_reports.hyperparameter_search(_risk_rows(run))


# What the obsolescence model could learn from.
OBSOLESCENCE_CANDIDATES = [
    "price", "special_orders_ytd", "total_cost", "twelve_m_days_supply", "three_m_days_supply", "one_m_days_supply",
    "turnover", "three_m_turnover", "sell_through_rate", "days_of_inventory_outstanding", "order_to_sales_ratio",
    "sales_trend", "recent_sales_trend", "seasonality_strength", "consistency", "anomaly_score", "recurrence_score"]


def obsolescence_feature_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each candidate feature, and which of them a model should keep."""
    run = inventory_run(spark, tables_dir)
    return model_reports.select_features(run.features, OBSOLESCENCE_CANDIDATES, new_workspace(spark, "feature-selection"))


def _price_predictions(run) -> DataFrame:
    cached = getattr(run, "_price_predictions", None)
    if cached is None:
        cached = model_reports.train_price_model(run.features, run.path("models/price"))
        run._price_predictions = cached
    return cached


def price_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _price_predictions(inventory_run(spark, tables_dir)).select(*KEY, "split", "price", "predicted_price")


def price_gap_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_reports.price_gap_outliers(_price_predictions(inventory_run(spark, tables_dir)))
