"""The inventory build as one staged run.

``InventoryRun`` turns a folder of input tables into the cleaned inventory,
the feature table, the fitted models and the scored inventory.  Each stage is
written once to the run's shared work folder and later stages read the
written copy: lineage stays short, a lost executor never recomputes earlier
stages, and every query of the run reuses the same stage tables.
"""

from __future__ import annotations

import datetime as dt
import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.operators import clean as clean_ops
from stockline.operators import ingest as ingest_ops
from stockline.operators import metrics
from stockline.schema import DEFAULT_AS_OF
from stockline.session import keep_rows_compiled
from stockline.sources.tables import materialize, read_table, table_path

log = logging.getLogger(__name__)


class InventoryRun:
    """Stages of one inventory build over the tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, workspace: str, as_of: dt.date = DEFAULT_AS_OF):
        self.spark = spark
        self.tables_dir = tables_dir
        self.workspace = workspace.rstrip("/")
        self.as_of = as_of
        keep_rows_compiled(spark)

    def path(self, name: str) -> str:
        return f"{self.workspace}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    # ---- ingest and cleaning -------------------------------------------------
    @functools.cached_property
    def typed_lines(self) -> DataFrame:
        """Typed extract lines; lines with unparsable money go to a quarantine table too."""
        lines = materialize(ingest_ops.ingest_lines(self.table("stock_extract")), self.path("typed_lines"))
        materialize(ingest_ops.money_quarantine(lines), self.path("quarantine_money"))
        return lines

    @functools.cached_property
    def part_number_checks(self) -> DataFrame:
        checks = ingest_ops.validate_part_numbers(self.typed_lines)
        materialize(checks.filter(F.col("reject_reason").isNotNull()), self.path("quarantine_part_numbers"))
        return checks

    @functools.cached_property
    def cleaned(self) -> DataFrame:
        self.part_number_checks  # writes the quarantine of rejected lines
        return materialize(clean_ops.clean_extract(self.typed_lines, self.as_of), self.path("cleaned"))

    @functools.cached_property
    def features(self) -> DataFrame:
        return materialize(metrics.feature_table(self.cleaned, self.as_of), self.path("features"))

    # ---- models and scores ---------------------------------------------------
    @functools.cached_property
    def demand_model(self):
        from stockline.operators.learn import train_demand_model

        return train_demand_model(self.features, self.path("models/demand"))

    @functools.cached_property
    def demand_scored(self) -> DataFrame:
        """Feature rows with attribution_total and demand (no join of feature rows)."""
        from stockline.operators.scoring import feature_null_counts, with_demand

        model = self.demand_model
        nulls = feature_null_counts(self.features, model.features).first().asDict()
        gaps = {k: v for k, v in nulls.items() if v}
        if gaps:
            log.warning("demand features with nulls (scored at their training mean): %s", gaps)
        return materialize(with_demand(self.features, model), self.path("demand_scored"))

    @property
    def demand(self) -> DataFrame:
        return self.demand_scored.select("dealer_id", "part_number", "months_no_sale", "attribution_total", "demand")

    @functools.cached_property
    def risk_model(self):
        from stockline.operators.learn import train_obsolescence_model

        return train_obsolescence_model(self.features, self.path("models/obsolescence"))

    @property
    def risk(self) -> DataFrame:
        return self.scored.select("dealer_id", "part_number", "months_no_sale", "obsolescence_risk")

    @functools.cached_property
    def scored(self) -> DataFrame:
        """Feature rows with demand, risk, status, safety stock and reorder point.

        Every step is row-wise or attaches a small per-dealer table, so the
        feature rows are scanned once and never shuffled.
        """
        from stockline.operators.planning import reorder_plan, with_part_status
        from stockline.operators.scoring import with_risk

        out = reorder_plan(with_part_status(with_risk(self.demand_scored, self.risk_model)))
        return materialize(out, self.path("scored"))

    @functools.cached_property
    def star(self) -> dict[str, DataFrame]:
        """The published star tables (checked for repeated keys and dangling references)."""
        from stockline.operators.star import publish_star

        return publish_star(self.scored, self.path("star"), self.as_of)

    def with_status(self) -> DataFrame:
        """Feature rows with the demand-independent part of the status rule.

        Obsolete (> 12 months) and active (4-6 months) never depend on demand,
        so questions about them need no model.
        """
        from stockline.operators.planning import part_status

        return self.features.withColumn("part_status", part_status(F.col("months_no_sale"), F.lit(None)))


_RUNS: dict[tuple, InventoryRun] = {}


def _input_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and times of the files of a table, which change when the table does."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def shared_run(spark: SparkSession, tables_dir: str, workspace_factory, as_of: dt.date = DEFAULT_AS_OF) -> InventoryRun:
    """One run per session, extract and as_of in this process, so queries share stages.

    A changed extract starts a new run.
    """
    extract = _input_state(spark, table_path(tables_dir, "stock_extract"))
    key = (id(spark), tables_dir.rstrip("/"), extract, as_of)
    run = _RUNS.get(key)
    if run is None:
        run = InventoryRun(spark, tables_dir, workspace_factory(), as_of)
        _RUNS[key] = run
    return run
