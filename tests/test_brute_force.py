"""Jobs without an SQL statement, compared with brute-force versions on the generated tables."""

import os

import numpy as np
import pandas as pd

from stockline.plans import assistant_jobs, catalog_jobs, inventory_jobs
from stockline.sources.tables import read_table


def test_retrieval_matches_numpy(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    vecs = read_table(spark, tables, "embeddings").toPandas()
    got = assistant_jobs.table_description_retrieval(spark, tables).toPandas()
    m = np.array(vecs.embedding.tolist(), dtype=np.float64)
    norms = np.linalg.norm(m, axis=1)
    for qid in sorted(vecs.vec_id[vecs.vec_id < 3]):
        qi = int(np.where(vecs.vec_id.values == qid)[0][0])
        sims = [(-(m[i] @ m[qi]) / (norms[i] * norms[qi]), int(vecs.vec_id[i])) for i in range(len(m))
                if vecs.vec_id[i] != qid and norms[i] > 0 and norms[qi] > 0]
        best = sorted(sims)[:3]
        mine = got[got.query_id == qid].sort_values("rank")
        assert list(mine.vec_id) == [v for _, v in best]
        assert np.allclose(mine.similarity, [-s for s, _ in best], atol=1e-9)


def test_sourcing_gaps_match_pandas(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    parsed = catalog_jobs.repair_order_parsing(spark, tables).toPandas()
    cleaned = inventory_jobs.clean_stock_extract(spark, tables).toPandas()
    lines = [(r.dealer_id, r.ro_id, p["part_number"].lower().replace("-", ""))
             for r in parsed.itertuples() for p in r.parts]
    use = pd.DataFrame(lines, columns=["dealer_id", "ro_id", "part_code"]).groupby(
        ["dealer_id", "part_code"]).ro_id.nunique().rename("ro_count").reset_index()
    cleaned["part_code"] = cleaned.part_number.str.replace("-", "", regex=False)
    stock = cleaned.groupby(["dealer_id", "part_code"]).quantity.sum().rename("on_hand").reset_index()
    exp = use.merge(stock, how="left", on=["dealer_id", "part_code"]).fillna({"on_hand": 0})
    got = catalog_jobs.repair_order_sourcing_gaps(spark, tables).toPandas()
    key = ["dealer_id", "part_code"]
    exp = exp.sort_values(key).reset_index(drop=True)
    got = got.sort_values(key).reset_index(drop=True)
    assert (exp[key].values == got[key].values).all()
    assert (exp.ro_count.values == got.ro_count.values).all()
    assert (exp.on_hand.astype(int).values == got.on_hand.values).all()


def test_supplier_summary_and_histogram_match_pandas(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    scored = inventory_jobs.inventory_run(spark, tables).scored.toPandas()
    got = inventory_jobs.supplier_parts_summary(spark, tables).toPandas().set_index(["dealer_id", "supplier_name"])
    rows = scored[scored.supplier_name.notna()]
    exp = rows.groupby(["dealer_id", "supplier_name"]).agg(
        quantity=("quantity", "sum"), total_cost=("total_cost", "sum"), turnover=("turnover", "mean"),
        demand=("demand", "mean"), obsolescence_risk=("obsolescence_risk", "mean"))
    got = got.loc[exp.index]
    assert (got.quantity.values == exp.quantity.values).all()
    for c in ["total_cost", "turnover", "demand", "obsolescence_risk"]:
        assert np.allclose(got[c].values, exp[c].values, rtol=1e-9, atol=1e-9), c
    demand = scored.demand[scored.demand > 0].values
    hist = inventory_jobs.demand_histogram(spark, tables).toPandas()
    counts, _ = np.histogram(demand, bins=50, range=(demand.min(), demand.max()))
    assert hist.part_count.sum() == len(demand)
    assert np.abs(hist.part_count.values - counts).sum() <= 2


def test_feature_scaling_stats_match_numpy(spark, data_dir):
    from stockline.operators.learn import DEMAND_FEATURES

    tables = os.path.join(data_dir, "sf0.01")
    feats = inventory_jobs.part_feature_table(spark, tables).toPandas()
    feats = feats[feats.months_no_sale < 12]
    got = assistant_jobs.feature_scaling_stats(spark, tables).toPandas().set_index("feature")
    for f in DEMAND_FEATURES:
        v = feats[f].dropna().astype(float).values
        r = got.loc[f]
        assert r.row_count == len(v)
        assert np.allclose([r["min"], r["max"], r["mean"], r.std_pop], [v.min(), v.max(), v.mean(), v.std()],
                           rtol=1e-9, atol=1e-9)
        assert np.allclose([r["median"], r.q1, r.q3], np.quantile(v, [0.5, 0.25, 0.75]), rtol=1e-12, atol=1e-12)
