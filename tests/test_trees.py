"""Tree-model backtests and the model comparison: invariants and fixed columns."""

from __future__ import annotations

import math
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricecast.operators.features import model_table
from pricecast.operators.models import fit_model
from pricecast.plans import backtest, jobs
from pricecast.plans.comparison import compare_models
from pricecast.sources.tables import read_observations
from tests import brute


@pytest.fixture(scope="module")
def first_months(spark, sf001):
    """Model rows of the first five calendar months with data."""
    rows = model_table(read_observations(spark, f"{sf001}/price_obs.parquet"))
    return rows.where((F.col("year") * 100 + F.col("month")) <= 201505)


@pytest.mark.parametrize("kind,expanding", [("forest", False), ("boosted", False), ("forest", True)])
def test_tree_backtest_invariants(spark, first_months, kind, expanding):
    scored = backtest.tree_backtest(first_months, kind, tempfile.mkdtemp(prefix="trees-"), expanding=expanding).toPandas()
    rows = first_months.toPandas()
    train = rows[rows["is_train"]]
    months = sorted(set(zip(train["year"], train["month"])))
    evals = rows[~rows["is_train"]]
    expected_steps = {}
    for i in range(len(months) - 1):
        ny, nm = months[i + 1]
        e = evals[(evals["year"] == ny) & (evals["month"] == nm)]
        if len(e):
            expected_steps[i + 1] = len(e)
    assert scored.groupby("step").size().to_dict() == expected_steps
    assert scored["prediction"].map(math.isfinite).all()
    if kind == "forest":
        for step, part in scored.groupby("step"):
            y, m = months[step - 1]
            key = train["year"] * 100 + train["month"]
            fit_rows = train[key <= y * 100 + m] if expanding else train[key == y * 100 + m]
            assert part["prediction"].between(fit_rows["price"].min() - 1e-12, fit_rows["price"].max() + 1e-12).all()
    dates = backtest.forecast_by_date(spark.createDataFrame(scored)).toPandas()
    want = brute.by_date(brute.backtest(rows, brute.FEATURES))
    merged = dates.merge(want, on="obs_date", suffixes=("", "_lin"))
    assert len(merged) == len(dates)
    assert (merged["step"] == merged["step_lin"]).all()
    assert merged["avg_actual"].tolist() == pytest.approx(merged["avg_actual_lin"].tolist(), rel=1e-12)


def test_forest_beats_linear_on_a_step_function(spark):
    # Made-up rows: the label jumps at x = 5, which a line cannot follow.  Every
    # input carries x, so each random feature subset can see the jump.
    data = [(float(x), 1.0 if x < 5 else 10.0) for x in range(10) for _ in range(5)]
    df = spark.createDataFrame(data, "total_volume double, price double")
    for i, c in enumerate(["plu_4046", "plu_4225", "plu_4770", "total_bags", "year", "month"]):
        df = df.withColumn(c, F.col("total_volume") * (i + 2))
    df = df.withColumn("category", F.when(F.col("total_volume") % 2 == 0, "a").otherwise("b"))
    errors = {}
    for kind in ("linear", "forest"):
        scored = fit_model(df, kind).transform(df)
        errors[kind] = scored.select(F.sqrt(F.avg((F.col("price") - F.col("prediction")) ** 2))).first()[0]
    assert errors["forest"] < errors["linear"] / 5


def test_model_comparison_linear_row_is_exact(spark, sf001):
    result = {r["model"]: r for r in jobs.model_comparison(spark, sf001).collect()}
    assert set(result) == {"linear", "forest", "boosted"}
    rows = brute.model_rows(sf001)
    months = sorted(set(zip(rows["year"], rows["month"])))
    (y1, m1), (y2, m2) = months[0], months[1]
    train = rows[(rows["year"] == y1) & (rows["month"] == m1)]
    test = rows[(rows["year"] == y2) & (rows["month"] == m2)]
    feats = ["total_volume", "plu_4046", "plu_4225", "plu_4770", "total_bags", "indicator"]
    intercept, coef = brute.least_squares(train[feats].to_numpy(float), train["price"].to_numpy(float))
    pred = intercept + test[feats].to_numpy(float) @ coef
    y = test["price"].to_numpy(float)
    n = len(y)
    rmse = math.sqrt(((y - pred) ** 2).mean())
    r2 = 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    adj = 1 - (1 - r2) * (n - 1) / (n - 8)
    lin = result["linear"]
    assert (lin["rmse"], lin["r2"], lin["adj_r2"]) == pytest.approx((round(rmse, 4), round(r2, 4), round(adj, 4)), abs=1e-12)
    for model in ("forest", "boosted"):
        assert math.isfinite(result[model]["rmse"])


def test_compare_models_needs_two_months(spark, first_months):
    one_month = first_months.where((F.col("year") == 2015) & (F.col("month") == 1))
    assert compare_models(one_month).count() == 0


def test_chosen_linear_model_matches_least_squares(spark, first_months):
    train = first_months.where("is_train and year = 2015 and month = 2").toPandas()
    model = fit_model(spark.createDataFrame(train), "linear")
    scored = model.transform(spark.createDataFrame(train)).toPandas()
    feats = ["total_volume", "plu_4046", "plu_4225", "plu_4770", "total_bags", "indicator"]
    intercept, coef = brute.least_squares(train[feats].to_numpy(float), train["price"].to_numpy(float))
    want = intercept + train[feats].to_numpy(float) @ coef
    assert scored["prediction"].tolist() == pytest.approx(list(want), rel=1e-5, abs=1e-6)
    assert isinstance(scored, pd.DataFrame)


def test_tree_step_metrics_match_brute_force(spark, first_months):
    scored = backtest.tree_backtest(first_months, "boosted", tempfile.mkdtemp(prefix="trees-"))
    got = backtest.step_metrics(scored, backtest.step_pairs(first_months), p=8).toPandas().set_index("step")
    rows = first_months.toPandas()
    months = sorted(set(zip(rows.loc[rows["is_train"], "year"], rows.loc[rows["is_train"], "month"])))
    sc = scored.toPandas()
    assert sorted(got.index) == sorted(sc["step"].unique())
    for step, part in sc.groupby("step"):
        row = got.loc[step]
        assert (row["year"], row["month"]) == months[step - 1]
        assert (row["next_year"], row["next_month"]) == months[step]
        n = len(part)
        mse = ((part["price"] - part["prediction"]) ** 2).mean()
        var = ((part["price"] - part["price"].mean()) ** 2).mean()
        assert row["n"] == n
        assert row["rmse"] == pytest.approx(round(math.sqrt(mse), 4), abs=1e-4)
        if var > 0:
            r2 = 1 - mse / var
            assert row["r2"] == pytest.approx(r2, abs=1e-4)
            if n > 9:
                assert row["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - 9), abs=1e-4)
            else:
                assert pd.isna(row["adj_r2"])
        else:
            assert pd.isna(row["r2"]) and pd.isna(row["adj_r2"])
