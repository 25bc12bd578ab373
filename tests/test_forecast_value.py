"""Naive forecasts, error ranges, market models, ablation and drift against plain pandas versions."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricecast.operators.drift import drift_by_file
from pricecast.plans import jobs
from pricecast.plans.forecast_value import market_models
from tests import brute
from tests.frames import duckdb_rows

DATA = ["sf0.01", "odd"]


@pytest.fixture(params=DATA)
def folder(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def _rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def _close(a, b) -> bool:
    return (a is None or math.isnan(a)) if b is None or math.isnan(b) else a is not None and math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)


def test_naive_forecasts(spark, folder):
    rows = brute.model_rows(folder)
    train = rows[rows["is_train"]]
    months = sorted(set(zip(train["year"], train["month"])))
    means = train.groupby(["category", "year", "month"])["price"].mean().to_dict()
    scored = brute.backtest(rows, brute.FEATURES)
    found = {r["step"]: r for r in jobs.naive_forecast_comparison(spark, folder).collect()}
    assert set(found) == set(scored["step"])
    for step, part in scored.groupby("step"):
        fitted, (year, month) = months[step - 1], months[step]
        last_month = [means.get((category, *fitted), math.nan) for category in part["category"]]
        last_year = [means.get((category, year - 1, month), math.nan) for category in part["category"]]
        row = found[step]
        assert (row["year"], row["month"], row["n"]) == (year, month, len(part))
        assert _close(row["rmse_model"], _rmse(part["price"], part["prediction"]))
        assert _close(row["rmse_last_month"], _rmse(part["price"], last_month))
        assert _close(row["rmse_last_year"], _rmse(part["price"], last_year))


def test_ranges_come_from_earlier_errors(spark, folder):
    scored = pd.DataFrame([r.asDict() for r in jobs.backtest.score_linear(jobs.model_rows(spark, folder)).select("step", "category", "price", "prediction").collect()])
    scored["error"] = (scored["price"] - scored["prediction"]).round(6)
    found = {(r["step"], r["category"]): r for r in jobs.forecast_ranges(spark, folder).collect()}
    assert len(found) == len(scored.groupby(["step", "category"]))
    for (step, category), part in scored.groupby(["step", "category"]):
        past = np.sort(scored[(scored["category"] == category) & (scored["step"] < step)]["error"].to_numpy())
        row = found[step, category]
        assert (row["n_past"], row["n"]) == (len(past), len(part))
        if not len(past):
            assert row["low"] is row["high"] is row["covered"] is None
            continue
        low, high = past[(len(past) + 9) // 10 - 1], past[(9 * len(past) + 9) // 10 - 1]
        assert abs(row["low"] - low) < 2e-6 and abs(row["high"] - high) < 2e-6
        assert row["covered"] == part["error"].between(row["low"], row["high"]).sum()


def test_market_models(spark, folder):
    model = brute.model_rows(folder)
    _, regions = duckdb_rows(folder, "SELECT DISTINCT row_index, nullif(trim(region, ' ' || chr(9) || chr(10) || chr(160)), '') FROM price_obs")
    model["market"] = model["row_index"].map(dict(regions))
    train = model[model["is_train"]]
    months = sorted(set(zip(train["year"], train["month"])))
    key = pd.Series(list(zip(model["year"], model["month"])), index=model.index)
    learned, held = model[model["is_train"] & (key < months[-12])], model[~model["is_train"] & key.isin(months[-12:])]

    def x(part):
        return part[brute.FEATURES].to_numpy(float)

    shared = brute.least_squares(x(learned), learned["price"].to_numpy(float))
    found = {r["market"]: r for r in jobs.market_models(spark, folder).collect()}
    assert set(found) == set(held["market"].dropna())
    for market, part in held.groupby("market"):
        own_rows = learned[learned["market"] == market]
        row = found[market]
        assert (row["n_fit"], row["n"]) == (len(own_rows), len(part))
        assert _close(row["rmse_shared"], _rmse(part["price"], shared[0] + x(part) @ shared[1]))
        if len(own_rows) > 30:
            own = brute.least_squares(x(own_rows), own_rows["price"].to_numpy(float))
            assert _close(row["rmse_own"], _rmse(part["price"], own[0] + x(part) @ own[1]))


def test_few_months_leave_no_market_model(spark, sf0001):
    rows = jobs.model_rows(spark, sf0001).where("year = 2019").withColumn("market", F.lit("a"))
    assert market_models(rows).collect() == []


def test_ablation_equals_separate_backtests(spark, folder):
    rows = brute.model_rows(folder)
    full = brute.backtest(rows, brute.FEATURES, expanding=True)
    found = {r["left_out"]: r for r in jobs.feature_ablation(spark, folder).collect()}
    assert set(found) == {"none", "category", *brute.FEATURES[:-1]}
    for left_out, row in found.items():
        features = [name for name in brute.FEATURES if name != {"category": "indicator"}.get(left_out, left_out)]
        scored = brute.backtest(rows, features, expanding=True)
        scored = scored[scored["step"].isin(set(full["step"]))]
        assert row["n"] == len(full) == len(scored)
        assert _close(row["rmse"], _rmse(scored["price"], scored["prediction"]))


def test_drift_is_the_widest_gap(spark):
    rng = np.random.default_rng(4)
    schema = "file_name string, a double, b double"
    history = [("h", float(x), math.nan if x > 2 else None) for x in rng.normal(1, 1, 400).round(1)]
    # Made up: a file like the history, one beyond it, one within a gap, and one without values.
    files = [("like", x, 1.0) for _, x, _ in history[:50]] + [("beyond", 99.0, None)] * 3 + [("one", 1.05, 2.0), ("one", 1.05, math.nan), ("none", None, math.nan)]
    found = {(r["file_name"], r["feature"]): r for r in drift_by_file(spark.createDataFrame(files, schema), spark.createDataFrame(history, schema), ["a", "b"]).collect()}
    past = np.array([x for _, x, _ in history])
    assert len(found) == 8
    for name in ("like", "beyond", "one"):
        values = np.array([x for file, x, _ in files if file == name])
        points = np.union1d(past, values)
        gap = max(abs((values <= point).mean() - (past <= point).mean()) for point in points)
        assert math.isclose(found[name, "a"]["distance"], gap, abs_tol=1e-12)
    assert found["beyond", "a"]["distance"] == 1
    assert tuple(found["one", "b"])[2:] == (1, 1, None) and tuple(found["none", "a"])[2:] == (0, 1, None)


def test_drift_parses_each_delivered_row_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def parse(text):
        parsed.add(1)
        return float(text)

    # Made up: 20 delivered numbers that still have to be parsed.
    delivered = spark.range(20).select(F.lit("file").alias("file_name"), parse(F.col("id").cast("string")).alias("a"))
    found = drift_by_file(delivered, spark.range(20).select(F.col("id").cast("double").alias("a")), ["a"]).collect()
    assert [tuple(r) for r in found] == [("file", "a", 20, 0, 0.0)]
    assert parsed.value == 20


def test_drift_of_deliveries(spark, folder):
    found = jobs.delivery_drift(spark, folder).toPandas()
    _, values = duckdb_rows(folder, "SELECT average_price FROM price_obs WHERE average_price IS NOT NULL AND NOT isnan(average_price)")
    past = np.sort([x for (x,) in values])
    delivered = jobs.parse_lines(spark.read.parquet(f"{folder}/obs_csv_lines.parquet")).where("reason is null").select("file_name", "average_price").toPandas()
    for name, part in delivered.groupby("file_name"):
        prices = np.sort(part["average_price"].dropna().to_numpy())
        points = np.union1d(past, prices)
        gaps = np.searchsorted(prices, points, "right") / len(prices) - np.searchsorted(past, points, "right") / len(past)
        row = found[(found["file_name"] == name) & (found["feature"] == "average_price")].iloc[0]
        assert (row["n"], row["missing"]) == (len(prices), len(part) - len(prices))
        assert math.isclose(row["distance"], np.abs(gaps).max(), abs_tol=1e-12)
