"""Linear backtests against a brute-force NumPy refit per step."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from pricecast.operators.linear import fit_groups
from pricecast.operators.metrics import regression_metrics
from pricecast.plans import backtest, jobs
from tests import brute

REL = 1e-7


def _compare_by_date(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    a = actual.sort_values("obs_date").reset_index(drop=True)
    e = expected.sort_values("obs_date").reset_index(drop=True)
    assert len(a) == len(e)
    assert list(a["obs_date"]) == list(e["obs_date"])
    assert list(a["step"]) == list(e["step"])
    pd.testing.assert_series_equal(a["avg_actual"], e["avg_actual"], rtol=1e-12, check_names=False)
    pd.testing.assert_series_equal(a["avg_prediction"], e["avg_prediction"], rtol=REL, check_names=False)


@pytest.mark.parametrize("data", ["sf001", "sf0001", "odd"])
def test_walk_forward_linear_matches_refit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = brute.by_date(brute.backtest(brute.model_rows(data_dir), brute.FEATURES))
    actual = jobs.walk_forward_linear(spark, data_dir).toPandas()
    _compare_by_date(actual, expected)


def test_walk_forward_expanding_linear_matches_refit(spark, sf001):
    expected = brute.by_date(brute.backtest(brute.model_rows(sf001), brute.FEATURES, expanding=True))
    actual = jobs.walk_forward_expanding_linear(spark, sf001).toPandas()
    _compare_by_date(actual, expected)


def test_walk_forward_linear_seasons_matches_refit(spark, sf001):
    rows = brute.add_seasons(brute.model_rows(sf001))
    expected = brute.by_date(brute.backtest(rows, brute.FEATURES + ["spring", "summer", "autumn"]))
    actual = jobs.walk_forward_linear_seasons(spark, sf001).toPandas()
    _compare_by_date(actual, expected)


def test_score_linear_rows_match_refit(spark, sf0001):
    expected = brute.backtest(brute.model_rows(sf0001), brute.FEATURES)
    actual = jobs.score_linear(spark, sf0001).toPandas()
    key = ["step", "row_index", "price"]
    a = actual.sort_values(key + ["prediction"]).reset_index(drop=True)
    e = expected.sort_values(key + ["prediction"]).reset_index(drop=True)
    assert len(a) == len(e)
    assert (a["step"].to_numpy() == e["step"].to_numpy()).all()
    assert (a["row_index"].to_numpy() == e["row_index"].to_numpy()).all()
    pd.testing.assert_series_equal(a["prediction"], e["prediction"], rtol=REL, check_names=False)


def test_fit_linear_month_coefficients(spark, sf001):
    rows = brute.model_rows(sf001)
    train = rows[rows["is_train"]]
    actual = {(r["year"], r["month"]): r for r in jobs.fit_linear_month(spark, sf001).collect()}
    for (y, m), part in train.groupby(["year", "month"]):
        fit = brute.least_squares(part[brute.FEATURES].to_numpy(float), part["price"].to_numpy(float))
        if fit is None:
            assert (y, m) not in actual
            continue
        got = actual[(y, m)]
        assert got["n"] == len(part)
        assert got["intercept"] == pytest.approx(fit[0], rel=1e-6, abs=1e-9)
        assert got["coef"] == pytest.approx(list(fit[1]), rel=1e-6, abs=1e-12)


def _gap_rows(spark):
    # x = 1, 2, 3 in January, February and April; price = 2x + 1, 2x + 2, 2x + 4.
    # The same rows serve as train and eval.
    base = {1: 1.0, 2: 2.0, 4: 4.0}
    data = []
    for month, shift in base.items():
        for x in (1.0, 2.0, 3.0):
            for is_train in (True, False):
                data.append((dt.date(2020, month, 1), 2020, month, x, 2 * x + shift, "a", is_train))
    return spark.createDataFrame(data, "obs_date date, year int, month int, x double, price double, category string, is_train boolean")


@pytest.mark.parametrize("expanding,expected", [(False, [1.0, 2.0]), (True, [1.0, 2.5])])
def test_backtest_with_a_gap(spark, expanding, expected):
    scored = backtest.score_linear(_gap_rows(spark), ["x"], expanding=expanding)
    m = {r["step"]: r["rmse"] for r in regression_metrics(scored, ["step"]).collect()}
    assert sorted(m) == [1, 2]
    assert [m[1], m[2]] == pytest.approx(expected, rel=1e-9)


def test_constant_feature_gets_zero_weight_and_singular_fit_is_dropped(spark):
    rows = spark.createDataFrame(
        [(1, 1.0, 5.0, 2.0, 3.0), (1, 2.0, 5.0, 4.0, 5.0), (1, 3.0, 5.0, 6.0, 7.1), (2, 1.0, 1.0, 9.0, 1.0)],
        "g int, a double, c double, twice double, y double",
    )
    # g = 1: 'c' is constant (weight 0); 'twice' = 2a, so the fit on (a, twice) is not unique.
    # g = 2 has one row: every feature is constant, leaving the intercept alone.
    fits = {r["g"]: r for r in fit_groups(rows, ["g"], ["a", "c", "twice"], "y").collect()}
    assert sorted(fits) == [2]
    assert fits[2]["intercept"] == 1.0 and fits[2]["coef"] == [0.0, 0.0, 0.0]
    fit = fit_groups(rows, ["g"], ["a", "c"], "y").where("g = 1").first()
    assert fit["coef"][1] == 0.0
    assert fit["coef"][0] == pytest.approx(2.05, rel=1e-9)


def test_step_metrics_match_refit(spark, sf001):
    rows = brute.model_rows(sf001)
    scored = brute.backtest(rows, brute.FEATURES)
    train = rows[rows["is_train"]]
    months = sorted(set(zip(train["year"], train["month"])))
    got = {r["step"]: r for r in jobs.adjusted_r2_per_step(spark, sf001).collect()}
    rmse = {r["step"]: r["rmse"] for r in jobs.rmse_per_step(spark, sf001).collect()}
    report = {r["step"]: r for r in jobs.step_metric_report(spark, sf001).collect()}
    assert sorted(got) == sorted(scored["step"].unique())
    for step, part in scored.groupby("step"):
        y = part["price"].to_numpy(float)
        err = y - part["prediction"].to_numpy(float)
        n = len(y)
        sst = ((y - y.mean()) ** 2).sum()
        r2 = None if sst == 0 else 1 - (err**2).sum() / sst
        adj = None if r2 is None or n <= 9 else 1 - (1 - r2) * (n - 1) / (n - 9)
        row = got[step]
        assert (row["year"], row["month"]) == months[step - 1]
        assert (row["next_year"], row["next_month"]) == months[step]
        assert row["n"] == n
        assert rmse[step] == pytest.approx(float(np.sqrt((err**2).mean())), rel=1e-7)
        assert row["r2"] == (None if r2 is None else pytest.approx(r2, rel=1e-6, abs=1e-9))
        assert row["adj_r2"] == (None if adj is None else pytest.approx(adj, rel=1e-6, abs=1e-9))
        assert report[step]["rmse"] == pytest.approx(round(rmse[step], 4), abs=1e-12)
