"""Publishing forecasts: ordered single-writer output and the end-to-end linear backtest."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pandas as pd
import pytest

from pricecast.plans import jobs
from pricecast.plans.publish import forecast_messages, publish
from tests import brute


def test_published_lines_are_in_date_order_and_decode_twice(spark, sf001):
    forecasts = jobs.volume_only_forecast(spark, sf001)
    messages = forecast_messages(forecasts, double=True)
    out = os.path.join(tempfile.mkdtemp(prefix="publish-"), "messages")
    publish(messages, out)
    files = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    rows = sorted(forecasts.collect(), key=lambda r: r["obs_date"])
    assert len(lines) == len(rows)
    for line, row in zip(lines, rows):
        inner = json.loads(line)
        assert isinstance(inner, str)
        record = json.loads(inner)
        assert record["Date"] == row["obs_date"].isoformat()
        assert record["avgAveragePrice"] == pytest.approx(row["avg_actual"], rel=1e-12)
        assert record["avg_prediction"] == pytest.approx(row["avg_prediction"], rel=1e-12)
    seqs = [r["seq"] for r in messages.orderBy("seq").collect()]
    assert seqs == list(range(len(rows)))


def test_plain_messages_on_request(spark, sf001):
    messages = forecast_messages(jobs.volume_only_forecast(spark, sf001), double=False)
    first = messages.orderBy("seq").first()
    assert set(json.loads(first["value"])) <= {"Date", "avgAveragePrice", "avg_prediction"}


def test_backtest_publish_linear_matches_refit_with_horizon(spark, sf001):
    rows = brute.model_rows(sf001)
    scored = brute.backtest(rows, brute.FEATURES)
    months = sorted(set(zip(rows[rows["is_train"]]["year"], rows[rows["is_train"]]["month"])))
    scored = scored[scored["step"] <= len(months) - 35]
    want = brute.by_date(scored).sort_values("obs_date").reset_index(drop=True)
    got = jobs.backtest_publish_linear(spark, sf001).toPandas().sort_values("obs_date").reset_index(drop=True)
    assert list(got["obs_date"]) == list(want["obs_date"])
    pd.testing.assert_series_equal(got["avg_actual"], want["avg_actual"], rtol=1e-12, check_names=False)
    pd.testing.assert_series_equal(got["avg_prediction"], want["avg_prediction"], rtol=1e-7, check_names=False)
