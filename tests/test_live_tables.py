"""Tables kept up to date by streams: the same result for any files, order, batch sizes and restarts."""

from __future__ import annotations

import json
import math
import os
import random
import tempfile
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from pricecast.operators import outliers
from pricecast.operators.price_model import price_model
from pricecast.plans import jobs
from pricecast.streaming import deliveries, settlement
from pricecast.streaming.accuracy import read_accuracy, run_accuracy
from pricecast.streaming.forecasts import message_stream
from tests import brute


def _files(table: pa.Table, folder: str, seed: int, first: int = 0, parts: int = 3) -> None:
    """Write the rows of a table in random order as several files, each later than the one before."""
    order = list(range(len(table)))
    random.Random(seed).shuffle(order)
    for part in range(parts):
        path = os.path.join(folder, f"{first + part}.parquet")
        pq.write_table(table.take(order[part::parts]), path)
        later = int(time.time()) + first + part
        os.utime(path, (later, later))


def _forecasts(spark, folder: str) -> list[tuple]:
    return [tuple(r) for r in jobs.parse_forecast_messages(spark, folder).select("msg_offset", "obs_date", "avg_actual", "avg_prediction").collect()]


def _finite(*values) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


@pytest.mark.parametrize("per_trigger", [1, 3])
def test_accuracy_after_restarts(spark, odd, per_trigger):
    table = pq.read_table(f"{odd}/forecast_messages.parquet")
    source, out = tempfile.mkdtemp(prefix="msgs-"), tempfile.mkdtemp(prefix="accuracy-")
    assert read_accuracy(spark, f"{out}/none").collect() == []
    # Half of the messages come first, then all of them once more.
    for seed, part in enumerate((table.slice(0, len(table) // 2), table)):
        _files(part, source, seed, first=10 * seed)
        run_accuracy(message_stream(spark, source, max_files_per_trigger=per_trigger), f"{out}/table", f"{out}/checkpoint")
    errors = defaultdict(list)
    for date, actual, predicted in {row[1:] for row in _forecasts(spark, odd)}:
        if date is not None and _finite(actual, predicted):
            errors[date.year, date.month].append(predicted - actual)
    found = {(r["year"], r["month"]): r for r in read_accuracy(spark, f"{out}/table").collect()}
    assert set(found) == set(errors)
    for month, row in found.items():
        assert row["n"] == len(errors[month])
        assert np.allclose((row["rmse"], row["bias"]), (np.sqrt(np.mean(np.square(errors[month]))), np.mean(errors[month])))


def test_accuracy_job_reads_the_whole_topic(spark, sf0001):
    total = len({row[1:] for row in _forecasts(spark, sf0001) if row[1] is not None and _finite(*row[2:])})
    assert sum(row["n"] for row in jobs.stream_forecast_accuracy(spark, sf0001).collect()) == total


def test_deliveries_are_scored_once(spark, sf001, odd):
    rows = jobs.model_rows(spark, sf001)
    out, source = tempfile.mkdtemp(prefix="scored-"), tempfile.mkdtemp(prefix="lines-")
    price_model(rows).write().save(f"{out}/model")
    table = pq.read_table(f"{odd}/obs_csv_lines.parquet")
    half = len(table) // 2
    for start, part in enumerate((table.slice(0, half), table.slice(half))):
        _files(part, source, start, first=10 * start)
        stream = deliveries.delivery_stream(spark, source, max_files_per_trigger=2)
        deliveries.run_scoring(stream, PipelineModel.load(f"{out}/model"), out, f"{out}/checkpoint")
        deliveries.run_scoring(stream, PipelineModel.load(f"{out}/model"), out, f"{out}/checkpoint")
    parsed = jobs.parse_lines(spark.read.parquet(f"{odd}/obs_csv_lines.parquet")).toPandas()
    valid = parsed[parsed["reason"].isna()].set_index("line_id")
    found = deliveries.read_scored(spark, out).toPandas()
    assert sorted(found["line_id"]) == sorted(valid.index)
    bad = deliveries.read_quarantined(spark, out).toPandas()
    assert sorted(bad["line_id"]) == sorted(parsed[parsed["reason"].notna()]["line_id"]) and bad["reason"].notna().all()

    model = brute.model_rows(sf001)
    intercept, weights = brute.least_squares(model[brute.FEATURES].to_numpy(float), model["price"].to_numpy(float))
    categories = model.groupby("category")["indicator"].max().to_dict()
    for row in found.itertuples():
        line = valid.loc[row.line_id]
        sales = [line[name] for name in brute.FEATURES[:5]]
        category = (line["type"] or "").strip(" \t\n\r\f\v\u00a0").lower()
        if np.isnan(np.array(sales, float)).any() or category not in categories:
            assert np.isnan(row.prediction)
        else:
            expected = intercept + np.dot(weights, [*sales, line["obs_date"].year, line["obs_date"].month, float(categories[category])])
            assert math.isclose(row.prediction, expected, rel_tol=1e-6)

    # The last message about each date has the means over all its lines.
    messages = {}
    for batch in sorted(os.listdir(f"{out}/messages"), key=lambda name: int(name.split("=")[1])):
        for row in spark.read.text(f"{out}/messages/{batch}").collect():
            record = json.loads(json.loads(row["value"]))
            messages[record["Date"]] = record.get("avg_prediction")
    means = found.groupby(found["obs_date"].astype(str))["prediction"].mean()
    assert set(messages) == set(means.index)
    assert all(math.isclose(messages[date], mean, rel_tol=1e-9) for date, mean in means.items() if not math.isnan(mean))


@pytest.mark.parametrize("prices_first", [True, False])
def test_settled_forecasts(spark, odd, prices_first):
    out = tempfile.mkdtemp(prefix="settled-")
    sources = {name: tempfile.mkdtemp(prefix=f"{name}-") for name in ("forecast_messages", "obs_csv_lines")}
    fences = outliers.compute_fences(jobs.observations(spark, odd), "average_price")
    for turn in range(2):
        for name in sorted(sources, reverse=prices_first):
            table = pq.read_table(f"{odd}/{name}.parquet")
            half = len(table) // 2
            _files(table.slice(turn * half, half if not turn else None), sources[name], turn, first=10 * turn)
            if name == "forecast_messages":
                settlement.follow_forecasts(message_stream(spark, sources[name], max_files_per_trigger=1), f"{out}/table", f"{out}/a")
            else:
                settlement.follow_prices(deliveries.delivery_stream(spark, sources[name], 2), fences, f"{out}/table", f"{out}/b")
    placed: dict = defaultdict(dict)
    for offset, date, _, predicted in sorted(_forecasts(spark, odd)):
        if date is not None and _finite(predicted):
            placed[date].setdefault(predicted, offset)
    prices = defaultdict(list)
    for row in jobs.parse_lines(spark.read.parquet(f"{odd}/obs_csv_lines.parquet")).where("reason is null").collect():
        if row["average_price"] is not None and fences.lower <= row["average_price"] <= fences.upper:
            prices[row["obs_date"]].append(row["average_price"])
    found = {r["obs_date"]: r for r in settlement.settled_forecasts(spark, f"{out}/table").collect()}
    assert set(found) == set(placed)
    for date, row in found.items():
        assert row["forecast"] == max(placed[date], key=placed[date].get) and row["n"] == len(prices[date])
        if prices[date]:
            assert math.isclose(row["avg_actual"], np.mean(prices[date])) and math.isclose(row["error"], row["forecast"] - np.mean(prices[date]), abs_tol=1e-12)
        else:
            assert row["avg_actual"] is row["error"] is None
    assert len(jobs.settle_forecasts(spark, odd).collect()) == len(found)


def test_repeated_keys_of_a_message(spark):
    from pricecast.functions.messages import decode_forecasts

    # Made up: the last value of a repeated key counts, also of one that is not read.
    texts = ['{"Date":"2024-01-07","x":1,"x":2,"avgAveragePrice":1,"avgAveragePrice":1.5}', '"{\\"Date\\":\\"2024-01-07\\",\\"x\\":1,\\"x\\":2}"']
    found = decode_forecasts(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert [row["corrupt"] for row in found] == [None, None] and found[0]["avg_actual"] == 1.5 and str(found[1]["obs_date"]) == "2024-01-07"
