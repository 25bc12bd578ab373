"""Forecast message codec against a strict Python JSON decoder."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pyarrow.parquet as pq
import pytest

from pricecast.plans import jobs
from pricecast.schema import MESSAGE_SCHEMA


def _reject_constant(name):
    raise ValueError(name)


def _strict_loads(text: str):
    return json.loads(text, parse_constant=_reject_constant)


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if v == "NaN":
        return float("nan")
    return None


def _date(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def decode(text):
    """(obs_date, avg_actual, avg_prediction, corrupt) of one message text."""
    if text is None:
        return None, None, None, None
    try:
        value = _strict_loads(text)
        if isinstance(value, str):
            value = _strict_loads(value)
    except ValueError:
        return None, None, None, text
    if not isinstance(value, dict):
        return None, None, None, text
    return _date(value.get("Date")), _number(value.get("avgAveragePrice")), _number(value.get("avg_prediction")), None


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _messages(data_dir: str):
    table = pq.read_table(f"{data_dir}/forecast_messages.parquet").to_pylist()
    return {r["msg_offset"]: (None if r["value"] is None else r["value"].decode("utf-8")) for r in table}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_parse_matches_strict_json_decoder(spark, request, data):
    data_dir = request.getfixturevalue(data)
    texts = _messages(data_dir)
    rows = jobs.parse_forecast_messages(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = decode(texts[r["msg_offset"]])
        got = (r["obs_date"], r["avg_actual"], r["avg_prediction"], r["corrupt"])
        assert all(_same(x, y) for x, y in zip(got, expected)), (r["msg_offset"], texts[r["msg_offset"]], got, expected)


def test_roundtrip_keeps_values(spark, sf001):
    texts = _messages(sf001)
    first = {r["msg_offset"]: r for r in jobs.parse_forecast_messages(spark, sf001).collect()}
    well_formed = {o for o, r in first.items() if r["corrupt"] is None and texts[o] is not None}
    again = jobs.forecast_message_roundtrip(spark, sf001).collect()
    assert {r["msg_offset"] for r in again} == well_formed
    for r in again:
        f = first[r["msg_offset"]]
        assert all(_same(r[c], f[c]) for c in ("obs_date", "avg_actual", "avg_prediction"))


def test_encoded_forms_decode_to_the_record(spark, sf001):
    first = {r["msg_offset"]: r for r in jobs.parse_forecast_messages(spark, sf001).collect()}
    for r in jobs.encode_forecast_messages(spark, sf001).collect():
        plain = decode(r["plain"])
        doubled = decode(r["doubled"])
        assert isinstance(json.loads(r["doubled"]), str)
        f = first[r["msg_offset"]]
        want = (f["obs_date"], f["avg_actual"], f["avg_prediction"], None)
        assert all(_same(x, y) for x, y in zip(plain, want))
        assert all(_same(x, y) for x, y in zip(doubled, want))


def test_both_encodings_of_one_record_decode_alike(spark):
    from pricecast.functions.messages import decode_forecasts

    # Made-up messages for the test: plain, double-encoded, wrong key case, bad date, text.
    texts = [
        '{"Date":"2015-02-01","avgAveragePrice":1.25,"avg_prediction":1.5}',
        '"{\\"Date\\":\\"2015-02-01\\",\\"avgAveragePrice\\":1.25,\\"avg_prediction\\":1.5}"',
        '{"date":"2015-02-01","AvgAveragePrice":1.25,"avg_prediction":"NaN","extra":1}',
        '{"Date":"2015/02/01","avgAveragePrice":"1.25","avg_prediction":null}',
        "not json",
        "",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [tuple(r) for r in decode_forecasts(df).select("obs_date", "avg_actual", "avg_prediction", "corrupt").collect()]
    assert got[0] == got[1] == (dt.date(2015, 2, 1), 1.25, 1.5, None)
    assert got[2][0] is None and got[2][1] is None and math.isnan(got[2][2]) and got[2][3] is None
    assert got[3] == (None, None, None, None)
    assert got[4] == (None, None, None, "not json")
    assert got[5] == (None, None, None, "")
    assert got[6] == (None, None, None, None)


def test_only_one_whole_value_is_a_message(spark, tmp_path):
    # Made-up messages: damaged on purpose.
    good = '{"Date":"2024-01-07","avgAveragePrice":1.5,"avg_prediction":1.25}'
    bad = [good + " trailing", good + good, good + ',"end"', good + "," + good, json.dumps(good + " x"), "[" + good + "]", good[:-1], ""]
    values = [good.encode(), json.dumps(good).encode(), *(x.encode() for x in bad), b"\xff" + good.encode(), None]
    rows = [(i, dt.datetime(2024, 1, 1), x) for i, x in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "forecast_messages.parquet"))
    for job in (jobs.parse_forecast_messages, jobs.stream_forecast_series):
        found = {r["msg_offset"]: r for r in job(spark, str(tmp_path)).collect()}
        assert len(found) == len(values)
        assert {i for i, r in found.items() if r["obs_date"]} == {0, 1}
        assert [found[i + 2]["corrupt"] for i in range(len(bad))] == bad
        assert found[len(bad) + 2]["corrupt"] == "\ufffd" + good
        assert found[len(bad) + 3]["corrupt"] is None
