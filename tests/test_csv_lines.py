"""Validation of delivered CSV lines against Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from pricecast.plans import jobs
from pricecast.schema import CSV_HEADER
from pricecast.sources.csv_lines import CSV_FIELDS, parse_lines, quarantine

DECIMAL = re.compile(r"-?[0-9]+(\.[0-9]+)?")
INTEGER = re.compile(r"-?[0-9]+")


def _expected(line: str):
    """Typed row of a valid line, 'skip' for blank/header lines, None for invalid lines."""
    text = line[1:] if line.startswith("\ufeff") else line
    text = text[:-1] if text.endswith("\r") else text
    if text.strip() == "" or text == CSV_HEADER:
        return "skip"
    fields = next(csv.reader([text]))
    if len(fields) != 14:
        return None
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fields[1]):
        return None
    try:
        date = dt.date.fromisoformat(fields[1])
    except ValueError:
        return None
    for i in (0, 12):
        if fields[i] != "" and not INTEGER.fullmatch(fields[i]):
            return None
    values = []
    for f in fields[2:11]:
        if f == "":
            values.append(None)
        elif f == "NaN":
            values.append(float("nan"))
        elif DECIMAL.fullmatch(f):
            values.append(float(f))
        else:
            return None
    index = int(fields[0]) if fields[0] else None
    year = int(fields[12]) if fields[12] else None
    return (index, date, *values, fields[11] or None, year, fields[13] or None)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_valid_lines_match_python_csv(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines = pq.read_table(f"{data_dir}/obs_csv_lines.parquet").to_pylist()
    expected = {}
    invalid = set()
    for r in lines:
        e = _expected(r["line"])
        if e is None:
            invalid.add(r["line_id"])
        elif e != "skip":
            expected[r["line_id"]] = e
    rows = jobs.read_observation_csv(spark, data_dir).collect()
    got = {r["line_id"]: tuple(r[c] for c in CSV_FIELDS) for r in rows}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert all(_same(a, b) for a, b in zip(got[k], e)), (k, got[k], e)
    parsed = parse_lines(spark.read.parquet(f"{data_dir}/obs_csv_lines.parquet"))
    assert {r["line_id"] for r in quarantine(parsed).collect()} == invalid


def test_made_up_lines(spark):
    # Made-up delivery lines covering quoting, bad numbers and layout faults.
    good = '7,2020-01-05,1.35,100.00,1,2,3,4,5,6,7,organic,2020,"Town, North"'
    lines = [
        (1, "f.csv", 1, "\ufeff" + CSV_HEADER),
        (2, "f.csv", 2, good + "\r"),
        (3, "f.csv", 3, "   "),
        (4, "f.csv", 4, good.replace("1.35", '"1,35"')),
        (5, "f.csv", 5, good.replace("2020-01-05", "01/05/2020")),
        (6, "f.csv", 6, good.replace("100.00", "1e400")),
        (7, "f.csv", 7, good.replace(",", ";")),
        (8, "f.csv", 8, good.replace("1.35", "NaN").replace(",organic,", ",,")),
        (9, "f.csv", 9, good + ",extra"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, line string")
    parsed = {r["line_id"]: r for r in parse_lines(df).collect()}
    assert sorted(parsed) == [2, 4, 5, 6, 7, 8, 9]
    assert parsed[2]["reason"] is None and parsed[2]["region"] == "Town, North" and parsed[2]["average_price"] == 1.35
    assert parsed[4]["reason"] == "average_price"
    assert parsed[5]["reason"] == "obs_date"
    assert parsed[6]["reason"] == "total_volume"
    assert parsed[7]["reason"] == "field_count"
    assert parsed[8]["reason"] is None and math.isnan(parsed[8]["average_price"]) and parsed[8]["type"] is None
    assert parsed[9]["reason"] == "field_count"


@pytest.mark.parametrize(
    ("index", "year", "region", "want"),
    [
        ("7", "2020", '"Town, North"', "Town, North"),
        ("7", "2020", '"Town, North"  ', "Town, North  "),
        ("7", "2020", 'ab"c,d"e', "abc,de"),
        ("7", "2020", '"the ""Old"" Town"', 'the "Old" Town'),
        ("", "", '""', None),
        (" 7 ", "2020", "Town", "invalid"),
        ("7", "+2020", "Town", "invalid"),
    ],
)
def test_quotes_and_integers(spark, index, year, region, want):
    line = f"{index},2020-01-05,1.5,1,1,1,1,1,1,1,1,organic,{year},{region}"
    row = parse_lines(spark.createDataFrame([(1, "a.csv", 2, line)], "line_id long, file_name string, line_no int, line string")).first()
    assert (row["reason"] is not None) == (want == "invalid")
    assert row["region"] == (None if want == "invalid" else want)
