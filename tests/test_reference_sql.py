"""Every job with reference SQL returns the same rows as DuckDB, on clean and odd tables."""

from __future__ import annotations

import pytest

from pricecast.plans import jobs
from pricecast.plans.reference_sql import REFERENCE_SQL
from tests.frames import assert_same_rows, duckdb_rows, spark_rows

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    actual = spark_rows(getattr(jobs, name)(spark, sf001))
    assert_same_rows(actual, duckdb_rows(sf001, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    actual = spark_rows(getattr(jobs, name)(spark, odd))
    assert_same_rows(actual, duckdb_rows(odd, REFERENCE_SQL[name]))
