"""Hand-sized cases for the operators' boundary rules."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from pricecast.functions.calendar import with_season_flags
from pricecast.operators import features as feat
from pricecast.operators import outliers, periods, profiling, projections
from pricecast.operators.metrics import metric_report, regression_metrics
from pricecast.operators.models import fit_model
from pricecast.plans import jobs
from pricecast.schema import OBSERVATION_SCHEMA


def test_exact_fences_keep_both_ends(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 13.0, None, float("nan")]], "price double")
    f = outliers.compute_fences(df, "price")
    assert (f.q1, f.q3, f.lower, f.upper) == (2.0, 6.0, -4.0, 12.0)
    kept = sorted(r["price"] for r in outliers.iqr_filter(df, "price", f).collect())
    assert kept == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0]
    share = {r["kind"]: (r["n"], r["pct"]) for r in outliers.outlier_share(df, "price", f).collect()}
    assert share == {"kept": (7, 70.0), "removed": (3, 30.0)}


def test_quartiles_of_empty_input_are_null(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "price double")
    row = outliers.quartiles(df, "price").first()
    assert row["q1"] is None and row["q3"] is None
    assert outliers.iqr_filter(df, "price").count() == 0


def test_approx_quartiles_within_rank_error(spark):
    values = [float(v) for v in np.random.default_rng(1).integers(0, 500, 5000)]
    df = spark.createDataFrame([(v,) for v in values], "price double")
    row = outliers.quartiles(df, "price", exact=False, rel_error=0.05).first()
    s = sorted(values)
    n = len(s)
    for q, p in ((row["q1"], 0.25), (row["q3"], 0.75)):
        lo = s.index(q) + 1
        hi = n - s[::-1].index(q)
        target = math.ceil(p * n)
        assert lo - 0.05 * n <= target <= hi + 0.05 * n


def test_season_flags_boundaries(spark):
    days = [(3, 20), (3, 21), (6, 20), (6, 21), (9, 22), (9, 23), (12, 20), (12, 21)]
    rows = [(dt.date(2021, m, d),) for m, d in days] + [(None,)]
    df = with_season_flags(spark.createDataFrame(rows, "obs_date date"), winter=True)
    got = [(r["spring"], r["summer"], r["autumn"], r["winter"]) for r in df.collect()]
    assert got == [
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (0, 1, 0, 0),
        (0, 0, 1, 0),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
        (0, 0, 0, 0),
    ]


def test_skewness_sample_form(spark):
    df = spark.createDataFrame([(v, 5.0, v if v < 3 else None) for v in [1.0, 2.0, 3.0, 4.0, 100.0]], "x double, c double, few double")
    got = {r["feature"]: r["skewness"] for r in profiling.feature_skewness(df, ["x", "c", "few"]).collect()}
    assert got["x"] == pytest.approx(2.232396, abs=1e-6)
    assert got["c"] == 0.0
    assert got["few"] is None


def test_density_matches_direct_sum(spark):
    values = [0.0, 1.0, 2.0, 3.0, 4.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = sorted(profiling.feature_density(df, ["x"]).collect(), key=lambda r: r["i"])
    v = np.array(values)
    h = v.std(ddof=1) * len(v) ** -0.2
    assert h == pytest.approx(1.145977, abs=1e-6)
    grid = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
    assert len(rows) == 200
    assert [r["x"] for r in rows] == pytest.approx(list(grid), rel=1e-12)
    assert [r["density"] for r in rows] == pytest.approx(list(dens), rel=1e-12)
    at2 = np.exp(-0.5 * ((2.0 - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
    assert at2 == pytest.approx(0.195149, abs=1e-6)


def test_density_of_constant_column_is_empty(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert profiling.feature_density(df, ["x"]).count() == 0


def test_tied_categories_index_alphabetically(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",)], "category string")
    got = {r["category"]: (r["category_index"], r["category_vec"]) for r in feat.one_hot_categories(df).collect()}
    assert got == {"a": (0.0, [1.0]), "b": (1.0, [0.0])}


def test_category_trim_and_case(spark):
    # Made-up type labels with tabs, no-break spaces and mixed case.
    df = spark.createDataFrame([(" Organic\t",), ("organic ",), ("CONVENTIONAL",), ("  ",), (None,)], "type string")
    labelled = feat.with_label_and_category(df.withColumn("average_price", df["type"].isNull().cast("double")))
    got = [r["category"] for r in labelled.collect()]
    assert got == ["organic", "organic", "conventional", "", None]
    share = {r["category"]: r["n"] for r in profiling.category_share(labelled).collect()}
    assert share == {"organic": 2, "conventional": 1, None: 2}


def test_standardize_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = [r["scaled"] for r in feat.standardize(df, ["a", "b"]).orderBy("a").collect()]
    assert got == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_metrics_and_report(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0), (5.0, 7.0)], "price double, prediction double")
    one = regression_metrics(df.withColumn("g", df["price"] * 0), ["g"], p=1).first()
    assert one["rmse"] == pytest.approx(0.894427, abs=1e-6)
    assert one["r2"] == pytest.approx(0.6, abs=1e-12)
    assert one["adj_r2"] == pytest.approx(0.466667, abs=1e-6)
    four = regression_metrics(df.withColumn("g", df["price"] * 0), ["g"], p=4).first()
    assert four["adj_r2"] is None
    report = metric_report(regression_metrics(df.withColumn("g", df["price"] * 0), ["g"], p=1)).first()
    assert report["rmse"] == 0.8944 and report["adj_r2"] == 0.4667


def test_constant_label_has_no_r2(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "price double, prediction double")
    row = regression_metrics(df.withColumn("g", df["price"] * 0), ["g"]).first()
    assert row["rmse"] == 1.0 and row["r2"] is None and row["adj_r2"] is None


def test_horizon_drops_last_months(spark):
    months = spark.createDataFrame([(2000 + i // 12, i % 12 + 1) for i in range(37)], "year int, month int")
    pairs = periods.month_pairs(months)
    assert periods.training_horizon(pairs, 35).count() == 2
    assert periods.training_horizon(pairs, 1).count() == 36
    gap = periods.month_pairs(spark.createDataFrame([(2020, 1), (2020, 2), (2020, 4)], "year int, month int"))
    assert [tuple(r) for r in gap.orderBy("step").collect()] == [(1, 2020, 1, 2020, 2), (2, 2020, 2, 2020, 4), (3, 2020, 4, None, None)]


def test_positions_are_dense_and_ordered(spark):
    rows = [(dt.date(2020, 1, 1 + (i * 7) % 28), i % 50) for i in range(400)]
    df = spark.createDataFrame(rows, "obs_date date, row_index int").repartition(7)
    got = projections.with_positions(df, ["obs_date", "row_index"]).collect()
    assert sorted(r["pos"] for r in got) == list(range(1, 401))
    by_pos = [(r["obs_date"], r["row_index"]) for r in sorted(got, key=lambda r: r["pos"])]
    assert by_pos == sorted(by_pos)


def test_keyed_split_is_stable_and_repeats_share_a_side(spark):
    df = spark.createDataFrame([(i % 300,) for i in range(1000)], "row_index bigint")
    a = {r["row_index"]: r["is_train"] for r in feat.with_split(df.repartition(3)).collect()}
    b = {r["row_index"]: r["is_train"] for r in feat.with_split(df.repartition(11)).collect()}
    assert a == b
    assert 0.7 < sum(a.values()) / len(a) < 0.9


def test_exact_quartiles_over_several_partitions(spark):
    values = [float(v) for v in np.random.default_rng(7).integers(0, 2000, 3000)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "price double").repartition(5)
    found = outliers.quartiles(df, "price").first()
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(clean)
    assert (found["q1"], found["q3"]) == (clean[math.ceil(0.25 * n) - 1], clean[math.ceil(0.75 * n) - 1])
    assert tuple(outliers.quartiles(df.where("price < 0"), "price").first()) == (None, None)


@pytest.fixture
def many_partitions(spark):
    """Small tables keep all their shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_results_come_in_order(spark, sf0001, many_partitions):
    placed = jobs.sort_chronological(spark, sf0001)
    assert placed.rdd.getNumPartitions() > 1
    rows = placed.collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["obs_date"] is not None, r["obs_date"], r["row_index"]) for r in rows if r["obs_date"]]
    assert keys == sorted(keys)
    dates = [r["obs_date"] for r in jobs.rows_per_date(spark, sf0001).collect() if r["obs_date"]]
    assert dates == sorted(dates)
    months = [tuple(r) for r in jobs.observed_months(spark, sf0001).collect()]
    assert months == sorted(months)


def test_profile_holds_large_indexes(spark, tmp_path):
    row = (1 << 33, dt.date(2020, 1, 5), 1.5, *(1.0,) * 8, "organic", 2020, "Town")
    spark.createDataFrame([row] * 3, OBSERVATION_SCHEMA).write.parquet(str(tmp_path / "price_obs.parquet"))
    assert any(r["idx"] == 1 << 33 for r in jobs.data_profile(spark, str(tmp_path)).collect())


def test_own_estimator_and_unseen_category(spark):
    rows = [(float(i), *(float(i),) * 5, 2020, 1, "organic") for i in range(20)]
    names = "price double, total_volume double, plu_4046 double, plu_4225 double, plu_4770 double, total_bags double, year int, month int, category string"
    train = spark.createDataFrame(rows, names)
    unseen = train.withColumn("category", F.lit("other"))
    for kind in ("linear", DecisionTreeRegressor(featuresCol="features", labelCol="price")):
        scored = fit_model(train, kind).transform(unseen).select("prediction").collect()
        assert len(scored) == 20 and all(math.isfinite(r["prediction"]) for r in scored)
