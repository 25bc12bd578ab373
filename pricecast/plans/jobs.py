"""Runnable jobs over a folder of Parquet tables.

Each job takes a ``SparkSession`` and the folder holding the tables
``price_obs`` (observations), ``forecast_messages`` (the forecast topic) and
``obs_csv_lines`` (raw CSV deliveries), and returns a ``DataFrame``.  Jobs
that write (stream sinks, published messages, staged tables) write under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.calendar import with_calendar_parts, with_season_flags
from pricecast.functions.columns import CATEGORY_TRIM_CHARS, is_number
from pricecast.functions.messages import decode_forecasts, double_encoded, message_text, plain_forecast_json
from pricecast.operators import features as feat
from pricecast.operators import outliers, periods, profiling, projections
from pricecast.operators.drift import drift_by_file
from pricecast.operators.linear import fit_groups
from pricecast.operators.metrics import metric_report, regression_metrics
from pricecast.operators.price_model import price_model
from pricecast.operators.trees import BOOSTED_DEPTH, BOOSTED_ROUNDS, boosted, ensemble_summary, fit_per_month
from pricecast.plans import ablation, backtest, boosting, forecast_value
from pricecast.plans.comparison import compare_models
from pricecast.plans.publish import forecast_messages, publish
from pricecast.schema import MODEL_FEATURES, NUMERIC_FEATURES, SALES_COLUMNS, SEASON_COLUMNS
from pricecast.sources.csv_lines import load_deliveries, parse_lines
from pricecast.sources.tables import (
    new_run_dir,
    read_csv_lines,
    read_messages,
    read_observations,
    stage,
    table_path,
)
from pricecast.streaming import forecasts as streams
from pricecast.streaming.accuracy import read_accuracy, run_accuracy
from pricecast.streaming.deliveries import delivery_stream, read_scored, run_scoring
from pricecast.streaming.settlement import follow_forecasts, follow_prices, settled_forecasts

log = logging.getLogger(__name__)

#: The series table that consumers of the forecast topic append to.
SERIES_SCHEMA = "msg_offset bigint, obs_date date, avg_actual double, avg_prediction double, corrupt string"

# ---------------------------------------------------------------- inputs

def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation export with its fixed schema."""
    return read_observations(spark, table_path(data_dir, "price_obs"))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with ``price`` and normalized ``category``."""
    return feat.with_label_and_category(observations(spark, data_dir))


def kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations within the exact price fences."""
    lab = labelled(spark, data_dir)
    return feat.kept_rows(lab, outliers.compute_fences(lab, "price"))


def model_rows(spark: SparkSession, data_dir: str, seasons: bool = False) -> DataFrame:
    """Cleaned model table with features, indicator and keyed split."""
    return feat.model_table(observations(spark, data_dir), seasons=seasons)


def message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast topic as a bounded table."""
    return read_messages(spark, table_path(data_dir, "forecast_messages"))


# ---------------------------------------------------------------- projections

def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of observation rows, repeats and NULLs included."""
    return profiling.row_count(observations(spark, data_dir))


def drop_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations without the leftover export index (missing names ignored)."""
    return projections.drop_columns(observations(spark, data_dir), ["row_index", "Unnamed: 0"])


def select_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training columns, with year and month taken from the date."""
    obs = with_calendar_parts(observations(spark, data_dir))
    return obs.select(*SALES_COLUMNS, "year", "month", "type")


def rename_to_standard_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation columns under the engine's standard names."""
    return projections.rename_columns(
        observations(spark, data_dir),
        {"average_price": "price", "type": "category"},
        keep=["obs_date", "price", *SALES_COLUMNS, "category"],
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month and day of each observation date, replacing the exported year."""
    obs = with_calendar_parts(observations(spark, data_dir), day=True)
    return obs.select("row_index", "obs_date", "year", "month", "day")


def season_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spring, summer and autumn flags of each observation date."""
    obs = with_season_flags(observations(spark, data_dir))
    return obs.select("row_index", "obs_date", *SEASON_COLUMNS)


def season_flags_with_winter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season flags including winter (21 Dec - 19 Mar)."""
    obs = with_season_flags(observations(spark, data_dir), winter=True)
    return obs.select("row_index", "obs_date", *SEASON_COLUMNS, "winter")


def month_slice(spark: SparkSession, data_dir: str, year: int = 2019, month: int = 3) -> DataFrame:
    """All observations of one calendar month (March 2019 by default)."""
    return periods.month_slice(observations(spark, data_dir), year, month)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First ten observations by date (NULL last) and index, with the training columns."""
    obs = with_calendar_parts(observations(spark, data_dir))
    top = projections.preview(obs, n, [F.asc_nulls_last("obs_date"), F.asc("row_index")])
    return top.select("row_index", *SALES_COLUMNS, "year", "month", "type")


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with a date, numbered in ascending (date, index) order."""
    obs = observations(spark, data_dir).where(F.col("obs_date").isNotNull())
    obs = obs.select("obs_date", "row_index", "average_price")
    ordered = projections.with_positions(obs, ["obs_date", "row_index"])
    return ordered.select("pos", "obs_date", "row_index", "average_price")


# ---------------------------------------------------------------- outliers

def price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact first and third quartiles of the price."""
    return outliers.quartiles(observations(spark, data_dir), "average_price", exact=True)


def price_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles at 5% relative rank error, one pass."""
    return outliers.quartiles(observations(spark, data_dir), "average_price", exact=False, rel_error=0.05)


def price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and interquartile fences (k = 1.5) of the price."""
    return outliers.fences_frame(observations(spark, data_dir), "average_price")


def remove_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations within the exact fences, all columns unchanged."""
    return outliers.iqr_filter(observations(spark, data_dir), "average_price")


def remove_price_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations within fences from approximate quartiles (5% relative error)."""
    return outliers.iqr_filter(observations(spark, data_dir), "average_price", exact=False, rel_error=0.05)


def outlier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and removed row counts under the exact fences, with percentages."""
    obs = observations(spark, data_dir)
    return outliers.outlier_share(obs, "average_price", outliers.compute_fences(obs, "average_price"))


def outlier_share_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and removed row counts under approximate fences."""
    obs = observations(spark, data_dir)
    fences = outliers.compute_fences(obs, "average_price", exact=False, rel_error=0.05)
    return outliers.outlier_share(obs, "average_price", fences)


def outlier_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, rows kept and removed by the global fences."""
    obs = observations(spark, data_dir)
    return outliers.outlier_share_by_month(obs, "average_price", outliers.compute_fences(obs, "average_price"))


# ---------------------------------------------------------------- profiling

def rows_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept observations per date (NULL dates as one row)."""
    return profiling.rows_per_date(kept(spark, data_dir))


def daily_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean kept price per date: the actual price series."""
    return profiling.daily_mean(kept(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept observations per category with their share."""
    return profiling.category_share(kept(spark, data_dir))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept observations per month and category with the category's share of the month."""
    return profiling.category_share_by_month(kept(spark, data_dir))


def category_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean kept price per category."""
    return profiling.category_mean(kept(spark, data_dir))


def observed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months present among kept observations."""
    return periods.observed_months(kept(spark, data_dir)).orderBy("year", "month")


def feature_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample skewness of the five sales columns before cleaning."""
    return profiling.feature_skewness(observations(spark, data_dir), SALES_COLUMNS)


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of the five sales columns on a 200-point grid, before cleaning."""
    return profiling.feature_density(observations(spark, data_dir), SALES_COLUMNS)


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiling pass in one long table ``section, item, idx, metric, value``.

    Sections: preview (first ten rows, ``idx`` = row index, one row per
    numeric column), density (``idx`` = grid point, metrics x and density),
    skewness, outliers (kept and removed counts and shares), category_share
    and category_mean.
    """
    obs = observations(spark, data_dir)
    lab = feat.with_label_and_category(obs)
    fences = outliers.compute_fences(lab, "price")
    kept_rows = feat.kept_rows(lab, fences)

    def long(df: DataFrame, section: str, item, idx, metrics: list[str]) -> DataFrame:
        stacked = ", ".join(f"'{m}', CAST(`{m}` AS DOUBLE)" for m in metrics)
        return df.select(
            F.lit(section).alias("section"),
            item.cast("string").alias("item"),
            idx.cast("bigint").alias("idx"),
            F.expr(f"stack({len(metrics)}, {stacked}) AS (metric, value)"),
        )

    parts = [
        long(preview_rows(spark, data_dir), "preview", F.col("type"), F.col("row_index"), SALES_COLUMNS + ["year", "month"]),
        long(profiling.feature_density(obs, SALES_COLUMNS), "density", F.col("feature"), F.col("i"), ["x", "density"]),
        long(profiling.feature_skewness(obs, SALES_COLUMNS), "skewness", F.col("feature"), F.lit(None), ["skewness"]),
        long(outliers.outlier_share(lab, "price", fences), "outliers", F.col("kind"), F.lit(None), ["n", "pct"]),
        long(profiling.category_share(kept_rows), "category_share", F.col("category"), F.lit(None), ["n", "pct"]),
        long(profiling.category_mean(kept_rows), "category_mean", F.col("category"), F.lit(None), ["avg_price"]),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- features

def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories indexed by kept-row frequency, most frequent first."""
    return feat.category_counts(kept(spark, data_dir)).select("category", "n", "category_index")


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot lists of the indexed categories, last slot dropped."""
    return feat.one_hot_categories(kept(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned row's numeric inputs as one list, in feature order."""
    rows = model_rows(spark, data_dir)
    return rows.select("row_index", feat.assemble(NUMERIC_FEATURES).alias("numeric"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric inputs centred and scaled over the cleaned table."""
    rows = model_rows(spark, data_dir)
    return feat.standardize(rows, NUMERIC_FEATURES, out="scaled").select("row_index", "scaled")


def linear_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model inputs: scaled numeric columns then the indicator, with the label."""
    return feat.linear_features(model_rows(spark, data_dir)).select("row_index", "price", "features")


def tree_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree model inputs: raw numeric columns and the indicator, with the label."""
    return feat.tree_features(model_rows(spark, data_dir)).select("row_index", "price", "features")


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or eval side of every distinct row index under the keyed 80/20 split."""
    keys = observations(spark, data_dir).select("row_index").distinct()
    return feat.with_split(keys).select(
        "row_index", F.when(F.col("is_train"), "train").otherwise("eval").alias("side")
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of an independent 80/20 random split with seed 42."""
    rows = feat.random_split_flag(observations(spark, data_dir))
    return rows.groupBy(F.when(F.col("is_train"), "train").otherwise("eval").alias("side")).agg(
        F.count(F.lit(1)).alias("n")
    )


def keyed_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, kept rows on the train and eval side of the keyed split."""
    rows = _kept_with_split(spark, data_dir)
    return rows.groupBy("year", "month").agg(
        F.count_if(F.col("is_train")).alias("train_rows"),
        F.count_if(~F.col("is_train")).alias("eval_rows"),
    )


# ---------------------------------------------------------------- periods

def _kept_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with a date, their calendar month and their side of the keyed split."""
    return feat.with_split(with_calendar_parts(kept(spark, data_dir).where(F.col("obs_date").isNotNull())))


def month_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train months numbered ascending, each paired with the next train month."""
    rows = _kept_with_split(spark, data_dir)
    return periods.month_pairs(rows.where("is_train").select("year", "month").distinct())


def training_horizon(spark: SparkSession, data_dir: str, drop_last: int = 35) -> DataFrame:
    """Train-month steps other than the last 35."""
    return periods.training_horizon(month_pairs(spark, data_dir), drop_last)


def scorable_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps whose next month has eval rows, with their count."""
    rows = _kept_with_split(spark, data_dir)
    pairs = periods.month_pairs(rows.where("is_train").select("year", "month").distinct())
    return periods.scorable_steps(pairs, rows.where(~F.col("is_train")))


# ---------------------------------------------------------------- linear backtests

def volume_only_rows(obs: DataFrame) -> DataFrame:
    """Kept rows with a date and a volume, with calendar parts and the keyed split."""
    lab = feat.with_label_and_category(obs)
    rows = feat.kept_rows(lab, outliers.compute_fences(lab, "price"))
    rows = rows.where(F.col("obs_date").isNotNull() & is_number("total_volume"))
    return feat.with_split(with_calendar_parts(rows))


def volume_only_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest whole forecast: price on volume per month, next month scored, averaged per date."""
    scored = backtest.volume_only_scored(volume_only_rows(observations(spark, data_dir)))
    return backtest.forecast_by_date(scored, with_step=False)


def fit_linear_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares fit per train month: intercept and eight coefficients."""
    train = model_rows(spark, data_dir).where("is_train")
    return fit_groups(train, ["year", "month"], MODEL_FEATURES, "price").select(
        F.col("year").cast("int"), F.col("month").cast("int"), "n", "intercept", "coef"
    )


def score_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eval rows of each month scored by the previous train month's least-squares fit."""
    return backtest.score_linear(model_rows(spark, data_dir)).select("step", "row_index", "price", "prediction")


def walk_forward_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-month linear backtest averaged per scored date."""
    scored = backtest.score_linear(model_rows(spark, data_dir))
    return backtest.forecast_by_date(scored).select("obs_date", "step", "avg_actual", "avg_prediction")


def walk_forward_expanding_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding linear backtest: step k trains on the first k train months."""
    scored = backtest.score_linear(model_rows(spark, data_dir), expanding=True)
    return backtest.forecast_by_date(scored).select("obs_date", "step", "avg_actual", "avg_prediction")


def walk_forward_linear_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-month linear backtest with the season flags as extra features."""
    rows = model_rows(spark, data_dir, seasons=True)
    scored = backtest.score_linear(rows, MODEL_FEATURES + SEASON_COLUMNS)
    return backtest.forecast_by_date(scored).select("obs_date", "step", "avg_actual", "avg_prediction")


def _linear_step_metrics(spark: SparkSession, data_dir: str, p: int = 8) -> DataFrame:
    """Per step of the single-month linear backtest: months, n, RMSE, R2, adjusted R2."""
    scored = backtest.score_linear(model_rows(spark, data_dir))
    keys = ["step", "train_year", "train_month", "year", "month"]
    metrics = regression_metrics(scored, keys, p=p)
    return metrics.withColumnsRenamed(
        {"year": "next_year", "month": "next_month"}
    ).withColumnsRenamed({"train_year": "year", "train_month": "month"})


def rmse_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the single-month linear backtest per step."""
    m = _linear_step_metrics(spark, data_dir)
    return m.select("step", "year", "month", "next_year", "next_month", "n", "rmse")


def r2_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 of the single-month linear backtest per step."""
    m = _linear_step_metrics(spark, data_dir)
    return m.select("step", "year", "month", "next_year", "next_month", "n", "r2")


def adjusted_r2_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 and adjusted R2 (eight predictors) per step."""
    m = _linear_step_metrics(spark, data_dir)
    return m.select("step", "year", "month", "next_year", "next_month", "n", "r2", "adj_r2")


def step_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, R2 and adjusted R2 per step, rounded half-even to four decimals."""
    m = metric_report(_linear_step_metrics(spark, data_dir))
    return m.select("step", "n", "rmse", "r2", "adj_r2")


def tree_step_metrics(spark: SparkSession, data_dir: str, kind: str = "boosted") -> DataFrame:
    """Per step of a single-month tree backtest (boosted by default): the train
    month, the scored month, n, RMSE, R2 and adjusted R2 with the model's eight
    predictors, rounded half-even to four decimals."""
    run_dir = new_run_dir(spark, f"step-metrics-{kind}")
    scored = backtest.tree_backtest(model_rows(spark, data_dir), kind, run_dir)
    # Scored rows carry only the step number; the month pairs come from the
    # staged model table the backtest wrote.
    pairs = backtest.step_pairs(spark.read.parquet(f"{run_dir}/model_table"))
    return backtest.step_metrics(scored, pairs, len(MODEL_FEATURES))


def rmse_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the single-month linear backtest per step and category."""
    scored = backtest.score_linear(model_rows(spark, data_dir))
    return regression_metrics(scored, ["step", "category"]).select("step", "category", "n", "rmse")


def naive_forecast_comparison(spark: SparkSession, data_dir: str, kind: str | Estimator = "linear") -> DataFrame:
    """Error of a model kind per backtest step beside those of last month's and last year's mean price."""
    return forecast_value.naive_forecast_comparison(model_rows(spark, data_dir), kind, new_run_dir(spark, "naive-forecasts"))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range around each linear forecast that held 80% of the prices before, and how many it holds now."""
    return forecast_value.forecast_ranges(backtest.score_linear(model_rows(spark, data_dir)), new_run_dir(spark, "forecast-ranges"))


def market_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a least-squares model for each market on the last twelve months, beside the shared one's."""
    obs = observations(spark, data_dir)
    rows = feat.model_table(obs.withColumn("market", F.nullif(F.btrim("region", F.lit(CATEGORY_TRIM_CHARS)), F.lit(""))), keep=("market",))
    return forecast_value.market_models(rows)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the expanding linear backtest with all inputs and without each of them."""
    return ablation.feature_ablation(model_rows(spark, data_dir))


# ---------------------------------------------------------------- tree models

def _tree_walk_forward(spark: SparkSession, data_dir: str, kind: str | Estimator, expanding: bool) -> DataFrame:
    rows = model_rows(spark, data_dir)
    run_dir = new_run_dir(spark, f"walk-forward-{kind}")
    scored = backtest.tree_backtest(rows, kind, run_dir, expanding=expanding)
    return backtest.forecast_by_date(scored).select("obs_date", "step", "avg_actual", "avg_prediction")


def walk_forward_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-month backtest with a 100-tree random forest per step."""
    return _tree_walk_forward(spark, data_dir, "forest", expanding=False)


def walk_forward_boosted(spark: SparkSession, data_dir: str, rounds: int = BOOSTED_ROUNDS, depth: int = BOOSTED_DEPTH) -> DataFrame:
    """Single-month backtest with boosted trees per step."""
    return _tree_walk_forward(spark, data_dir, boosted(rounds=rounds, depth=depth), expanding=False)


def walk_forward_expanding_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding backtest with a 100-tree random forest."""
    return _tree_walk_forward(spark, data_dir, "forest", expanding=True)


def walk_forward_expanding_boosted(spark: SparkSession, data_dir: str, rounds: int = BOOSTED_ROUNDS, depth: int = BOOSTED_DEPTH) -> DataFrame:
    """Expanding backtest with boosted trees."""
    return _tree_walk_forward(spark, data_dir, boosted(rounds=rounds, depth=depth), expanding=True)


def _fit_tree_months(spark: SparkSession, data_dir: str, kind: str | Estimator) -> DataFrame:
    rows = model_rows(spark, data_dir)
    staged = stage(rows, f"{new_run_dir(spark, f'fit-{kind}')}/model_table", cluster_by=["year", "month", "row_index"], partition_by=("year", "month"))
    months = [(r["year"], r["month"]) for r in staged.where("is_train").select("year", "month").distinct().collect()]
    fitted = fit_per_month(staged, sorted(months), kind)
    counts = staged.where("is_train").groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"))
    summary = spark.createDataFrame(
        [(y, m, *ensemble_summary(model)) for y, m, model in fitted],
        "year int, month int, trees int, importances array<double>",
    )
    return summary.join(counts, ["year", "month"]).select("year", "month", "n", "trees", "importances")


def fit_forest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 100-tree forest per train month: tree count and feature importances."""
    return _fit_tree_months(spark, data_dir, "forest")


def fit_boosted_month(spark: SparkSession, data_dir: str, rounds: int = BOOSTED_ROUNDS, depth: int = BOOSTED_DEPTH) -> DataFrame:
    """Boosted trees per train month: tree count and feature importances."""
    return _fit_tree_months(spark, data_dir, boosted(rounds=rounds, depth=depth))


def fit_chosen_model(spark: SparkSession, data_dir: str, kind: str = "boosted") -> DataFrame:
    """Fit features and estimator of one model kind as one pipeline; score the eval rows."""
    from pricecast.operators.models import fit_model

    rows = model_rows(spark, data_dir)
    model = fit_model(rows.where("is_train"), kind)
    return model.transform(rows.where(~F.col("is_train"))).select("row_index", "price", "prediction")


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of six sizes of the boosted trees on the last twelve months; the best one is fitted again and saved."""
    errors, _ = boosting.tune_boosted_trees(model_rows(spark, data_dir), new_run_dir(spark, "tune-boosted"))
    return errors


def forecast_next_month(spark: SparkSession, data_dir: str, regressor: Estimator | None = None) -> DataFrame:
    """Forecast of each category's mean price for the month after the last observed one."""
    return boosting.forecast_next_month(model_rows(spark, data_dir), new_run_dir(spark, "next-month"), regressor)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, forest and boosted models fitted on the first month and scored on the second."""
    lab = feat.with_label_and_category(observations(spark, data_dir))
    kept_rows = feat.kept_rows(lab, outliers.compute_fences(lab, "price"))
    rows = feat.with_indicator(feat.scorable(kept_rows), kept_rows)
    return compare_models(rows)


# ---------------------------------------------------------------- end to end

def _backtest_publish(spark: SparkSession, data_dir: str, kind: str | Estimator) -> DataFrame:
    run_dir = new_run_dir(spark, f"backtest-publish-{kind}")
    rows = model_rows(spark, data_dir)
    if kind == "linear":
        scaled = feat.standardize(rows, NUMERIC_FEATURES, out="__scaled")
        names = [f"scaled_{i}" for i in range(len(NUMERIC_FEATURES))]
        scaled = scaled.withColumns({n: F.col("__scaled")[i] for i, n in enumerate(names)}).drop("__scaled")
        scored = backtest.score_linear(scaled, names + ["indicator"], drop_last=35)
    else:
        scored = backtest.tree_backtest(rows, kind, run_dir, drop_last=35)
    scored = stage(scored.select("step", "obs_date", "price", "prediction"), f"{run_dir}/scored_rows")
    step_rmse = regression_metrics(scored, ["step"]).select("step", "n", "rmse")
    step_rmse.write.mode("overwrite").parquet(f"{run_dir}/step_rmse")
    for r in spark.read.parquet(f"{run_dir}/step_rmse").orderBy("step").collect():
        log.info("step %s: RMSE on %s scored rows = %s", r["step"], r["n"], r["rmse"])
    forecasts = stage(backtest.forecast_by_date(scored, with_step=False), f"{run_dir}/forecasts")
    publish(forecast_messages(forecasts, double=True), f"{run_dir}/messages")
    return forecasts.select("obs_date", "avg_actual", "avg_prediction")


def backtest_publish(spark: SparkSession, data_dir: str, rounds: int = BOOSTED_ROUNDS, depth: int = BOOSTED_DEPTH) -> DataFrame:
    """The forecasting script end to end with its default boosted-tree model."""
    return _backtest_publish(spark, data_dir, boosted(rounds=rounds, depth=depth))


def backtest_publish_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasting script end to end with the linear model on scaled features."""
    return _backtest_publish(spark, data_dir, "linear")


def backtest_publish_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasting script end to end with the random forest."""
    return _backtest_publish(spark, data_dir, "forest")


def publish_forecast_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-only forecasts published as double-encoded messages in date order."""
    run_dir = new_run_dir(spark, "publish")
    forecasts = stage(volume_only_forecast(spark, data_dir), f"{run_dir}/forecasts")
    messages = stage(forecast_messages(forecasts, double=True), f"{run_dir}/message_table")
    publish(messages, f"{run_dir}/messages")
    return messages


# ---------------------------------------------------------------- messages

def parse_forecast_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded in either encoding; bad ones kept in ``corrupt``."""
    texts = message_table(spark, data_dir).select("msg_offset", message_text("value").alias("text"))
    return decode_forecasts(texts).select("msg_offset", "obs_date", "avg_actual", "avg_prediction", "corrupt")


def _good_records(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = message_table(spark, data_dir).select("msg_offset", message_text("value").alias("text"))
    return decode_forecasts(texts).where(F.col("text").isNotNull() & F.col("corrupt").isNull())


def encode_forecast_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed records re-encoded plain and double-encoded."""
    plain = _good_records(spark, data_dir).withColumn("plain", plain_forecast_json())
    return plain.select("msg_offset", "plain", double_encoded("plain").alias("doubled"))


def forecast_message_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records decoded, re-encoded in the double form and decoded again."""
    again = _good_records(spark, data_dir).select(
        "msg_offset", double_encoded(plain_forecast_json()).alias("text")
    )
    return decode_forecasts(again).select("msg_offset", "obs_date", "avg_actual", "avg_prediction")


# ---------------------------------------------------------------- streams

def subscribe_forecast_stream(spark: SparkSession, data_dir: str, starting: str = "earliest") -> DataFrame:
    """The topic read as a stream, appended as text with its position."""
    run_dir = new_run_dir(spark, "subscribe")
    topic = streams.message_stream(spark, table_path(data_dir, "forecast_messages"), starting=starting, start_at=f"{run_dir}/start")
    stream = streams.with_text(topic)
    streams.run_append(stream, f"{run_dir}/sink", f"{run_dir}/checkpoint")
    return streams.read_sink(spark, f"{run_dir}/sink", "msg_offset bigint, published_at timestamp, text string")


def stream_first_messages(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """The first 16 messages of the stream, whatever their content."""
    run_dir = new_run_dir(spark, "first-messages")
    stream = streams.message_stream(spark, table_path(data_dir, "forecast_messages"))
    stream = stream.select("msg_offset", message_text("value").alias("text"))
    streams.run_first_n(stream, n, f"{run_dir}/sink", f"{run_dir}/checkpoint")
    return streams.read_sink(spark, f"{run_dir}/sink", "msg_offset bigint, text string").select("msg_offset", "text")


def stream_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded and appended to the series table as it arrives."""
    run_dir = new_run_dir(spark, "series")
    stream = streams.decoded(streams.message_stream(spark, table_path(data_dir, "forecast_messages")))
    streams.run_append(stream, f"{run_dir}/sink", f"{run_dir}/checkpoint")
    return streams.read_sink(spark, f"{run_dir}/sink", SERIES_SCHEMA)


def forecast_series_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appended series reduced to one row per forecast date, latest delivery winning."""
    return streams.latest_per_date(stream_forecast_series(spark, data_dir))


def forecast_consumer(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """The consumer end to end: decode the first 16 messages of the stream and append them to the series table."""
    run_dir = new_run_dir(spark, "consumer")
    stream = streams.message_stream(spark, table_path(data_dir, "forecast_messages"))
    streams.run_first_n(stream, n, f"{run_dir}/sink", f"{run_dir}/checkpoint", decode=streams.decoded)
    return streams.read_sink(spark, f"{run_dir}/sink", SERIES_SCHEMA).drop("batch")


def stream_forecast_accuracy(spark: SparkSession, data_dir: str, source: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Error of the published forecasts per forecast month, after following the topic from its start.

    ``source`` may name a Kafka topic (with ``fmt="kafka"``) or another folder of messages.
    """
    run_dir = new_run_dir(spark, "accuracy")
    messages = streams.message_stream(spark, source or table_path(data_dir, "forecast_messages"), fmt=fmt, options=options)
    run_accuracy(messages, f"{run_dir}/accuracy", f"{run_dir}/checkpoint")
    return read_accuracy(spark, f"{run_dir}/accuracy")


# ---------------------------------------------------------------- CSV deliveries

def read_observation_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate delivered CSV lines: valid rows to the table, the rest to quarantine."""
    run_dir = new_run_dir(spark, "csv-load")
    lines = read_csv_lines(spark, table_path(data_dir, "obs_csv_lines"))
    valid, _ = load_deliveries(lines, f"{run_dir}/deliveries")
    return valid


def score_deliveries(spark: SparkSession, data_dir: str, regressor: Transformer | None = None) -> DataFrame:
    """Score delivered lines as they arrive with a model trained once on the observation history.

    ``regressor`` is any fitted model on the tree features; without one, least squares are fitted.  The
    model is saved and loaded again, so the stream can go on with it after a restart.
    """
    run_dir = new_run_dir(spark, "score-deliveries")
    price_model(model_rows(spark, data_dir), regressor).write().save(f"{run_dir}/model")
    model = PipelineModel.load(f"{run_dir}/model")
    run_scoring(delivery_stream(spark, table_path(data_dir, "obs_csv_lines")), model, f"{run_dir}/scored", f"{run_dir}/checkpoint")
    return read_scored(spark, f"{run_dir}/scored")


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each delivered file's prices and sales stray from the observation history."""
    lines = parse_lines(read_csv_lines(spark, table_path(data_dir, "obs_csv_lines"))).where("reason is null")
    return drift_by_file(lines, observations(spark, data_dir), ["average_price", *SALES_COLUMNS])


def settle_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published forecasts against the prices delivered later, with the dates that are still open."""
    run_dir = new_run_dir(spark, "settle-forecasts")
    fences = outliers.compute_fences(observations(spark, data_dir), "average_price")
    follow_forecasts(streams.message_stream(spark, table_path(data_dir, "forecast_messages")), f"{run_dir}/table", f"{run_dir}/forecasts-checkpoint")
    follow_prices(delivery_stream(spark, table_path(data_dir, "obs_csv_lines")), fences, f"{run_dir}/table", f"{run_dir}/prices-checkpoint")
    return settled_forecasts(spark, f"{run_dir}/table")
