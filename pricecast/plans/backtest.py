"""Walk-forward backtests.

A step trains on the train rows of one month (or, expanding, of every month
so far) and scores the eval rows of the next observed train month.  Linear
steps are fitted all at once from grouped moments; the trees of all steps grow
together, level by level (see ``pricecast.operators.trees``).
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.operators.linear import cumulative_moments, group_moments, prediction, solve_least_squares
from pricecast.operators.metrics import metric_report, regression_metrics
from pricecast.operators.periods import month_pairs, paired_steps, scorable_steps, training_horizon
from pricecast.operators.trees import fit_and_score_steps
from pricecast.schema import MODEL_FEATURES
from pricecast.sources.tables import shared_dir, stage


def step_pairs(rows: DataFrame, drop_last: int | None = None) -> DataFrame:
    """Numbered train months paired with the next train month.

    With ``drop_last`` only steps up to M - drop_last remain (M train months).
    """
    months = rows.where("is_train").select("year", "month").distinct()
    pairs = month_pairs(months)
    if drop_last is not None:
        pairs = training_horizon(pairs, drop_last)
    return paired_steps(pairs)


def step_moments(rows: DataFrame, features: list[str], expanding: bool = False) -> tuple[DataFrame, DataFrame]:
    """Moments of each step's train rows, and all month pairs.

    The train rows are read once, into one moment row per month that is
    checkpointed to the shared folder; the month pairs, the expanding sums
    and the solves all read that small table.
    """
    shared_dir(rows.sparkSession)
    moments = group_moments(rows.where("is_train"), ["year", "month"], features, "price").checkpoint(eager=True)
    all_pairs = month_pairs(moments.select("year", "month"))
    stepped = moments.join(F.broadcast(all_pairs), ["year", "month"])
    if expanding:
        stepped = cumulative_moments(stepped, "step", len(features))
    return stepped, all_pairs


def linear_step_fits(rows: DataFrame, features: list[str], expanding: bool = False, drop_last: int | None = None) -> DataFrame:
    """One least-squares fit per step: ``step, year, month, next_year, next_month, n, intercept, coef``."""
    stepped, all_pairs = step_moments(rows, features, expanding)
    fits = solve_least_squares(stepped.drop("year", "month", "next_year", "next_month"), ["step"], len(features))
    pairs = all_pairs if drop_last is None else training_horizon(all_pairs, drop_last)
    return paired_steps(pairs).join(F.broadcast(fits), "step")


def score_with_fits(rows: DataFrame, fits: DataFrame, features: list[str]) -> DataFrame:
    """Eval rows of each step's next month with ``step``, the step's train
    month (``train_year``, ``train_month``) and ``prediction``.

    The fit table has one row per month, so it is broadcast to the eval rows.
    """
    eval_rows = rows.where(~F.col("is_train"))
    keyed = fits.select(
        "step",
        F.col("year").alias("train_year"),
        F.col("month").alias("train_month"),
        F.col("next_year").alias("year"),
        F.col("next_month").alias("month"),
        "intercept",
        "coef",
    )
    scored = eval_rows.join(F.broadcast(keyed), ["year", "month"])
    return scored.withColumn("prediction", prediction(features)).drop("intercept", "coef")


def score_linear(rows: DataFrame, features: list[str] = MODEL_FEATURES, expanding: bool = False, drop_last: int | None = None) -> DataFrame:
    """Scored eval rows of every linear step with a unique fit."""
    fits = linear_step_fits(rows, features, expanding, drop_last)
    return score_with_fits(rows, fits, features)


def forecast_by_date(scored: DataFrame, with_step: bool = True) -> DataFrame:
    """Per scored date: mean actual and mean predicted price (unweighted)."""
    aggs = [F.avg("price").alias("avg_actual"), F.avg("prediction").alias("avg_prediction")]
    if with_step:
        aggs.insert(0, F.min("step").cast("int").alias("step"))
    return scored.groupBy("obs_date").agg(*aggs)


def volume_only_fits(rows: DataFrame) -> DataFrame:
    """Per train month: slope and intercept of price on total volume.

    slope = population covariance / population variance of the volume (0
    when the volume is constant); one grouped aggregate, all in the JVM.
    """
    train = rows.where("is_train")
    fits = train.groupBy("year", "month").agg(
        F.covar_pop("price", "total_volume").alias("__cov"),
        F.var_pop("total_volume").alias("__var"),
        F.avg("price").alias("__my"),
        F.avg("total_volume").alias("__mx"),
    )
    slope = F.when(F.col("__var") > 0, F.col("__cov") / F.col("__var")).otherwise(F.lit(0.0))
    fits = fits.withColumn("slope", slope).withColumn("intercept", F.col("__my") - F.col("slope") * F.col("__mx"))
    # One row per train month, checkpointed so the pairs and the fits read it once.
    shared_dir(rows.sparkSession)
    fits = fits.select("year", "month", "slope", "intercept").checkpoint(eager=True)
    pairs = paired_steps(month_pairs(fits.select("year", "month")))
    return pairs.join(F.broadcast(fits), ["year", "month"])


def volume_only_scored(rows: DataFrame) -> DataFrame:
    """Eval rows scored by the previous train month's volume-only line."""
    fits = volume_only_fits(rows).select(
        "step", F.col("next_year").alias("year"), F.col("next_month").alias("month"), "slope", "intercept"
    )
    eval_rows = rows.where(~F.col("is_train"))
    scored = eval_rows.join(F.broadcast(fits), ["year", "month"])
    return scored.withColumn("prediction", F.col("intercept") + F.col("slope") * F.col("total_volume"))


def tree_backtest(
    rows: DataFrame,
    kind: str | Estimator,
    run_dir: str,
    expanding: bool = False,
    drop_last: int | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Scored eval rows of a tree backtest (``forest``, ``boosted`` or an own estimator).

    The model table is staged once, partitioned by month, under ``run_dir``;
    only steps whose next month has eval rows are fitted.  The step list is
    one row per month, so it is small enough to drive the fits.
    """
    staged = stage(rows, f"{run_dir}/model_table", cluster_by=["year", "month", "row_index"], partition_by=("year", "month"))
    pairs = step_pairs(staged, drop_last)
    steps = scorable_steps(pairs, staged.where(~F.col("is_train")))
    step_list = [r.asDict() for r in steps.orderBy("step").collect()]
    return fit_and_score_steps(staged, step_list, kind, f"{run_dir}/scored", expanding, parallelism=parallelism)


def step_metrics(scored: DataFrame, pairs: DataFrame, p: int) -> DataFrame:
    """Per scored step: train month, scored month, ``n, rmse, r2, adj_r2``
    (``p`` predictors), rounded half-even to four decimals.

    The metrics are one grouped aggregate over the scored rows; the step
    table has one row per month, so it is broadcast onto the result.
    """
    m = metric_report(regression_metrics(scored, ["step"], p=p))
    return m.join(F.broadcast(pairs), "step").select(
        "step", "year", "month", "next_year", "next_month", "n", "rmse", "r2", "adj_r2"
    )
