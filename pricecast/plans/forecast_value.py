"""What the price model is worth: against naive forecasts, by its usual errors, and for single markets."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.linear import fit_groups, prediction
from pricecast.plans.backtest import score_linear, step_pairs, tree_backtest
from pricecast.schema import MODEL_FEATURES
from pricecast.sources.tables import stage

#: Coarse error bins of a price unit; a quantile is looked for in one of them.
BINS = 100


def _rmse(name: str):
    """Root mean squared error of a forecast; NULL if any row lacks it."""
    return F.when(F.count(name) == F.count(F.lit(1)), F.sqrt(F.avg((F.col("price") - F.col(name)) ** 2)))


def naive_forecast_comparison(rows: DataFrame, kind: str | Estimator, run_dir: str) -> DataFrame:
    """Per backtest step: error of the model and of two forecasts that anybody could make.

    These are the mean train price of the row's category in the month that the model was fitted on, and in the
    month one year before the scored one.  Returns ``step, year, month, n, rmse_model, rmse_last_month, rmse_last_year``.
    """
    scored = score_linear(rows) if kind == "linear" else tree_backtest(rows, kind, run_dir)
    means = rows.where("is_train").groupBy("category", "year", "month").agg(F.avg("price").alias("mean"))
    means = stage(means, f"{run_dir}/category_means")  # one row per category and month
    pairs = F.broadcast(step_pairs(rows))
    scored = scored.select("step", "price", "category", "prediction").join(pairs, "step")
    last_month = means.select("category", "year", "month", F.col("mean").alias("last_month"))
    last_year = means.select("category", (F.col("year") + 1).alias("next_year"), F.col("month").alias("next_month"), F.col("mean").alias("last_year"))
    judged = scored.join(last_month, ["category", "year", "month"], "left").join(last_year, ["category", "next_year", "next_month"], "left")
    return judged.groupBy("step", F.col("next_year").alias("year"), F.col("next_month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), _rmse("prediction").alias("rmse_model"), _rmse("last_month").alias("rmse_last_month"), _rmse("last_year").alias("rmse_last_year")
    )


def forecast_ranges(scored: DataFrame, run_dir: str) -> DataFrame:
    """Per step and category: the range of errors that held the middle 80% before, and how many rows it holds now.

    ``scored`` has ``step, category, price, prediction``.  Quantiles are exact: counts by coarse bins, a table bounded by
    steps and bins, tell the bin and rank of each, and only errors in these bins are ranked.  Returns ``step, category, n_past, low, high, n, covered``.
    """
    error = F.round(F.col("price") - F.col("prediction"), 6)
    errors = scored.select("step", "category", error.alias("error")).groupBy("step", "category", "error").agg(F.count(F.lit(1)).alias("n"))
    errors = stage(errors.withColumn("bin", F.floor(F.col("error") * BINS)), f"{run_dir}/errors")
    sizes = stage(errors.groupBy("step", "category").agg(F.sum("n").alias("n")), f"{run_dir}/sizes")
    earlier = Window.partitionBy("category").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("n_past", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    later = sizes.select("category", F.col("step").alias("at"), "n_past")
    binned = errors.groupBy("step", "category", "bin").agg(F.sum("n").alias("n"))
    past = binned.join(F.broadcast(later), "category").where("step < at").groupBy("category", "at", "n_past", "bin").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy("category", "at").orderBy("bin")
    ends = F.explode(F.array(*[F.struct(F.lit(name).alias("end"), F.ceil(F.col("n_past") * tenths / 10).alias("rank")) for name, tenths in (("low", 1), ("high", 9))]))
    found = past.withColumn("upto", F.sum("n").over(upto)).select("*", ends.alias("wanted"))
    found = found.where((F.col("upto") >= F.col("wanted.rank")) & (F.col("upto") - F.col("n") < F.col("wanted.rank")))
    found = found.select("category", "at", "bin", "wanted.end", (F.col("wanted.rank") - F.col("upto") + F.col("n")).alias("rank"))

    inside = errors.join(F.broadcast(found), ["category", "bin"]).where("step < at").groupBy("category", "at", "end", "rank", "error").agg(F.sum("n").alias("n"))
    ranked = inside.withColumn("upto", F.sum("n").over(Window.partitionBy("category", "at", "end").orderBy("error"))).where("upto >= rank")
    limits = ranked.groupBy("category", F.col("at").alias("step")).agg(*[F.min(F.when(F.col("end") == name, F.col("error"))).alias(name) for name in ("low", "high")])
    held = errors.join(F.broadcast(limits), ["step", "category"], "left")
    covered = held.groupBy("step", "category", "low", "high").agg(F.sum(F.when(F.col("error").between(F.col("low"), F.col("high")), F.col("n")).when(F.col("low").isNotNull(), 0)).alias("covered"))
    return sizes.join(covered, ["step", "category"]).select("step", "category", "n_past", "low", "high", "n", "covered")


def market_models(rows: DataFrame, held_out: int = 12) -> DataFrame:
    """Per market: error of its own least-squares model on the last months beside that of the shared one.

    ``rows`` is the model table with a ``market``.  Models learn from the train rows of all months before the last
    ``held_out``, and score the eval rows of these.  Returns ``market, n_fit, n, rmse_shared, rmse_own``; an error is NULL if there is no unique fit.
    """
    months = sorted(tuple(r) for r in rows.where("is_train").select("year", "month").distinct().collect())  # one row per month
    held = rows.sparkSession.createDataFrame(months[-held_out:] if len(months) > held_out else [], "year int, month int")
    start = months[-held_out] if len(months) > held_out else (0, 0)
    before = (F.col("year") < start[0]) | ((F.col("year") == start[0]) & (F.col("month") < start[1]))
    train = rows.where(F.col("is_train") & before)
    shared = fit_groups(train, [], MODEL_FEATURES, "price").first()
    shared_fit = (F.lit(None), F.lit(None)) if shared is None else (F.lit(shared["intercept"]), F.array(*[F.lit(x) for x in shared["coef"]]))
    own = fit_groups(train.where("market is not null"), ["market"], MODEL_FEATURES, "price").drop("n")
    sizes = train.groupBy("market").agg(F.count(F.lit(1)).alias("n_fit"))
    scored = rows.where("not is_train and market is not null").join(F.broadcast(held), ["year", "month"], "left_semi")
    scored = scored.join(own, "market", "left").withColumns({"shared_intercept": shared_fit[0].cast("double"), "shared_coef": shared_fit[1].cast("array<double>")})
    scored = scored.withColumns({"own": prediction(MODEL_FEATURES), "shared": prediction(MODEL_FEATURES, "shared_intercept", "shared_coef")})
    errors = scored.groupBy("market").agg(F.count(F.lit(1)).alias("n"), _rmse("shared").alias("rmse_shared"), _rmse("own").alias("rmse_own"))
    return errors.join(sizes, "market", "left").select("market", F.coalesce("n_fit", F.lit(0)).alias("n_fit"), "n", "rmse_shared", "rmse_own")
