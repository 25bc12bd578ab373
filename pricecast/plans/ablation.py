"""What each model input is worth: the incremental linear backtest without it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.operators.linear import prediction, solve_least_squares, without_feature
from pricecast.operators.periods import paired_steps
from pricecast.plans.backtest import step_moments
from pricecast.schema import MODEL_FEATURES

#: Names under which results list the features, where they differ from the column.
SHOWN_AS = {"indicator": "category"}


def feature_ablation(rows: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Error of the expanding backtest with all features (``none``) and without each: ``left_out, n, rmse``.

    All fits are solved from parts of one moment table, and one pass scores the rows with all of them.  The rows
    are those of the steps that have a unique fit with all features; without one of them it stays unique.
    """
    moments, pairs = step_moments(rows, features, expanding=True)
    moments = moments.drop("year", "month", "next_year", "next_month").checkpoint(eager=True)
    size = len(features)
    fits = solve_least_squares(moments, ["step"], size)
    fits = fits.select("step", F.col("intercept").alias("intercept_all"), F.col("coef").alias("coef_all"))
    for place in range(size):
        part = solve_least_squares(without_feature(moments, place, size, ["step"]), ["step"], size - 1)
        fits = fits.join(part.select("step", F.col("intercept").alias(f"intercept_{place}"), F.col("coef").alias(f"coef_{place}")), "step")
    # One row per step, with the weights of all its fits.
    keyed = paired_steps(pairs).join(fits.checkpoint(eager=True), "step").select(
        F.col("next_year").alias("year"), F.col("next_month").alias("month"), *[c for c in fits.columns if c != "step"]
    )
    scored = rows.where("not is_train").join(F.broadcast(keyed), ["year", "month"])
    runs = {"none": ("all", features)} | {SHOWN_AS.get(name, name): (str(place), features[:place] + features[place + 1 :]) for place, name in enumerate(features)}
    errors = [F.avg((F.col("price") - prediction(used, f"intercept_{run}", f"coef_{run}")) ** 2).alias(name) for name, (run, used) in runs.items()]
    sums = scored.agg(F.count(F.lit(1)).alias("n"), *errors).where("n > 0")
    listed = reduce(lambda a, b: [*a, *b], ([F.lit(name), F.sqrt(f"`{name}`")] for name in runs), [])
    return sums.select("n", F.stack(F.lit(len(runs)), *listed).alias("left_out", "rmse")).select("left_out", "n", "rmse")
