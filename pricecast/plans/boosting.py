"""Choosing the size of the boosted trees, and forecasting a month that is not over yet."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.columns import month_start
from pricecast.operators.boosted_model import BoostedModel
from pricecast.operators.boosted_steps import errors_by_round, fit_depths
from pricecast.operators.trees import packed, tree_pipeline
from pricecast.schema import MODEL_FEATURES
from pricecast.sources.tables import stage

ROUNDS, DEPTHS, HELD_OUT, RATE = (20, 50, 100), (3, 6), 12, 0.1
TUNING_SCHEMA = "rounds int, depth int, n bigint, base_rmse double, rmse double, chosen boolean"


def _fitted(train: DataFrame, rounds: int, depth: int) -> tuple[PipelineModel, float]:
    """Boosted trees on all rows of ``train``, and their root mean squared error there."""
    model, rmse = fit_depths(train, MODEL_FEATURES, "price", RATE, rounds, (depth,))[depth]
    return PipelineModel([VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"), BoostedModel(model)]), rmse


def tune_boosted_trees(
    rows: DataFrame,
    run_dir: str,
    rounds: tuple[int, ...] = ROUNDS,
    depths: tuple[int, ...] = DEPTHS,
    held_out: int = HELD_OUT,
) -> tuple[DataFrame, PipelineModel | None]:
    """Errors of all candidates on the last ``held_out`` months, and the best one fitted on all train rows.

    Trees are added one after the other, so the first rounds of a long fit are a short one: each depth is fitted
    once, all of them in the same jobs, and the errors are read off on the way.  Of equal errors, fewer rounds and then less depth win.  The winner
    is saved as ``run_dir``/model.  With too few months, or no eval rows in them, there are no candidates and no model.
    """
    spark = rows.sparkSession
    rows = stage(rows, f"{run_dir}/model_table")
    train, evals = rows.where("is_train"), rows.where("not is_train")
    months = sorted(tuple(r) for r in train.select("year", "month").distinct().collect())  # one row per month
    if len(months) <= held_out:
        return spark.createDataFrame([], TUNING_SCHEMA), None
    year, month = months[-held_out]
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    fit_rows = train.where(F.col("obs_date") < start)
    held = spark.createDataFrame(months[-held_out:], "year int, month int")
    scored = evals.join(F.broadcast(held), ["year", "month"], "left_semi")
    fitted = fit_rows.agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean")).first()
    base = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg((F.col("price") - F.lit(fitted["mean"])) ** 2)).alias("rmse")).first()
    if not base["n"]:
        return spark.createDataFrame([], TUNING_SCHEMA), None
    models = fit_depths(fit_rows, MODEL_FEATURES, "price", RATE, max(rounds), depths)
    by_round = errors_by_round(scored, {depth: model for depth, (model, _) in models.items()}, MODEL_FEATURES, "price", rounds)
    errors = [(by_round[depth, n], n, depth) for depth in depths for n in rounds]
    best = min(errors)
    winner, _ = _fitted(train, best[1], best[2])
    winner.write().save(f"{run_dir}/model")
    table = [(n, depth, base["n"], base["rmse"], rmse, (rmse, n, depth) == best) for rmse, n, depth in errors]
    return spark.createDataFrame(table, TUNING_SCHEMA), PipelineModel.load(f"{run_dir}/model")


def forecast_next_month(rows: DataFrame, run_dir: str, regressor: Estimator | None = None) -> DataFrame:
    """Mean price that each category will have in the month after the last one in ``rows``.

    The regressor (boosted trees with 100 rounds and depth 6 if none is given) learns from all rows.  Sales of the
    next month are unknown, so the rows of the last month stand in for them under the next month's
    date.  Returns ``category, year, month, n, last_avg, forecast, fit_rmse``.
    """
    rows = stage(rows, f"{run_dir}/model_table")
    known = rows.agg(F.count(F.lit(1)).alias("n"), F.max("obs_date").alias("last")).first()
    schema = "category string, year int, month int, n bigint, last_avg double, forecast double, fit_rmse double"
    if not known["n"]:
        return rows.sparkSession.createDataFrame([], schema)
    if regressor is None:
        model, rmse = _fitted(rows, rounds=100, depth=6)
    else:
        model = tree_pipeline(regressor).fit(packed(rows, known["n"]))
        rmse = model.transform(rows).agg(F.sqrt(F.avg((F.col("price") - F.col("prediction")) ** 2))).first()[0]
    last = rows.where((F.col("year") == known["last"].year) & (F.col("month") == known["last"].month))
    following = F.add_months(month_start("year", "month"), 1)
    stand_ins = last.select(*[c for c in last.columns if c not in ("year", "month")], F.year(following).alias("year"), F.month(following).alias("month"))
    means = [F.count(F.lit(1)).alias("n"), F.avg("price").alias("last_avg"), F.avg("prediction").alias("forecast")]
    return model.transform(stand_ins).groupBy("category", "year", "month").agg(*means).withColumn("fit_rmse", F.lit(rmse))
