"""Model comparison: linear, forest and boosted models on one pair of months.

All three models train on the kept rows of the first month present and score
the second month, each with its own features: the linear model on the five
sales columns and the category indicator, the trees also on year and month.
The scored rows of the three models are stacked and evaluated in one
aggregate per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.operators.linear import fit_groups, prediction
from pricecast.operators.metrics import metric_report, regression_metrics
from pricecast.operators.periods import month_pairs
from pricecast.operators.trees import tree_pipeline
from pricecast.schema import MODEL_FEATURES, SALES_COLUMNS
from pricecast.sources.tables import new_run_dir, stage

LINEAR_COMPARISON_FEATURES = SALES_COLUMNS + ["indicator"]
# Predictors counted in the adjusted R2 of the comparison.
COMPARISON_PREDICTORS = 7


def first_two_months(rows: DataFrame) -> tuple[tuple[int, int], tuple[int, int]] | None:
    """The first two (year, month) present, or None when fewer exist."""
    pairs = month_pairs(rows.select("year", "month").distinct()).where("step = 1").first()
    if pairs is None or pairs["next_year"] is None:
        return None
    return (pairs["year"], pairs["month"]), (pairs["next_year"], pairs["next_month"])


def compare_models(rows: DataFrame, kinds: tuple[str, ...] = ("linear", "forest", "boosted"), digits: int = 4) -> DataFrame:
    """One row per model: ``model, rmse, r2, adj_r2`` rounded half-even."""
    spark = rows.sparkSession
    months = first_two_months(rows)
    if months is None:
        return spark.createDataFrame([], "model string, rmse double, r2 double, adj_r2 double")
    (y1, m1), (y2, m2) = months
    compared = F.expr(f"year = {y1} and month = {m1} or year = {y2} and month = {m2}")
    rows = stage(rows.where(compared), f"{new_run_dir(spark, 'comparison')}/months")  # read by every fit
    train = rows.where((F.col("year") == y1) & (F.col("month") == m1))
    test = rows.where((F.col("year") == y2) & (F.col("month") == m2))
    scored = []
    for kind in kinds:
        if kind == "linear":
            fit = fit_groups(train.withColumn("model_group", F.lit(1)), ["model_group"], LINEAR_COMPARISON_FEATURES, "price")
            s = test.withColumn("model_group", F.lit(1)).join(F.broadcast(fit), "model_group")
            s = s.withColumn("prediction", prediction(LINEAR_COMPARISON_FEATURES))
        else:
            s = tree_pipeline(kind, MODEL_FEATURES).fit(train).transform(test)
        scored.append(s.select(F.lit(kind).alias("model"), "price", "prediction"))
    stacked = scored[0]
    for s in scored[1:]:
        stacked = stacked.unionByName(s)
    metrics = regression_metrics(stacked, ["model"], p=COMPARISON_PREDICTORS)
    return metric_report(metrics, digits).select("model", "rmse", "r2", "adj_r2")
