"""Regression metrics per group, computed in one aggregate.

RMSE, R2 and adjusted R2 come from the same pass over the scored rows:
``n``, the sum of squared errors and the population variance of the label.
Undefined values are NULL: R2 when the label is constant, adjusted R2 when
there are too few rows or R2 is undefined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(
    scored: DataFrame,
    group_cols: list[str],
    p: int = 8,
    label: str = "price",
    pred: str = "prediction",
) -> DataFrame:
    """Per group: ``n, rmse, r2, adj_r2`` with ``p`` predictors for adjusted R2."""
    err2 = (F.col(label) - F.col(pred)) ** 2
    agg = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err2).alias("__mse"),
        F.var_pop(label).alias("__var"),
    )
    r2 = F.when(F.col("__var") > 0, F.lit(1.0) - F.col("__mse") / F.col("__var"))
    with_r2 = agg.withColumns({"rmse": F.sqrt("__mse"), "r2": r2})
    adj = F.when(
        (F.col("n") > p + 1) & F.col("r2").isNotNull(),
        F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - p - 1),
    )
    return with_r2.withColumn("adj_r2", adj).drop("__mse", "__var")


def metric_report(metrics: DataFrame, digits: int = 4, cols: tuple[str, ...] = ("rmse", "r2", "adj_r2")) -> DataFrame:
    """Round the metric columns half-even; undefined values stay NULL."""
    return metrics.withColumns({c: F.bround(F.col(c), digits) for c in cols})
