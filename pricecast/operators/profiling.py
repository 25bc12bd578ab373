"""Profiling aggregates: counts, shares, means, skewness and kernel densities."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import category_or_null, is_number, pct_half_up
from pricecast.sources.tables import shared_dir


def row_count(df: DataFrame) -> DataFrame:
    """One row ``n``: all rows, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def rows_per_date(df: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Rows per date (NULL dates form one group), ascending."""
    return df.groupBy(date_col).agg(F.count(F.lit(1)).alias("n")).orderBy(date_col)


def daily_mean(df: DataFrame, col: str = "price", date_col: str = "obs_date") -> DataFrame:
    """Per non-NULL date: row count and plain mean of ``col``."""
    return (
        df.where(F.col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(col).alias("avg_price"))
    )


def category_share(df: DataFrame, col: str = "category") -> DataFrame:
    """Rows per category (blank as NULL) and their share of all rows, half-up to 1 decimal."""
    counts = df.groupBy(category_or_null(col).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    # One row per category: the total over all of them is a small window.
    with_total = counts.withColumn("__total", F.sum("n").over(Window.partitionBy()))
    return with_total.select("category", "n", pct_half_up("n", "__total").alias("pct"))


def category_share_by_month(df: DataFrame, col: str = "category", date_col: str = "obs_date") -> DataFrame:
    """Per (year, month, category): rows and share of the month's rows."""
    d = F.col(date_col)
    counts = (
        df.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"), category_or_null(col).alias("category"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("year", "month").agg(F.sum("n").alias("__total"))
    return counts.join(F.broadcast(totals), ["year", "month"]).select(
        "year", "month", "category", "n", pct_half_up("n", "__total").alias("pct")
    )


def category_mean(df: DataFrame, col: str = "price", by: str = "category") -> DataFrame:
    """Plain mean of ``col`` per category (blank as NULL)."""
    return df.groupBy(category_or_null(by).alias("category")).agg(F.avg(col).alias("avg_price"))


def feature_skewness(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-corrected sample skewness per column, from one pass over the table.

    ``g1 * sqrt(n(n-1)) / (n-2)`` with g1 the population skewness of the
    values that are neither NULL nor NaN; NULL when n < 3, 0 for a constant
    column.
    """
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(is_number(c), F.col(c))
        aggs += [F.count(v).alias(f"n{i}"), F.skewness(v).alias(f"g{i}"), F.var_pop(v).alias(f"m{i}")]
    one = df.agg(*aggs)
    rows = ", ".join(f"'{c}', n{i}, g{i}, m{i}" for i, c in enumerate(cols))
    long = one.select(F.expr(f"stack({len(cols)}, {rows}) AS (feature, n, g, m2)"))
    n = F.col("n").cast("double")
    skew = (
        F.when(F.col("n") < 3, F.lit(None).cast("double"))
        .when(F.col("m2") == 0, F.lit(0.0))
        .otherwise(F.col("g") * F.sqrt(n * (n - 1)) / (n - 2))
    )
    return long.select("feature", skew.alias("skewness"))


# exp(-z^2/2) underflows to 0.0 in double precision once z exceeds about
# 38.6, so values farther than this many bandwidths from a grid point add
# exactly nothing to its density.
KERNEL_REACH = 39.0


def _feature_stats(df: DataFrame, cols: list[str], points: int, cut: float) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        v = F.when(is_number(c), F.col(c))
        aggs += [F.count(v).alias(f"n{i}"), F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    one = df.agg(*aggs)
    rows = ", ".join(f"'{c}', n{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(cols))
    stats = one.select(F.expr(f"stack({len(cols)}, {rows}) AS (feature, n, sd, lo, hi)"))
    h = F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.withColumn("h", h).where((F.col("n") >= 2) & (F.col("h") > 0))
    stats = stats.withColumns({"x0": F.col("lo") - F.lit(cut) * F.col("h"), "x1": F.col("hi") + F.lit(cut) * F.col("h")})
    return stats.withColumn("dx", (F.col("x1") - F.col("x0")) / F.lit(float(points - 1)))


def _grid_x(points: int):
    return F.when(F.col("i") == points - 1, F.col("x1")).otherwise(F.col("i") * F.col("dx") + F.col("x0"))


def feature_density(df: DataFrame, cols: list[str], points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of each column on an evenly spaced grid.

    Bandwidth ``h = sample stddev * n^(-1/5)``; ``points`` grid points from
    ``min - cut*h`` to ``max + cut*h``.  Each value is expanded only to the
    grid points within ``KERNEL_REACH`` bandwidths, beyond which its term is
    exactly zero in double precision, and the terms are summed per grid point
    map-side, so no value is shuffled.
    """
    # One row per profiled column, checkpointed: the grid and the join read it.
    shared_dir(df.sparkSession)
    stats = _feature_stats(df, cols, points, cut).checkpoint(eager=True)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in cols])).alias("kv"))
    values = long.select("kv.*").where(is_number("v"))
    # One row per profiled column: broadcast.
    joined = values.join(F.broadcast(stats.select("feature", "h", "x0", "x1", "dx")), "feature")
    reach = F.lit(KERNEL_REACH) * F.col("h")
    i_lo = F.greatest(F.lit(0), F.ceil((F.col("v") - reach - F.col("x0")) / F.col("dx")).cast("int"))
    i_hi = F.least(F.lit(points - 1), F.floor((F.col("v") + reach - F.col("x0")) / F.col("dx")).cast("int"))
    spread = joined.where(i_lo <= i_hi).select("feature", "v", "h", "x0", "x1", "dx", F.explode(F.sequence(i_lo, i_hi)).alias("i"))
    z = (_grid_x(points) - F.col("v")) / F.col("h")
    sums = spread.groupBy("feature", "i").agg(F.sum(F.exp(F.lit(-0.5) * z * z)).alias("__sum"))
    grid = stats.select("feature", "n", "h", "x0", "x1", "dx", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))
    return grid.join(sums, ["feature", "i"], "left").select(
        "feature",
        F.col("i").cast("int").alias("i"),
        _grid_x(points).alias("x"),
        (F.coalesce(F.col("__sum"), F.lit(0.0)) / norm).alias("density"),
    )
