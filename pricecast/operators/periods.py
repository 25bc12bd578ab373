"""Calendar months as backtest periods.

A backtest step trains on one observed month and scores the next observed
month.  Month tables hold one row per calendar month, so they are bounded by
the time span, not by the data volume; windows over them run in a single
partition and joins broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def observed_months(rows: DataFrame, date_col: str = "obs_date") -> DataFrame:
    """Distinct (year, month) of non-NULL dates."""
    d = F.col(date_col)
    return rows.where(d.isNotNull()).select(F.year(d).alias("year"), F.month(d).alias("month")).distinct()


def month_pairs(months: DataFrame) -> DataFrame:
    """Number months ascending (step = 1, 2, ...) and pair each with the next one.

    Gaps are jumped over: the next month is the next *present* month.  The
    last month has NULL ``next_year``/``next_month``.
    """
    order = Window.orderBy("year", "month")
    return months.select(
        F.row_number().over(order).cast("int").alias("step"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.lead("year").over(order).cast("int").alias("next_year"),
        F.lead("month").over(order).cast("int").alias("next_month"),
    )


def training_horizon(pairs: DataFrame, drop_last: int = 1, max_steps: int | None = None) -> DataFrame:
    """Steps whose number is at most M - ``drop_last`` (and at most ``max_steps``)."""
    total = pairs.withColumn("__m", F.count(F.lit(1)).over(Window.partitionBy()))
    limited = total.where(F.col("step") <= F.col("__m") - F.lit(drop_last))
    if max_steps is not None:
        limited = limited.where(F.col("step") <= F.lit(max_steps))
    return limited.drop("__m")


def paired_steps(pairs: DataFrame) -> DataFrame:
    """Steps that have a next month."""
    return pairs.where(F.col("next_year").isNotNull())


def month_counts(rows: DataFrame, name: str = "n") -> DataFrame:
    """Rows per (year, month)."""
    return rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias(name))


def scorable_steps(pairs: DataFrame, eval_rows: DataFrame) -> DataFrame:
    """Steps whose next month has eval rows, with ``eval_rows`` counted."""
    counts = month_counts(eval_rows, "eval_rows").withColumnsRenamed({"year": "next_year", "month": "next_month"})
    return paired_steps(pairs).join(counts, ["next_year", "next_month"]).select(
        "step", "year", "month", "next_year", "next_month", "eval_rows"
    )


def month_slice(df: DataFrame, year: int, month: int, date_col: str = "obs_date") -> DataFrame:
    """Rows whose date lies in the calendar month, as a half-open date range.

    A range on the raw date column reaches the Parquet scan as pushed filters.
    """
    first = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    d = F.col(date_col)
    return df.where((d >= first) & (d < F.add_months(first, 1)))
