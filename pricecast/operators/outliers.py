"""Interquartile outlier fences on a price column.

Quartiles are either exact data values (the smallest value with at least the
requested share of values at or below it) or approximate, from Spark's
Greenwald-Khanna sketch at a given relative rank error.

The exact path first counts rows per distinct value, which Spark combines
map-side before the shuffle, and then ranks only the distinct values.  The approximate path is one streaming pass with a
fixed-size sketch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import is_number, pct_half_up
from pricecast.sources.tables import shared_dir


@dataclass(frozen=True)
class Fences:
    """Quartiles and the inclusive fences derived from them."""

    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None


def exact_quartiles(df: DataFrame, col: str, probs: tuple[float, ...] = (0.25, 0.75)) -> DataFrame:
    """One row with one column ``q<i>`` per probability: exact, non-interpolated.

    Values are those neither NULL nor NaN, repeats counted.  For probability
    p the result is the smallest value v with count(x <= v) >= p * n.  Rows
    are first counted per distinct value (combined map-side).  The distinct
    values are range-partitioned; the partitions' totals (one row each) tell
    in which of them a quantile lies, and only that partition is ranked.
    With no values the row holds NULLs.
    """
    spark = df.sparkSession
    shared_dir(spark)
    counts = df.where(is_number(col)).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ranged = counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy("part").agg(F.sum("c").alias("c")).orderBy("part").collect()
    n = sum(row["c"] for row in totals)
    found = []
    for p in probs:
        rank = max(1, math.ceil(p * n))
        for row in totals:
            if rank <= row["c"]:
                break
            rank -= row["c"]
        ordered = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = ranged.where(F.col("part") == (row["part"] if totals else -1)).withColumn("cum", F.sum("c").over(ordered))
        found.append(ranked.where(F.col("cum") >= rank).agg(F.min("v")).first()[0])
    kind = df.schema[col].dataType.simpleString()
    return spark.createDataFrame([tuple(found)], ", ".join(f"q{i} {kind}" for i in range(len(probs))))


def approx_quartiles(df: DataFrame, col: str, rel_error: float = 0.05, probs: tuple[float, ...] = (0.25, 0.75)) -> DataFrame:
    """One row of approximate quantiles with rank error at most ``rel_error * n``."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    q = F.percentile_approx(F.col(col), F.array(*[F.lit(p) for p in probs]), accuracy)
    return df.where(is_number(col)).agg(q.alias("q")).select(
        *[F.col("q")[i].alias(f"q{i}") for i in range(len(probs))]
    )


def quartiles(df: DataFrame, col: str, exact: bool = True, rel_error: float = 0.05) -> DataFrame:
    """First and third quartiles as one row ``q1, q3``."""
    raw = exact_quartiles(df, col) if exact else approx_quartiles(df, col, rel_error)
    return raw.select(F.col("q0").alias("q1"), F.col("q1").alias("q3"))


def fences_frame(df: DataFrame, col: str, k: float = 1.5, exact: bool = True, rel_error: float = 0.05) -> DataFrame:
    """One row ``q1, q3, lower, upper`` with ``lower = q1 - k*iqr``, ``upper = q3 + k*iqr``."""
    q = quartiles(df, col, exact, rel_error)
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lower": F.col("q1") - F.lit(k) * iqr, "upper": F.col("q3") + F.lit(k) * iqr})


def compute_fences(df: DataFrame, col: str, k: float = 1.5, exact: bool = True, rel_error: float = 0.05) -> Fences:
    """Evaluate the fences (one small job) so filters can use them as literals.

    Literal bounds let Spark push the range filter into the Parquet scan and
    skip row groups by their min/max statistics.
    """
    row = fences_frame(df, col, k, exact, rel_error).first()
    return Fences(row["q1"], row["q3"], row["lower"], row["upper"])


def inside_fences(col: str, fences: Fences):
    """Boolean column: value within the inclusive fences.  NULL and NaN fail."""
    if fences.lower is None or fences.upper is None:
        return F.lit(False)
    return F.col(col).between(F.lit(fences.lower), F.lit(fences.upper)) & ~F.isnan(col)


def iqr_filter(df: DataFrame, col: str, fences: Fences | None = None, k: float = 1.5, exact: bool = True, rel_error: float = 0.05) -> DataFrame:
    """Rows whose ``col`` lies within the fences, both ends inclusive."""
    f = fences if fences is not None else compute_fences(df, col, k, exact, rel_error)
    return df.where(inside_fences(col, f))


def outlier_share(df: DataFrame, col: str, fences: Fences) -> DataFrame:
    """Two rows ``kind, n, pct``: kept rows, and all other rows (NULL and NaN included)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(inside_fences(col, fences)).alias("kept"),
    )
    stacked = counts.select(
        "total",
        F.expr("stack(2, 'kept', kept, 'removed', total - kept) AS (kind, n)"),
    )
    return stacked.select("kind", "n", pct_half_up("n", "total").alias("pct"))


def outlier_share_by_month(df: DataFrame, col: str, fences: Fences, date_col: str = "obs_date") -> DataFrame:
    """Per calendar month: all rows, kept, removed and removed share."""
    d = F.col(date_col)
    by_month = (
        df.where(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.count(F.lit(1)).alias("all_rows"), F.count_if(inside_fences(col, fences)).alias("kept"))
        .withColumn("removed", F.col("all_rows") - F.col("kept"))
    )
    return by_month.select(
        "year", "month", "all_rows", "kept", "removed", pct_half_up("removed", "all_rows").alias("removed_pct")
    )
