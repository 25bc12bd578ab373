"""Projections, renames, previews and chronological order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.sources.tables import shared_dir


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop the named columns; names that do not exist are ignored."""
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Rename per ``mapping``; with ``keep``, also drop every column not listed (after renaming)."""
    renamed = df.withColumnsRenamed(mapping)
    return renamed if keep is None else renamed.select(*keep)


def preview(df: DataFrame, n: int = 10, order_by: list | None = None) -> DataFrame:
    """First ``n`` rows in the given order: a distributed top-n, nothing else collected."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


def with_positions(df: DataFrame, order_cols: list[str], out: str = "pos") -> DataFrame:
    """Rows in ``order_cols`` order, with their 1-based position in ``out``.

    One full shuffle: the rows are sorted, checkpointed, and numbered within their partition; a
    partition starts where those before it end (one row per partition, broadcast).  A tie-breaker lets
    range partitioning split runs of equal keys; ties get an arbitrary order.
    """
    shared_dir(df.sparkSession)
    tied = df.withColumn("__tie", F.monotonically_increasing_id()).orderBy(*order_cols, "__tie").drop("__tie")
    frozen = tied.withColumn("__id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part, row = F.shiftright("__id", 33), F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = frozen.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    first = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    placed = frozen.withColumn("__part", part).join(F.broadcast(first), "__part")
    return placed.withColumn(out, F.col("__first") + row + 1).drop("__part", "__first", "__id")
