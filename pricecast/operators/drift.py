"""How far delivered values stray from the history: the largest gap between two cumulative distributions."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import is_number
from pricecast.sources.tables import new_run_dir, stage

#: Ranges of about equally many history values that each column is cut into.
RANGES = 256


def value_ranges(history: DataFrame, columns: list[str]) -> Bucketizer:
    """Numbers the ranges of each column in ``<column>__part``; cuts are approximate quantiles of the history."""
    found = history.approxQuantile(columns, [x / RANGES for x in range(1, RANGES)], 0.001)
    # Two ranges at least are asked for; where all values are equal or missing, one stays empty.
    splits = [[-math.inf, *(sorted({x for x in cuts if math.isfinite(x)}) or [0.0]), math.inf] for cuts in found]
    return Bucketizer(splitsArray=splits, inputCols=columns, outputCols=[f"{x}__part" for x in columns], handleInvalid="keep")


def _listed(rows: DataFrame, keys: list[str], columns: list[str], ranges: Bucketizer) -> DataFrame:
    """One row per value: the keys, ``feature``, ``part`` (its range) and ``value`` (NULL for NaN)."""
    # Adding zero turns -0.0 into 0.0, which belongs to another range.
    rows = ranges.transform(rows.select(*keys, *((F.col(x) + F.lit(0.0)).alias(x) for x in columns)))
    values = {x: F.when(is_number(x), F.col(x)).alias("value") for x in columns}
    return rows.select(*keys, F.inline(F.array(*(F.struct(F.lit(x).alias("feature"), F.col(f"{x}__part").cast("int").alias("part"), values[x]) for x in columns))))


def ranked_values(values: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (feature, part, value, n, upto, total) for the ``wanted`` (feature, part, value).

    n of ``values`` are equal to the value, upto are at or below it, of total ones.  Each range is summed on its own and
    begins with what lies before it.
    """
    before = Window.partitionBy("feature").orderBy("part")
    sizes = values.groupBy("feature", "part").agg(F.count(F.lit(1)).alias("size"))
    # A wanted value may lie in a range without values.
    sizes = sizes.union(wanted.select("feature", "part", F.lit(0).cast("long")).distinct()).groupBy("feature", "part").agg(F.sum("size").alias("size"))
    starts = sizes.select("feature", "part", (F.sum("size").over(before) - F.col("size")).alias("start"), F.sum("size").over(Window.partitionBy("feature")).alias("total"))
    both = values.select("*", F.lit(1).alias("one"), F.lit(False).alias("asked")).union(wanted.select("*", F.lit(0), F.lit(True)))
    counts = both.groupBy("feature", "part", "value").agg(F.sum("one").alias("n"), F.max("asked").alias("asked"))
    running = F.sum("n").over(Window.partitionBy("feature", "part").orderBy("value"))
    found = counts.withColumn("running", running).where("asked").join(F.broadcast(starts), ["feature", "part"])
    return found.select("feature", "part", "value", "n", (F.col("start") + F.col("running")).alias("upto"), "total")


def drift_by_file(delivered: DataFrame, history: DataFrame, columns: list[str]) -> DataFrame:
    """Per file and column: ``file_name, feature, n, missing, distance``.

    ``distance`` is the largest difference, over all numbers, between the shares of the file's and of the
    history's values at or below it: 0 for equal distributions, 1 for values that do not overlap, NULL if either has none.
    NULL and NaN count as missing.  The gap is widest at or just before one of the file's values, so only there it is measured.
    """
    ranges = value_ranges(history, columns)
    files = _listed(delivered, ["file_name"], columns, ranges)
    # Staged, as several steps need it and parsing deliveries takes long.
    counted = files.groupBy("file_name", "feature", "part", "value").agg(F.count(F.lit(1)).alias("m"))
    counted = stage(counted, f"{new_run_dir(delivered.sparkSession, 'drift')}/counted")
    found = counted.where("value is not null")
    past = _listed(history, [], columns, ranges).where("value is not null")
    ranks = ranked_values(past, found.select("feature", "part", "value").distinct())
    upto = Window.partitionBy("file_name", "feature").orderBy("value")
    shares = found.withColumns({"file_upto": F.sum("m").over(upto), "file_total": F.sum("m").over(Window.partitionBy("file_name", "feature"))})
    both = shares.join(ranks, ["feature", "part", "value"]).where("total > 0")
    at = F.abs(F.col("file_upto") / F.col("file_total") - F.col("upto") / F.col("total"))
    ahead = F.abs((F.col("file_upto") - F.col("m")) / F.col("file_total") - (F.col("upto") - F.col("n")) / F.col("total"))
    distances = both.groupBy("file_name", "feature").agg(F.max(F.greatest(at, ahead)).alias("distance"))
    sizes = counted.groupBy("file_name", "feature").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("m")).otherwise(0)).alias("n"), F.sum(F.when(F.col("value").isNull(), F.col("m")).otherwise(0)).alias("missing")
    )
    return sizes.join(distances, ["file_name", "feature"], "left")
