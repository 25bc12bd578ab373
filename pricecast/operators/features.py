"""Cleaning and feature engineering for the price models.

The model table is built in a fixed order:

1. ``price`` is the label, ``category`` the normalized product type;
2. price outliers are removed with fences over the whole table;
3. rows that cannot be scored (no date, a missing or NaN sales value, no
   category) are dropped, and ``year`` and ``month`` come from the date;
4. the category becomes an indicator: 1 for the most frequent category among
   the kept rows (ties alphabetically), else 0 - the single one-hot slot that
   two categories leave once the last slot is dropped;
5. a keyed hash splits rows 80/20 into train and eval.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.calendar import with_calendar_parts, with_season_flags
from pricecast.functions.columns import category_or_null, is_number, keyed_train_flag, normalized_category
from pricecast.operators.outliers import Fences, compute_fences, inside_fences
from pricecast.schema import NUMERIC_FEATURES, SALES_COLUMNS, SEASON_COLUMNS


def with_label_and_category(obs: DataFrame) -> DataFrame:
    """Add ``price`` (the label) and ``category`` (trimmed, lower-cased type)."""
    return obs.withColumns({"price": F.col("average_price"), "category": normalized_category("type")})


def kept_rows(labelled: DataFrame, fences: Fences) -> DataFrame:
    """Rows whose price lies within the fences."""
    return labelled.where(inside_fences("price", fences))


def clean_observations(obs: DataFrame, exact: bool = True, k: float = 1.5, rel_error: float = 0.05) -> DataFrame:
    """Observations with label and category, outliers removed."""
    labelled = with_label_and_category(obs)
    fences = compute_fences(labelled, "price", k=k, exact=exact, rel_error=rel_error)
    return kept_rows(labelled, fences)


def scorable(kept: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Drop rows with no date, a NULL or NaN feature, or an empty category; add year and month."""
    cols = SALES_COLUMNS if features is None else features
    cond = reduce(lambda a, b: a & b, [is_number(c) for c in cols], F.col("obs_date").isNotNull())
    cond = cond & F.col("category").isNotNull() & (F.col("category") != "")
    return with_calendar_parts(kept.where(cond))


def category_counts(kept: DataFrame) -> DataFrame:
    """Kept rows per non-empty category, with its frequency index.

    ``category_index`` is the 0-based position by count descending, ties
    alphabetically ascending: StringIndexer's frequency order.  The ranked
    table has one row per distinct category.
    """
    counts = (
        kept.select(category_or_null("category").alias("category"))
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.orderBy(F.desc("n"), F.asc("category"))
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("double"))


def top_category(kept: DataFrame) -> DataFrame:
    """One row: the most frequent non-empty category (ties alphabetically)."""
    counts = (
        kept.select(category_or_null("category").alias("top_category"))
        .where(F.col("top_category").isNotNull())
        .groupBy("top_category")
        .agg(F.count(F.lit(1)).alias("top_n"))
    )
    return counts.orderBy(F.desc("top_n"), F.asc("top_category")).limit(1).select("top_category")


def with_indicator(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Add ``indicator``: 1.0 for the most frequent kept category, else 0.0.

    The top category is one value, found in one small job over the category
    counts and used as a literal, so plans that use the indicator stay a
    plain scan and projection.
    """
    top = top_category(kept).first()
    name = top["top_category"] if top is not None else None
    flag = F.when(F.col("category") == F.lit(name), 1.0).otherwise(0.0) if name is not None else F.lit(0.0)
    return rows.withColumn("indicator", flag)


def one_hot_categories(kept: DataFrame) -> DataFrame:
    """Per category: index and the one-hot list with the last slot dropped.

    k categories give k-1 slots; the category with index k-1 gets all zeros.
    """
    idx = category_counts(kept)
    with_k = idx.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy()))
    vec = F.expr(
        "transform(sequence(0, k - 2), i -> IF(i = CAST(category_index AS INT), 1.0D, 0.0D))"
    )
    vec = F.when(F.col("k") > 1, vec).otherwise(F.array().cast("array<double>"))
    return with_k.select("category", "category_index", vec.alias("category_vec"))


def with_split(rows: DataFrame, key: str = "row_index", seed: int = 42, train_pct: int = 80) -> DataFrame:
    """Add boolean ``is_train`` from the keyed hash of ``key``."""
    return rows.withColumn("is_train", keyed_train_flag(key, seed, train_pct))


def random_split_flag(rows: DataFrame, train: float = 0.8, seed: int = 42) -> DataFrame:
    """Add ``is_train`` by an independent Bernoulli draw per row.

    Depends on the seed and on the input partitioning, like ``randomSplit``;
    the keyed split is the reproducible choice.
    """
    return rows.withColumn("is_train", F.rand(seed) < F.lit(train))


def model_table(obs: DataFrame, exact: bool = True, seasons: bool = False, k: float = 1.5, rel_error: float = 0.05, keep: tuple[str, ...] = ()) -> DataFrame:
    """The full model table: cleaned rows with features, indicator and split.

    Columns: row_index, obs_date, year, month, price, category, the sales
    columns, indicator, is_train (and the season flags and the columns in ``keep`` on request).
    """
    labelled = with_label_and_category(obs)
    fences = compute_fences(labelled, "price", k=k, exact=exact, rel_error=rel_error)
    kept = kept_rows(labelled, fences)
    rows = with_indicator(scorable(kept), kept)
    if seasons:
        rows = with_season_flags(rows)
    cols = ["row_index", "obs_date", "year", "month", "price", "category"] + SALES_COLUMNS + ["indicator"]
    if seasons:
        cols += SEASON_COLUMNS
    return with_split(rows.select(*cols, *keep))


def standardize(df: DataFrame, cols: list[str], out: str = "scaled") -> DataFrame:
    """Add array ``out`` of ``(x - mean) / sample stddev`` per column; a constant column gives 0.

    Means and deviations are one global aggregate, evaluated in one small
    job and applied as literals.
    """
    stats = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    scaled = []
    for i, c in enumerate(cols):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or sd is None or not sd > 0:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((F.col(c) - F.lit(float(mean))) / F.lit(float(sd)))
    return df.withColumn(out, F.array(*scaled))


def assemble(cols: list[str]):
    """Array column of the given columns as doubles, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def linear_features(rows: DataFrame) -> DataFrame:
    """Linear model inputs: seven standardized numeric columns, then the unscaled indicator."""
    scaled = standardize(rows, NUMERIC_FEATURES, out="__scaled")
    return scaled.withColumn("features", F.concat(F.col("__scaled"), F.array(F.col("indicator")))).drop("__scaled")


def tree_features(rows: DataFrame) -> DataFrame:
    """Tree model inputs: seven raw numeric columns and the indicator."""
    return rows.withColumn("features", assemble(NUMERIC_FEATURES + ["indicator"]))
