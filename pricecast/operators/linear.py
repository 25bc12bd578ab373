"""Least-squares fits for many groups in one pass.

Each group (a month, or all months up to a step) gets its own regression
with intercept.  Instead of one MLlib fit per group, the data is read once:
a grouped aggregate gathers the count, sums and sums of products of the
features and label, shifted by one global centre to keep them well
conditioned.  The small per-group moment table (one row per month) is then
solved with NumPy inside ``mapInPandas`` and the coefficients are joined
back to the rows to score.

Rules: a feature that is constant over the group's rows gets weight 0; a
group whose remaining system is singular (for example fewer rows than
features) has no unique fit and yields no row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

# Smallest eigenvalue of the features' correlation matrix below which a fit
# counts as singular.
SINGULAR_TOLERANCE = 1e-10

# The solver runs in Python workers; ship this module's code with the task
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pairs(m: int) -> list[tuple[int, int]]:
    return [(j, k) for j in range(m) for k in range(j, m)]


def group_moments(rows: DataFrame, group_cols: list[str], features: list[str], label: str) -> DataFrame:
    """Per group: n, means, population co-moments, and min/max of each feature.

    Values are shifted by one global centre (the overall means) so that sums
    of products stay well conditioned; the grouped aggregate is plain sums, combined map-side,
    so the shuffle carries one row per group and partition.  Columns: ``n``,
    ``a_i`` (means, label last), ``v_j_k`` (co-moments, j <= k), ``lo_i``,
    ``hi_i``.
    """
    cols = features + [label]
    m = len(cols)
    # The centre only conditions the sums, so one small eager job is enough;
    # as literals it keeps the main plan a single scan and aggregate.
    center_row = rows.agg(*[F.avg(c).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    center = [float(center_row[f"c{i}"] or 0.0) for i in range(m)]
    shifted = rows.select(
        *group_cols,
        *[(F.col(c) - F.lit(center[i])).alias(f"__u_{i}") for i, c in enumerate(cols)],
        *[F.col(c).alias(f"__x_{i}") for i, c in enumerate(features)],
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(f"__u_{i}").alias(f"__s_{i}") for i in range(m)]
    aggs += [F.sum(F.col(f"__u_{j}") * F.col(f"__u_{k}")).alias(f"__q_{j}_{k}") for j, k in _pairs(m)]
    aggs += [F.min(f"__x_{i}").alias(f"lo_{i}") for i in range(len(features))]
    aggs += [F.max(f"__x_{i}").alias(f"hi_{i}") for i in range(len(features))]
    sums = shifted.groupBy(*group_cols).agg(*aggs)
    mean_u = {i: F.col(f"__s_{i}") / F.col("n") for i in range(m)}
    out = sums.withColumns({f"a_{i}": F.lit(center[i]) + mean_u[i] for i in range(m)})
    out = out.withColumns(
        {f"v_{j}_{k}": F.col(f"__q_{j}_{k}") / F.col("n") - mean_u[j] * mean_u[k] for j, k in _pairs(m)}
    )
    return out.drop(*[f"__s_{i}" for i in range(m)], *[f"__q_{j}_{k}" for j, k in _pairs(m)])


def cumulative_moments(moments: DataFrame, order_col: str, n_features: int) -> DataFrame:
    """Moments of all groups up to each one, in ``order_col`` order (expanding windows).

    Groups are combined with the parallel-axis rule about one reference
    centre (the overall mean), which keeps the sums well conditioned:
    ``Q = sum n_g (v_g + d_g d_g')`` with ``d_g`` the group mean minus the
    centre.  The moment table has one row per month, so the ordered windows
    fit in a single partition whatever the data volume.
    """
    m = n_features + 1
    every = Window.partitionBy()
    upto = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total_n = F.sum("n").over(every)
    centred = moments.withColumns({f"__c_{i}": F.sum(F.col("n") * F.col(f"a_{i}")).over(every) / total_n for i in range(m)})
    centred = centred.withColumns({f"__d_{i}": F.col(f"a_{i}") - F.col(f"__c_{i}") for i in range(m)})
    parts = {f"__s_{i}": F.col("n") * F.col(f"__d_{i}") for i in range(m)}
    parts.update(
        {f"__q_{j}_{k}": F.col("n") * (F.col(f"v_{j}_{k}") + F.col(f"__d_{j}") * F.col(f"__d_{k}")) for j, k in _pairs(m)}
    )
    summed = centred.withColumns(parts)
    running = {"n": F.sum("n").over(upto)}
    running.update({f"__s_{i}": F.sum(f"__s_{i}").over(upto) for i in range(m)})
    running.update({f"__q_{j}_{k}": F.sum(f"__q_{j}_{k}").over(upto) for j, k in _pairs(m)})
    running.update({f"lo_{i}": F.min(f"lo_{i}").over(upto) for i in range(n_features)})
    running.update({f"hi_{i}": F.max(f"hi_{i}").over(upto) for i in range(n_features)})
    summed = summed.withColumns(running)
    means = {f"__e_{i}": F.col(f"__s_{i}") / F.col("n") for i in range(m)}
    out = summed.withColumns(means)
    out = out.withColumns({f"a_{i}": F.col(f"__c_{i}") + F.col(f"__e_{i}") for i in range(m)})
    out = out.withColumns(
        {f"v_{j}_{k}": F.col(f"__q_{j}_{k}") / F.col("n") - F.col(f"__e_{j}") * F.col(f"__e_{k}") for j, k in _pairs(m)}
    )
    return out.drop(*[c for c in out.columns if c.startswith("__")])


def _solve_row(row: pd.Series, p: int) -> tuple[float, list[float]] | None:
    m = p + 1
    n = float(row["n"])
    cov = np.zeros((m, m))
    for j, k in _pairs(m):
        cov[j, k] = cov[k, j] = row[f"v_{j}_{k}"]
    means = np.array([row[f"a_{i}"] for i in range(m)], dtype=float)
    active = np.array([row[f"hi_{i}"] > row[f"lo_{i}"] for i in range(p)], dtype=bool)
    coef = np.zeros(p)
    idx = np.flatnonzero(active)
    if idx.size:
        if n - 1 < idx.size:
            return None
        a = cov[np.ix_(idx, idx)]
        b = cov[idx, p]
        d = np.sqrt(np.clip(np.diag(a), 0.0, None))
        if np.any(d == 0):
            return None
        corr = a / np.outer(d, d)
        if np.linalg.eigvalsh(corr).min() < SINGULAR_TOLERANCE:
            return None
        coef[idx] = np.linalg.solve(corr, b / d) / d
    intercept = float(means[p] - coef @ means[:p])
    return intercept, coef.tolist()


def solve_least_squares(moments: DataFrame, key_cols: list[str], n_features: int) -> DataFrame:
    """Solve each moment row; output ``key_cols, n, intercept, coef`` for unique fits."""
    key_fields = [moments.schema[c] for c in key_cols]
    out_schema = StructType(
        key_fields
        + [
            StructField("n", LongType()),
            StructField("intercept", DoubleType()),
            StructField("coef", ArrayType(DoubleType())),
        ]
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                fit = _solve_row(row, n_features)
                if fit is not None:
                    out.append([row[c] for c in key_cols] + [int(row["n"]), fit[0], fit[1]])
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return moments.mapInPandas(solve, out_schema)


def fit_groups(rows: DataFrame, group_cols: list[str], features: list[str], label: str) -> DataFrame:
    """One least-squares fit per group: ``group_cols, n, intercept, coef``."""
    moments = group_moments(rows, group_cols, features, label)
    return solve_least_squares(moments, group_cols, len(features))


def without_feature(moments: DataFrame, left_out: int, n_features: int, keep: list[str]) -> DataFrame:
    """Moments of the same rows without the feature at place ``left_out``; ``keep`` names other columns to keep.

    Co-moments of the other features do not depend on it, so the data is not read again.
    """
    rest = [i for i in range(n_features + 1) if i != left_out]
    cols = [F.col(f"a_{old}").alias(f"a_{new}") for new, old in enumerate(rest)]
    cols += [F.col(f"{end}_{old}").alias(f"{end}_{new}") for end in ("lo", "hi") for new, old in enumerate(rest[:-1])]
    cols += [F.col(f"v_{rest[j]}_{rest[k]}").alias(f"v_{j}_{k}") for j, k in _pairs(len(rest))]
    return moments.select(*keep, "n", *cols)


def prediction(features: list[str], intercept: str = "intercept", coef: str = "coef"):
    """Column ``intercept + sum(coef[j] * feature_j)`` in raw units."""
    total = F.col(intercept)
    for j, c in enumerate(features):
        total = total + F.col(coef)[j] * F.col(c)
    return total
