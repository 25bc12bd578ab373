"""Brute-force least-squares backtests in NumPy, for comparison with the Spark jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pricecast.plans.reference_sql import MODEL_CTES, _with
from tests.frames import duckdb_rows

FEATURES = ["total_volume", "plu_4046", "plu_4225", "plu_4770", "total_bags", "year", "month", "indicator"]


def model_rows(data_dir: str) -> pd.DataFrame:
    cols, rows = duckdb_rows(data_dir, _with(*MODEL_CTES, body="SELECT * FROM model_rows"))
    return pd.DataFrame(rows, columns=cols)


def add_seasons(df: pd.DataFrame) -> pd.DataFrame:
    md = pd.to_datetime(df["obs_date"]).dt.month * 100 + pd.to_datetime(df["obs_date"]).dt.day
    out = df.copy()
    out["spring"] = md.between(321, 620).astype(float)
    out["summer"] = md.between(621, 922).astype(float)
    out["autumn"] = md.between(923, 1220).astype(float)
    return out


def least_squares(x: np.ndarray, y: np.ndarray):
    """Intercept and coefficients; constant columns get 0; None when not unique."""
    active = x.max(axis=0) > x.min(axis=0)
    design = np.column_stack([np.ones(len(x)), x[:, active]])
    if np.linalg.matrix_rank(design) < design.shape[1]:
        return None
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    coef = np.zeros(x.shape[1])
    coef[active] = beta[1:]
    return beta[0], coef


def backtest(rows: pd.DataFrame, features: list[str], expanding: bool = False) -> pd.DataFrame:
    """Scored eval rows: step, row_index, obs_date, price, category, prediction."""
    train = rows[rows["is_train"]]
    months = sorted(set(zip(train["year"], train["month"])))
    evals = rows[~rows["is_train"]]
    out = []
    for i in range(len(months) - 1):
        y, m = months[i]
        if expanding:
            key = train["year"] * 100 + train["month"]
            fit_rows = train[key <= y * 100 + m]
        else:
            fit_rows = train[(train["year"] == y) & (train["month"] == m)]
        fit = least_squares(fit_rows[features].to_numpy(float), fit_rows["price"].to_numpy(float))
        if fit is None:
            continue
        ny, nm = months[i + 1]
        e = evals[(evals["year"] == ny) & (evals["month"] == nm)]
        pred = fit[0] + e[features].to_numpy(float) @ fit[1]
        part = e[["row_index", "obs_date", "price", "category"]].copy()
        part["step"] = i + 1
        part["prediction"] = pred
        out.append(part)
    return pd.concat(out, ignore_index=True) if out else pd.DataFrame()


def by_date(scored: pd.DataFrame) -> pd.DataFrame:
    g = scored.groupby("obs_date")
    return pd.DataFrame(
        {"step": g["step"].min(), "avg_actual": g["price"].mean(), "avg_prediction": g["prediction"].mean()}
    ).reset_index()
