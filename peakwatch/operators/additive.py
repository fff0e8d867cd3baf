"""Additive hourly load model per key, fitted and scored in grouped Spark tasks.

demand ~ intercept + s(temp, 20) + cyclic s(hour, 24 on 0-24) + cyclic s(day of year, 30 on 1-366)
         + weekday shifts + temp x hour interaction (cyclic in hour)

A task sums the normal equations over one key's hours of one year; another
adds a key's yearly sums, chooses the smoothing by fixed-point updates and
solves for the coefficients.  Scoring brings a key's
hours and its one row of coefficients together in a cogroup.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.stats import mape
from peakwatch.operators import splines

TRAIN_LAST_YEAR = 2022
TEST_YEAR = 2023
K_TEMP, K_HOUR, K_DOY = 20, 24, 30
K_TI_TEMP, K_TI_HOUR = 5, 6
#: Logarithms of the smoothing parameters, as multiples of the design's scale, stay in this range.
LOG_SMOOTHING_RANGE = (-14.0, 14.0)
MAX_UPDATES = 25
TINY = 1e-12
RIDGE = 1e-8


def _blocks(temp, hour, doy, dow, t_lo, t_hi):
    bt = splines.bspline_basis(temp, t_lo, t_hi, K_TEMP)
    bh = splines.cyclic_basis(hour, 0.0, 24.0, K_HOUR)
    bd = splines.cyclic_basis(doy, 1.0, 366.0, K_DOY)
    wd = np.column_stack([(np.asarray(dow) == d).astype(float) for d in range(2, 8)])
    it = splines.bspline_basis(temp, t_lo, t_hi, K_TI_TEMP)
    ih = splines.cyclic_basis(hour, 0.0, 24.0, K_TI_HOUR)
    ti = np.einsum("ni,nj->nij", it, ih).reshape(len(temp), -1)
    return [np.ones((len(temp), 1)), bt, bh, bd, wd, ti]


def design(temp, hour, doy, dow, t_lo, t_hi):
    return np.hstack(_blocks(temp, hour, doy, dow, t_lo, t_hi))


def _penalties():
    sizes = [1, K_TEMP, K_HOUR, K_DOY, 6, K_TI_TEMP * K_TI_HOUR]
    offsets = np.cumsum([0] + sizes)
    p = offsets[-1]
    pt = splines.difference_penalty(K_TEMP)
    ph = splines.difference_penalty(K_HOUR, cyclic=True)
    pd_ = splines.difference_penalty(K_DOY, cyclic=True)
    pti = (np.kron(splines.difference_penalty(K_TI_TEMP), np.eye(K_TI_HOUR))
           + np.kron(np.eye(K_TI_TEMP), splines.difference_penalty(K_TI_HOUR, cyclic=True)))
    mats = []
    for block, pen in ((1, pt), (2, ph), (3, pd_), (5, pti)):
        S = np.zeros((p, p))
        a, b = offsets[block], offsets[block + 1]
        S[a:b, a:b] = pen
        mats.append(S)
    return p, mats


def fit_normal_equations(XtX, Xty, yty, n):
    """Coefficients and smoothing parameters, chosen by fixed-point updates (Fellner-Schall, Wood and Fasiolo 2017).

    Each update sets a term's smoothing to the ratio of the noise to the term's
    own variance at the current fit, which takes one matrix inverse for all
    terms.  Logarithms are rounded to one decimal, so the updates come to an end
    and the order in which hours are summed does not change the smoothing.
    """
    p, penalties = _penalties()
    scale = np.trace(XtX) / p
    ridge = RIDGE * scale * np.eye(p)
    ridge[0, 0] = 0.0
    ranks = [np.linalg.matrix_rank(P) for P in penalties]
    logs = np.zeros(len(penalties))

    def penalised():
        return XtX + scale * sum(np.exp(l) * P for l, P in zip(logs, penalties)) + ridge

    for _ in range(MAX_UPDATES):
        inverse = np.linalg.inv(penalised())
        beta = inverse @ Xty
        noise = max(yty - 2 * beta @ Xty + beta @ XtX @ beta, 0.0) / max(n - np.sum(inverse * XtX), 1.0)
        # A penalised direction counts as far as the data don't determine it.
        free = [max(r - scale * np.exp(l) * np.sum(inverse * P), TINY) for l, P, r in zip(logs, penalties, ranks)]
        rough = [max(scale * (beta @ P @ beta), TINY) for P in penalties]
        before, logs = logs, np.clip(np.round(np.log(max(noise, TINY)) + np.log(free) - np.log(rough), 1), *LOG_SMOOTHING_RANGE)
        if np.array_equal(before, logs):
            break
    return np.linalg.solve(penalised(), Xty), logs


MOMENTS_SCHEMA = "t_lo double, t_hi double, n bigint, y_sum double, yty double, xty array<double>, xtx array<double>"
FIT_SCHEMA = "t_lo double, t_hi double, coef array<double>, n_train bigint, rss double, tss double"


def _design_of(pdf: pd.DataFrame, t_lo: float, t_hi: float):
    return design(pdf["temp_composite_c"].to_numpy(float), pdf["hr_local"].to_numpy(float),
                  pdf["doy"].to_numpy(float), pdf["dow_local"].to_numpy(int), t_lo, t_hi)


def _sum_moments(keys):
    """Normal-equation sums of one key's hours in one year."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t_lo, t_hi = float(pdf["t_lo"].iloc[0]), float(pdf["t_hi"].iloc[0])
        X, y = _design_of(pdf, t_lo, t_hi), pdf["demand_mw"].to_numpy(float)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(t_lo=t_lo, t_hi=t_hi, n=len(y), y_sum=float(y.sum()), yty=float(y @ y),
                   xty=X.T @ y, xtx=(X.T @ X).ravel())
        return pd.DataFrame([row])

    return run


def _solve_moments(keys):
    """Coefficients of one key from its yearly sums."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        xty = np.sum(np.stack(pdf["xty"]), axis=0)
        xtx = np.sum(np.stack(pdf["xtx"]), axis=0).reshape(len(xty), -1)
        n, yty = int(pdf["n"].sum()), float(pdf["yty"].sum())
        beta, _ = fit_normal_equations(xtx, xty, yty, n)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(t_lo=pdf["t_lo"].iloc[0], t_hi=pdf["t_hi"].iloc[0], coef=beta, n_train=n,
                   rss=max(float(yty - 2 * beta @ xty + beta @ xtx @ beta), 0.0),
                   tss=float(yty - pdf["y_sum"].sum() ** 2 / n))
        return pd.DataFrame([row])

    return run


def model_rows(hourly: DataFrame) -> DataFrame:
    return hourly.where(F.col("demand_mw").isNotNull() & F.col("temp_composite_c").isNotNull()) \
        .withColumn("doy", F.dayofyear("ts_local")).withColumn("year_local", F.year("ts_local"))


def fit(rows: DataFrame, keys=DEFAULT_KEYS, train_last_year: int | None = TRAIN_LAST_YEAR) -> DataFrame:
    """One row of coefficients per key, fitted to the years up to ``train_last_year`` (None: to all rows)."""
    keys = list(keys)
    train = rows if train_last_year is None else rows.where(F.col("year_local") <= train_last_year)
    train = train.select(*keys, "year_local", "demand_mw", "temp_composite_c", "hr_local", "doy", "dow_local")
    span = train.groupBy(*keys).agg(F.min("temp_composite_c").alias("t_lo"), F.max("temp_composite_c").alias("t_hi"))
    key_schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    moments = train.join(span, keys).groupBy(*keys, "year_local").applyInPandas(
        _sum_moments(keys), f"{key_schema}, {MOMENTS_SCHEMA}")
    return moments.groupBy(*keys).applyInPandas(_solve_moments(keys), f"{key_schema}, {FIT_SCHEMA}")


def predict(rows: DataFrame, coefs: DataFrame, keys=DEFAULT_KEYS, test_year: int | None = TEST_YEAR) -> DataFrame:
    """Predicted demand for the hours of ``test_year`` (None: of all rows) of keys that have coefficients."""
    keys = list(keys)
    test = rows if test_year is None else rows.where(F.col("year_local") == test_year)
    test = test.select(*keys, "ts_utc", "ts_local", "demand_mw", "forecast_mw", "temp_composite_c", "hr_local",
                       "doy", "dow_local")
    kept = [*keys, "ts_utc", "ts_local", "demand_mw", "forecast_mw"]

    def score(hours: pd.DataFrame, fitted: pd.DataFrame) -> pd.DataFrame:
        if hours.empty or fitted.empty:  # a key that only one side has; its columns keep their types
            return hours[kept].head(0).assign(pred_gam=0.0)
        model = fitted.iloc[0]
        return hours[kept].assign(pred_gam=_design_of(hours, model["t_lo"], model["t_hi"]) @ np.asarray(model["coef"], float))

    schema = ", ".join(f"{c} {test.schema[c].dataType.simpleString()}" for c in kept) + ", pred_gam double"
    model = coefs.select(*keys, "coef", "t_lo", "t_hi")
    return test.groupBy(*keys).cogroup(model.groupBy(*keys)).applyInPandas(score, schema)


def fit_quality(coefs: DataFrame, predictions: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Training and test rows, deviance explained on training hours and test MAPE per key."""
    test = predictions.groupBy(*keys).agg(F.count("*").alias("n_test"),
                                          mape("demand_mw", "pred_gam").alias("test_mape"))
    return coefs.select(*keys, "n_train", (1 - F.col("rss") / F.col("tss")).alias("deviance_explained")) \
        .join(test, list(keys))


__all__ = ["fit", "predict", "fit_quality", "model_rows", "design"]
