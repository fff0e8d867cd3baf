"""Model operators against planted parameters and direct NumPy computations.

All inputs here are synthetic series generated by the tests themselves.
"""

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from peakwatch.functions.distributions import t_two_sided_p
from peakwatch.operators import additive, alarms, extremes, significance

KEYS = ["respondent", "zone"]


def _labelled_days(spark, n_summers=3, days=60, zones=("Z1", "Z2")):
    rng = np.random.default_rng(3)
    rows = []
    for zone, year in itertools.product(zones, range(2019, 2019 + n_summers)):
        peaks = 40000 + 8000 * rng.random(days)
        order = np.argsort(-peaks)
        rank = np.empty(days, int)
        rank[order] = np.arange(1, days + 1)
        for i in range(days):
            d = dt.date(year, 6, 10) + dt.timedelta(days=i)
            df_peak = peaks[i] + rng.normal(0, 500)
            rows.append(("R1", zone, d, year, float(df_peak), float(20 + peaks[i] / 2000 + rng.normal(0, 1)),
                         d.isoweekday() >= 6, days - 1 - i, float(np.max(peaks[max(0, i - 7):i])) if i else None,
                         float(np.sort(peaks[:i])[::-1][4]) if i >= 5 else None, float(peaks[i]), int(rank[i]),
                         bool(rank[i] <= 5), True))
    schema = ("respondent string, zone string, date_local date, summer_year int, df_peak_mw double, "
              "temp_fc_max double, is_weekend boolean, days_left bigint, recent_max_7d double, "
              "s2d_top5_cutoff double, daily_peak_mw double, peak_rank bigint, is_top5 boolean, "
              "is_complete_summer boolean")
    return spark.createDataFrame(rows, schema)


def test_frontier_and_nested_threshold_match_pandas(spark):
    rng = np.random.default_rng(4)
    rows = [("R1", "Z1", dt.date(y, 6, 1) + dt.timedelta(days=i), y, float(rng.random() ** 2), bool(i % 9 == 0))
            for y in (2019, 2020, 2021, 2022) for i in range(40)]
    scores = spark.createDataFrame(rows, "respondent string, zone string, date_local date, summer_year int, "
                                   "p_hat double, is_top5 boolean")
    pdf = scores.toPandas()
    frontier = alarms.threshold_frontier(scores).toPandas().sort_values("tau")
    assert (frontier.total_caught.diff().dropna() <= 0).all()
    nested = {r.summer_year: r for r in alarms.nested_threshold(scores).collect()}
    for held in (2019, 2020, 2021, 2022):
        best = None
        for i in range(1, 31):
            tau = i / 50
            inner = pdf[pdf.summer_year != held].assign(alarm=lambda d: d.p_hat > tau)
            per = inner.groupby("summer_year").apply(
                lambda g: pd.Series({"c": (g.alarm & g.is_top5).sum(), "a": g.alarm.sum()}), include_groups=False)
            key = (-per.c.sum(), float(np.median(per.a)), i)
            best = key if best is None or key < best else best
        tau = best[2] / 50
        test = pdf[pdf.summer_year == held]
        assert nested[held].tau_star == pytest.approx(tau)
        assert nested[held].caught == ((test.p_hat > tau) & test.is_top5).sum()
        assert nested[held].alarms == (test.p_hat > tau).sum()


def _exact_bootstrap(values, p):
    n = len(values)
    means = sorted(np.mean(c) for c in itertools.product(values, repeat=n))
    return np.quantile(means, p)


def _gpd_sample(rng, sigma, xi, n):
    u = rng.random(n)
    return sigma * -np.log1p(-u) if xi == 0 else sigma / xi * ((1 - u) ** (-xi) - 1)


def _gpd_loglik(s, x, y):
    z = 1 + x * y / s
    if s <= 0 or np.any(z <= 0):
        return -np.inf
    if abs(x) < 1e-12:
        return -len(y) * math.log(s) - y.sum() / s
    return -len(y) * math.log(s) - (1 + 1 / x) * np.log(z).sum()


def test_gpd_fit_recovers_planted_tail_and_maximises(spark):
    rng = np.random.default_rng(7)
    planted = [(4000.0, 0.1, 400), (3000.0, -0.3, 300), (2500.0, 0.4, 300)]
    rows = [(g, float(v)) for g, (s, x, n) in enumerate(planted) for v in _gpd_sample(rng, s, x, n)]
    df = spark.createDataFrame(rows, "g int, y double")
    fit = {r.g: r for r in extremes.fit_gpd(df, ["g"]).collect()}
    for g, (s, x, _) in enumerate(planted):
        y = np.array([v for gg, v in rows if gg == g])
        got = _gpd_loglik(fit[g].sigma, fit[g].xi, y)
        assert abs(fit[g].xi - x) < 0.2 and abs(fit[g].sigma / s - 1) < 0.25
        # No nearby point is more likely.
        for ds, dx in itertools.product((-0.01, 0, 0.01), (-0.01, 0, 0.01)):
            assert got >= _gpd_loglik(fit[g].sigma * (1 + ds), fit[g].xi + dx, y) - 1e-6


def test_return_level_has_rate_one_over_t(spark):
    fit = spark.createDataFrame([("R1", "Z1", 140506.5, 4251.1, 0.0226, 36, 854, 7, 1e4, 1e-3, -1.0)],
                                "respondent string, zone string, u_mw double, sigma double, xi double, "
                                "n_clusters bigint, n_days bigint, n_summers bigint, var_sigma double, "
                                "var_xi double, cov_sigma_xi double")
    levels = {r.period_summers: r for r in extremes.return_levels(fit).collect()}
    lam = 122 * 36 / 854
    for t, r in levels.items():
        rate = lam * (1 + 0.0226 * (r.level_mw - 140506.5) / 4251.1) ** (-1 / 0.0226)
        assert rate == pytest.approx(1 / t)
        assert r.lower_mw < r.level_mw < r.upper_mw


def test_diebold_mariano_matches_numpy(spark):
    rng = np.random.default_rng(5)
    n = 2000
    ts = pd.date_range("2023-01-01", periods=n, freq="h")
    demand = 50000 + rng.normal(0, 1000, n)
    model = demand + rng.normal(0, 900, n)
    oper = demand + rng.normal(0, 800, n)
    pdf = pd.DataFrame({"respondent": "R1", "zone": "Z1", "ts_utc": ts, "ts_local": ts - pd.Timedelta(hours=5),
                        "demand_mw": demand, "forecast_mw": oper, "pred_gam": model})
    out = {(r.slice, r.power): r for r in significance.diebold_mariano(spark.createDataFrame(pdf)).collect()}
    d = np.abs(demand - model) ** 2 - np.abs(demand - oper) ** 2
    h = 24
    dc = d - d.mean()
    gam = [np.sum(dc[k:] * dc[:n - k]) / n for k in range(h)]
    v = (gam[0] + 2 * sum(gam[1:])) / n
    stat = d.mean() / math.sqrt(v) * math.sqrt((n + 1 - 2 * h + h * (h - 1) / n) / n)
    assert out[("year", 2)].statistic == pytest.approx(stat, rel=1e-9)
    assert out[("year", 2)].p_value == pytest.approx(t_two_sided_p(stat, n - 1))
    assert out[("year", 2)].n == n


def test_student_t_tail():
    assert t_two_sided_p(0.0, 10) == pytest.approx(1.0)
    assert t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_two_sided_p(1.959963984540, 1e7) == pytest.approx(0.05, abs=1e-6)


def test_additive_model_beats_naive_on_planted_load(spark):
    rng = np.random.default_rng(6)
    ts = pd.date_range("2021-01-01 05:00", "2023-12-31 04:00", freq="h")
    local = ts - pd.Timedelta(hours=5)
    hour = local.hour.to_numpy()
    doy = local.dayofyear.to_numpy()
    temp = 12 + 12 * np.sin(2 * np.pi * (doy - 100) / 365) + 5 * np.sin(2 * np.pi * (hour - 9) / 24) \
        + rng.normal(0, 2, len(ts))
    load = (60000 + 90 * (temp - 18) ** 2 + 4000 * np.sin(2 * np.pi * (hour - 11) / 24)
            - 3000 * (local.dayofweek.to_numpy() >= 5) + rng.normal(0, 600, len(ts)))
    pdf = pd.DataFrame({"respondent": "R1", "zone": "Z1", "ts_utc": ts, "ts_local": local, "demand_mw": load,
                        "forecast_mw": load, "temp_composite_c": temp, "hr_local": hour,
                        "dow_local": local.dayofweek.to_numpy() + 1})
    rows = additive.model_rows(spark.createDataFrame(pdf))
    coefs = additive.fit(rows)
    preds = additive.predict(rows, coefs).toPandas()
    assert len(preds) == (local.year == 2023).sum()
    mape = np.mean(np.abs(preds.pred_gam - preds.demand_mw) / preds.demand_mw) * 100
    assert mape < 1.5
    quality = additive.fit_quality(coefs, additive.predict(rows, coefs)).first()
    assert quality.deviance_explained > 0.9


def test_smoothing_updates_recover_a_planted_curve_in_few_solves(monkeypatch):
    rng = np.random.default_rng(2)
    ts = pd.date_range("2021-01-01", "2022-12-31 23:00", freq="h")
    hour, doy, dow = ts.hour.to_numpy(), ts.dayofyear.to_numpy(), ts.dayofweek.to_numpy() + 1
    temp = 12 + 12 * np.sin(2 * np.pi * (doy - 100) / 365) + 5 * np.sin(2 * np.pi * (hour - 9) / 24) + rng.normal(0, 2, len(ts))
    planted = 60000 + 90 * (temp - 18) ** 2 + 4000 * np.sin(2 * np.pi * (hour - 11) / 24) - 3000 * (dow >= 6)
    load = planted + rng.normal(0, 600, len(ts))
    X = additive.design(temp, hour, doy, dow, temp.min(), temp.max())
    calls, inverse = [], np.linalg.inv
    monkeypatch.setattr(np.linalg, "inv", lambda m: calls.append(1) or inverse(m))
    beta, _ = additive.fit_normal_equations(X.T @ X, X.T @ load, load @ load, len(load))
    unsmoothed = X @ np.linalg.lstsq(X, load, rcond=None)[0]
    assert len(calls) < 30 and np.mean((X @ beta - planted) ** 2) < 0.8 * np.mean((unsmoothed - planted) ** 2)


def test_additive_model_skips_keys_without_training_or_test_hours(spark):
    """A key that only has hours of one side gets no predictions and does not disturb the others."""
    ts = pd.date_range("2022-12-01", "2023-01-31 23:00", freq="h")
    hours = pd.DataFrame({"respondent": "R1", "ts_utc": ts, "ts_local": ts, "demand_mw": 1000.0 + ts.hour, "forecast_mw": 1000.0,
                          "temp_composite_c": ts.dayofyear % 17.0, "hr_local": ts.hour, "dow_local": ts.dayofweek + 1})
    late, early = hours["ts_local"].dt.year == 2023, hours["ts_local"].dt.year == 2022
    rows = additive.model_rows(spark.createDataFrame(pd.concat([
        hours.assign(zone="both"), hours[late].assign(zone="late"), hours[early].assign(zone="early")])))
    preds = additive.predict(rows, additive.fit(rows)).toPandas()
    assert set(preds.zone) == {"both"} and len(preds) == late.sum()
    assert additive.predict(rows.where("zone != 'both'"), additive.fit(rows)).count() == 0


def test_spline_bases():
    from peakwatch.operators import splines

    x = np.linspace(0, 30, 301)
    B = splines.bspline_basis(x, 0.0, 30.0, 20)
    assert B.shape == (301, 20) and np.allclose(B.sum(axis=1), 1.0)
    C = splines.cyclic_basis(np.array([0.0, 23.999999, 12.0]), 0.0, 24.0, 24)
    assert np.allclose(C.sum(axis=1), 1.0)
    assert np.allclose(C[0], C[1], atol=1e-5)
    P = splines.difference_penalty(10)
    assert np.allclose(P @ np.ones(10), 0) and np.allclose(P @ np.arange(10.0), 0)
    Pc = splines.difference_penalty(24, cyclic=True)
    assert np.allclose(Pc @ np.ones(24), 0)
