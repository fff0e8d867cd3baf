"""Queries without a DuckDB statement, against brute-force computations on rows built here."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from peakwatch.operators import alarms, evaluation, extremes, thresholds
from peakwatch.plans.layers import Layers

from .conftest import data_root


def test_sample_rows_is_exact_size_and_partition_free(spark):
    lay = Layers(spark, str(data_root() / "odd"))
    hourly = lay.hourly
    eligible = hourly.where(F.col("temp_composite_c").isNotNull()).groupBy("zone").count().toPandas()
    n = 50
    a = evaluation.sample_rows(hourly, n=n)
    sizes = a.groupBy("zone").count().toPandas().set_index("zone")["count"]
    for _, row in eligible.iterrows():
        assert sizes[row.zone] == min(n, row["count"])
    cols = ["respondent", "zone", "ts_utc", "demand_mw", "temp_composite_c", "hr_local"]
    assert a.select(*cols).exceptAll(hourly.select(*cols)).count() == 0
    b = evaluation.sample_rows(hourly.repartition(11), n=n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_approx_thresholds_within_quantile_band(spark):
    lay = Layers(spark, str(data_root() / "sf0.01"))
    approx = thresholds.approx_thresholds(lay.labelled, lay.labels).toPandas().set_index("zone")
    peaks = lay.labels.where("is_complete_summer AND daily_peak_mw IS NOT NULL").toPandas()
    fc = lay.labelled.where("df_peak_mw IS NOT NULL").toPandas()
    for zone, row in approx.iterrows():
        p = peaks[peaks.zone == zone].daily_peak_mw
        f = fc[fc.zone == zone].df_peak_mw
        assert np.quantile(p, 0.89) <= row.u_approx_mw <= np.quantile(p, 0.91)
        assert row.n_days == len(p)
        if len(f):
            assert np.quantile(f, 0.74) <= row.floor_approx_mw <= np.quantile(f, 0.76)


def test_best_operating_points_match_brute_force(spark):
    rows = [("R1", "Z1", i / 50, int(c), float(m), int(m) + 2) for i, c, m in
            [(1, 10, 20), (2, 10, 18), (3, 10, 18), (4, 10, 16), (5, 9, 15), (6, 9, 12), (7, 8, 12), (8, 8, 10),
             (9, 7, 9), (10, 7, 9), (11, 6, 8)]]
    frontier = spark.createDataFrame(rows, "respondent string, zone string, tau double, total_caught bigint, "
                                     "med_alarms double, max_alarms bigint")
    card = spark.createDataFrame([("R1", "Z1", 10, 12.0)], "respondent string, zone string, total_peaks bigint, "
                                 "median_alarms double")
    got = alarms.best_operating_points(frontier, card).toPandas()
    pdf = frontier.toPandas()
    allc = pdf[pdf.total_caught == 10]
    cut = sorted(allc.med_alarms)[2]
    assert sorted(got[got.set_name == "all_caught"].tau) == sorted(allc[allc.med_alarms <= cut].tau)
    within = pdf[pdf.med_alarms <= 12]
    cut = sorted(within.total_caught, reverse=True)[2]
    assert sorted(got[got.set_name == "within_budget"].tau) == sorted(within[within.total_caught >= cut].tau)


def test_outcomes_cover_every_top5_day(spark):
    rng = np.random.default_rng(8)
    rows = [("R1", "Z1", dt.date(2020, 6, 1) + dt.timedelta(days=i), 2020, float(rng.random() * 0.3), bool(i % 7 == 0))
            for i in range(60)]
    scores = spark.createDataFrame(rows, "respondent string, zone string, date_local date, summer_year int, "
                                   "p_hat double, is_top5 boolean")
    daily = spark.createDataFrame([("R1", "Z1", dt.date(2020, 6, 1), 100.0)],
                                  "respondent string, zone string, date_local date, daily_peak_mw double")
    out = alarms.alarm_outcomes(scores, daily)
    counts = {r.outcome: r.n_days for r in alarms.outcome_counts(out).collect()}
    assert counts.get("caught peak", 0) + counts.get("missed peak", 0) == sum(1 for r in rows if r[5])
    assert sum(counts.values()) == 60
    assert out.where("daily_peak_mw IS NOT NULL").count() == 1


def test_exceedance_rate_law(spark):
    fit = spark.createDataFrame([("R1", "Z1", 100000.0, 4000.0, 0.1, 30, 800, 7),
                                 ("R1", "Z2", 100000.0, 4000.0, -0.5, 30, 800, 7)],
                                "respondent string, zone string, u_mw double, sigma double, xi double, "
                                "n_clusters bigint, n_days bigint, n_summers bigint")
    fit = fit.withColumn("var_sigma", F.lit(1.0)).withColumn("var_xi", F.lit(1e-4)).withColumn("cov_sigma_xi", F.lit(0.0))
    levels = extremes.return_levels(fit).toPandas()
    lam = 122 * 30 / 800
    for _, r in levels.iterrows():
        xi = 0.1 if r.zone == "Z1" else -0.5
        off = r.level_mw - 100000.0
        base = 1 + xi * off / 4000.0
        rate = lam * base ** (-1 / xi) if base > 0 else 0.0
        assert rate == pytest.approx(1 / r.period_summers)
    rates = extremes.exceedance_rate(fit, offsets=(20000.0,)).toPandas().set_index("zone")
    assert rates.loc["Z2"].rate_per_summer == 0.0


def test_sketch_quantile_on_many_values(spark):
    rng = np.random.default_rng(9)
    values = rng.gamma(3.0, 1000.0, 60000)
    df = spark.createDataFrame([("a", float(v)) for v in values], "k string, x double")
    sk = df.groupBy("k").agg(F.percentile_approx("x", list(thresholds.SKETCH_GRID), 10000).alias("sk"),
                             F.count("*").alias("n"))
    got = sk.select(thresholds.approx_interpolated_quantile(F.col("sk"), F.col("n"), 0.9).alias("q")).first().q
    assert np.quantile(values, 0.89) <= got <= np.quantile(values, 0.91)


def test_alarm_lead_time_matches_brute_force(spark):
    pattern = [0, 1, 1, 1, 0, 1, 0, 0, 1, 1]
    top = [0, 0, 1, 0, 0, 1, 1, 0, 0, 1]
    rows = [("R1", "Z1", dt.date(2021, 6, 1) + dt.timedelta(days=i), 2021, bool(a), bool(t))
            for i, (a, t) in enumerate(zip(pattern, top))]
    df = spark.createDataFrame(rows, "respondent string, zone string, date_local date, summer_year int, "
                               "alarm boolean, is_top5 boolean")
    got = {r.date_local: r.lead_days for r in alarms.alarm_lead_time(df).collect()}
    want = {}
    for i, (a, t) in enumerate(zip(pattern, top)):
        if not t:
            continue
        if not a:
            want[rows[i][2]] = None
            continue
        j = i
        while j > 0 and pattern[j - 1]:
            j -= 1
        want[rows[i][2]] = i - j
    assert got == want
