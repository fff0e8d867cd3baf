"""Season watch, site tags, patched hours and the week-ahead forecast on rows built by the tests."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from peakwatch.operators import demand
from peakwatch.plans import forecasting, watch


def season_days(years):
    rng = np.random.default_rng(3)
    rows = []
    for year in years:
        for day in pd.date_range(f"{year}-06-01", f"{year}-09-30"):
            temp = rng.normal(27, 4)
            peak = 50000 + 900 * (temp - 20) + rng.normal(0, 500)
            rows.append(("Z1", "R1", day.date(), peak, peak + rng.normal(0, 400), temp))
    return rows


def watched(spark, folder, rows):
    schema = "zone string, respondent string, date_local date, daily_peak_mw double, df_peak_mw double, temp_fc_max double"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/season_days.parquet")
    return {r.date_local: r for r in watch.season_watch(spark, str(folder), dt.date(2024, 8, 20)).collect()}


def test_season_watch_uses_only_earlier_peaks(spark, tmp_path):
    rows = season_days([2021, 2022, 2023, 2024])
    got = watched(spark, tmp_path / "a", rows + rows[-40:])
    assert len(got) == 122 and got[dt.date(2024, 9, 30)].days_left == 0
    peaks = sorted((r for r in rows if r[2].year == 2024), key=lambda r: -r[3])
    top = [got[r[2]].p_hat for r in peaks[:5] if got[r[2]].p_hat is not None]
    rest = [got[r[2]].p_hat for r in peaks[5:] if got[r[2]].p_hat is not None]
    assert np.mean(top) > 3 * np.mean(rest)
    turn = dt.date(2024, 7, 15)
    changed = watched(spark, tmp_path / "b", [(*r[:3], 1.0 if r[2] >= turn else r[3], *r[4:]) for r in rows])
    for day in (d for d in got if d <= turn):
        assert got[day][:-1] == changed[day][:-1]
        assert got[day].p_hat is None or abs(got[day].p_hat - changed[day].p_hat) < 1e-9


def test_season_watch_without_earlier_summers(spark, tmp_path):
    got = watched(spark, tmp_path, season_days([2024]))
    assert len(got) == 122 and all(r.p_hat is None for r in got.values())
    first = got[dt.date(2024, 6, 1)]
    assert first.bar_mw is None and first.alarm is False


def test_only_plausible_corrections_are_used(spark):
    hour = dt.datetime(2023, 7, 1, 20)
    bad = spark.createDataFrame(
        [("R1", "Z1", s, h, r) for s, h, r in [("D", hour, "missing_value"), ("DF", hour, "invalid_value"), ("NG", hour, "missing_value"),
                                               ("D", None, "invalid_period"), ("D", hour, None)]],
        "respondent string, zone string, series_type string, ts_utc timestamp_ntz, reason string")
    balance = spark.createDataFrame([("R1", "Z1", "D", hour, 20000.0), ("R1", "Z1", "D", hour, 20000.0),
                                     ("R1", "Z1", "DF", hour, 175000.5), ("R1", "Z1", "NG", hour, 30000.0)],
                                    "respondent string, zone string, series_type string, ts_utc timestamp, adjusted_mw double")
    got = demand.with_adjusted_values(bad, balance).collect()
    assert sorted((r.series_type, r.reason, r.adjusted_mw) for r in got) == [
        ("D", "invalid_period", None), ("D", "missing_value", 20000.0), ("DF", "invalid_value", None), ("NG", "missing_value", None)]


def test_week_forecast_ignores_later_demand(spark, tmp_path):
    ts = pd.date_range("2023-01-01", "2025-01-20", freq="h")
    rng = np.random.default_rng(4)
    temp = 12 + 12 * np.sin(2 * np.pi * (ts.dayofyear - 100) / 365) + rng.normal(0, 2, len(ts))
    load = 60000 + 90 * (temp - 18) ** 2 + 4000 * np.sin(2 * np.pi * ts.hour / 24)
    hours = spark.createDataFrame(pd.DataFrame({"respondent": "R1", "zone": "Z1", "ts_utc": ts, "demand_mw": load, "forecast_mw": load, "temp_c": temp}))
    cutoff = dt.datetime(2025, 1, 8, 23)
    hours.unionByName(hours.limit(50)).write.parquet(f"{tmp_path}/a/zone_hours.parquet")
    hours.withColumn("demand_mw", F.when(F.col("ts_utc") <= F.lit(cutoff), F.col("demand_mw"))).write.parquet(f"{tmp_path}/b/zone_hours.parquet")
    a, b = (forecasting.forecast_coming_week(spark, f"{tmp_path}/{x}", cutoff).toPandas().set_index("ts_utc").sort_index() for x in "ab")
    assert len(a) == 168 and a.index.min() == pd.Timestamp("2025-01-09")
    assert np.allclose(a.predicted_mw, b.predicted_mw, rtol=1e-9)
    assert np.mean(np.abs(a.predicted_mw / a.forecast_mw - 1)) < 0.02


def test_summer_outlook_repeats_past_weather_and_ignores_later_demand(spark, tmp_path):
    hours = pd.date_range("2021-01-01 05:00", "2023-10-02", freq="h")
    temp = 15 - 12 * np.cos(2 * np.pi * (hours.dayofyear - 20) / 365) + 5 * np.sin(2 * np.pi * (hours.hour - 14) / 24) + hours.year % 3
    rows = pd.DataFrame({"zone": "Z1", "respondent": "R1", "ts_utc": hours, "demand_mw": 20000 + 40 * np.clip(temp - 15, 0, None) ** 2,
                         "forecast_mw": 1.0, "temp_c": temp})
    cutoff = dt.datetime(2023, 7, 1)

    def outlook(name, table):
        spark.createDataFrame(table).write.parquet(f"{tmp_path}/{name}/zone_hours.parquet")
        return forecasting.next_summer_peak(spark, f"{tmp_path}/{name}", cutoff).toPandas().sort_values("weather_year").reset_index(drop=True)

    got = outlook("a", pd.concat([rows, rows.head(5000)]))
    assert got.weather_year.tolist() == [2021, 2022] and got.n_hours.tolist() == [2928, 2928]
    assert (got.peak_local.dt.year == 2024).all()
    for row in got.itertuples():
        own = rows[(hours.year == row.weather_year) & hours.month.isin([6, 7, 8, 9])].demand_mw.max()
        assert abs(row.peak_mw / own - 1) < 0.1
    changed = outlook("b", rows.assign(demand_mw=rows.demand_mw.where(rows.ts_utc <= cutoff, 1.0)))
    assert np.allclose(got.peak_mw, changed.peak_mw)
