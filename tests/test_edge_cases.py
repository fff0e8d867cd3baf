"""Hand-built edge cases for the staging, mart, feature and rule operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from peakwatch.operators import alarms, demand, extremes, features, marts, versions, weather

KEYS = ["respondent", "zone"]
LANDED = ("run_id string, source_file string, source_page int, source_offset bigint, period string, "
          "respondent string, zone string, respondent_name string, series_type string, series_name string, "
          "value string, value_units string, raw_row string, loaded_at_utc timestamp_ntz")
RUNS = "run_id string, status string, completed_at_utc timestamp_ntz"
T0 = dt.datetime(2025, 8, 20)


def landed(spark, rows):
    full = [(r[0], f"{r[0]}/{r[2]}/page_001_offset_000000.json", 1, 0, r[1], "R1", "Z1", "Region 1", r[2], "x",
             r[3], "megawatthours", f'{{"period":"{r[1]}","value":"{r[3]}"}}', T0) for r in rows]
    return spark.createDataFrame(full, LANDED)


def runs(spark, rows):
    return spark.createDataFrame(rows, RUNS)


def classified(spark, landed_rows, run_rows):
    current = versions.latest_version(landed(spark, landed_rows), runs(spark, run_rows))
    return demand.classify_current(current)


def test_temperature_classification(spark):
    stations = spark.createDataFrame([("S1", "K1")], "station_id string, station string")
    temps = ["215", "0", "", " ", "-9999", "-9999.0", None, "-40", "50", "50.1", "abc", "27..4", "+3.5"]
    rows = [("r", "f", "S1", "n", "2024-07-01T11:51:00", "0", "0", t, "5", "1") for t in temps]
    readings = spark.createDataFrame(rows, "run_id string, source_file string, station_id string, "
                                     "station_name string, obs_date string, latitude string, longitude string, "
                                     "temperature string, temperature_quality_code string, "
                                     "dew_point_temperature string")
    got = {r.temp_raw: (r.temp_c, r.reason) for r in weather.classify_readings(readings, stations).collect()}
    assert got["215"] == (215.0, "implausible_temp")
    assert got["0"] == (0.0, None)
    for missing in ["", " ", "-9999", "-9999.0", None]:
        assert got[missing] == (None, None)
    assert got["-40"] == (-40.0, None) and got["50"] == (50.0, None)
    assert got["50.1"][1] == "implausible_temp"
    assert got["abc"] == (None, "unparseable_temp") and got["27..4"][1] == "unparseable_temp"
    assert got["+3.5"] == (3.5, None)


def test_bad_timestamps_quarantined(spark):
    stations = spark.createDataFrame([("S1", "K1")], "station_id string, station string")
    dates = ["2024-07-01T11:51:00", "2024/07/01 11:51", "2024-07-01T11:51", "", "2023-02-29T10:00:00"]
    rows = [("r", "f", "S1", "n", d, "0", "0", "20", "5", "1") for d in dates]
    readings = spark.createDataFrame(rows, "run_id string, source_file string, station_id string, "
                                     "station_name string, obs_date string, latitude string, longitude string, "
                                     "temperature string, temperature_quality_code string, "
                                     "dew_point_temperature string")
    got = {r.obs_date: r.reason for r in weather.classify_readings(readings, stations).collect()}
    assert got["2024-07-01T11:51:00"] is None
    assert all(got[d] == "invalid_timestamp" for d in dates[1:])


def test_magnitude_band(spark):
    rows = [("a", "2024-07-01T00", "D", "19999"), ("a", "2024-07-01T01", "D", "20000"),
            ("a", "2024-07-01T02", "D", "175000"), ("a", "2024-07-01T03", "D", "2147483647"),
            ("a", "2024-07-01T04", "NG", "2147483647"), ("a", "2024-07-01T05", "TI", "-5e3")]
    got = {(r.series_type, r.period): r.reason for r in classified(spark, rows, [("a", "complete", T0)]).collect()}
    assert got[("D", "2024-07-01T00")] == "implausible_magnitude"
    assert got[("D", "2024-07-01T01")] is None and got[("D", "2024-07-01T02")] is None
    assert got[("D", "2024-07-01T03")] == "implausible_magnitude"
    assert got[("NG", "2024-07-01T04")] is None and got[("TI", "2024-07-01T05")] is None


def test_reason_order_and_period_rules(spark):
    rows = [("a", "2024-7-1T5", "D", None), ("a", "2021-06-31T12", "D", "30000"), ("a", "2024-07-01T24", "D", "30000"),
            ("a", "2024-07-01T05", "D", "1d"), ("a", "2024-07-01T06", "D", None), ("a", "2024-07-01 07", "D", "30000"),
            ("a", "2024-07-01T08", "D", "")]
    got = {r.period: r.reason for r in classified(spark, rows, [("a", "complete", T0)]).collect()}
    assert got["2024-7-1T5"] == "invalid_period"
    assert got["2021-06-31T12"] == "invalid_period" and got["2024-07-01T24"] == "invalid_period"
    assert got["2024-07-01 07"] == "invalid_period"
    assert got["2024-07-01T05"] == "invalid_value" and got["2024-07-01T08"] == "invalid_value"
    assert got["2024-07-01T06"] == "missing_value"


def test_newest_bad_version_hides_older_good_one(spark):
    rows = [("old", "2024-07-01T10", "D", "30000"), ("new", "2024-07-01T10", "D", None)]
    c = classified(spark, rows, [("old", "complete", T0), ("new", "complete", T0 + dt.timedelta(hours=1))])
    assert c.count() == 1
    assert demand.valid_rows(c).count() == 0
    assert demand.quarantine_rows(c).first().reason == "missing_value"


def test_failed_newest_run_is_ignored_and_null_completion_ranks_last(spark):
    rows = [("r1", "2024-07-01T10", "D", "30000"), ("r2", "2024-07-01T10", "D", "31000"),
            ("r3", "2024-07-01T10", "D", "32000")]
    run_rows = [("r1", "complete", T0), ("r2", "failed", None), ("r3", "complete", None)]
    got = versions.latest_version(landed(spark, rows), runs(spark, run_rows)).collect()
    assert [(r.run_id, r.value) for r in got] == [("r1", "30000")]


def test_forecast_moves_one_hour(spark):
    rows = [("a", "2024-07-01T10", "D", "30000"), ("a", "2024-07-01T10", "DF", "31000")]
    c = classified(spark, rows, [("a", "complete", T0)])
    wide = {r.ts_utc: r for r in demand.hourly_demand(demand.valid_rows(c)).collect()}
    assert set(wide) == {dt.datetime(2024, 7, 1, 10), dt.datetime(2024, 7, 1, 11)}
    assert wide[dt.datetime(2024, 7, 1, 10)].demand_mw == 30000 and wide[dt.datetime(2024, 7, 1, 10)].series_count == 1
    assert wide[dt.datetime(2024, 7, 1, 11)].demand_forecast_mw == 31000


def test_nearest_hour_ties_and_rounding(spark):
    store = spark.createDataFrame(
        [("K1", dt.datetime(2024, 7, 1, 11, 51), 20.0), ("K1", dt.datetime(2024, 7, 1, 12, 9), 22.0),
         ("K1", dt.datetime(2024, 7, 1, 12, 30), 24.0), ("K1", dt.datetime(2024, 7, 1, 14, 0), None)],
        "station string, ts_utc timestamp_ntz, temp_c double")
    got = {r.ts_utc: r.temp_c for r in weather.nearest_hour(store).collect()}
    assert got == {dt.datetime(2024, 7, 1, 12): 20.0, dt.datetime(2024, 7, 1, 13): 24.0}


def test_weighted_composite_over_reporting_stations(spark):
    hours = spark.createDataFrame([("KPHL", dt.datetime(2024, 7, 1, 12), 30.0),
                                   ("KDCA", dt.datetime(2024, 7, 1, 12), 20.0)],
                                  "station string, ts_utc timestamp_ntz, temp_c double")
    stations = spark.createDataFrame([("KPHL", "R1", "Z1", 0.21), ("KDCA", "R1", "Z1", 0.21),
                                      ("KORD", "R1", "Z1", 0.32)], "station string, respondent string, zone string, weight double")
    r = weather.weighted_composite(hours, stations).first()
    assert r.temp_composite_c == pytest.approx(25.0) and r.n_stations == 2


def _hourly_from(spark, rows):
    df = spark.createDataFrame(rows, "respondent string, zone string, ts_utc timestamp_ntz, demand_mw double, "
                               "demand_forecast_mw double")
    weather_hourly = spark.createDataFrame([], "respondent string, zone string, ts_utc timestamp_ntz, "
                                           "temp_composite_c double")
    return marts.hourly_mart(df, weather_hourly)


def test_daylight_saving_day_lengths(spark):
    start = dt.datetime(2023, 1, 1, 5)
    rows = [("R1", "Z1", start + dt.timedelta(hours=h), 30000.0, None) for h in range(24 * 365)]
    cov = {r.date_local: (r.n_hours, r.expected_hours) for r in marts.day_coverage(_hourly_from(spark, rows)).collect()}
    assert dt.date(2023, 3, 12) not in cov and dt.date(2023, 11, 5) not in cov
    hourly = _hourly_from(spark, rows)
    counts = {r.date_local: r["count"] for r in hourly.groupBy("date_local").count().collect()}
    assert counts[dt.date(2023, 3, 12)] == 23 and counts[dt.date(2023, 11, 5)] == 25


def test_iso_weekday_and_local_hour(spark):
    rows = [("R1", "Z1", dt.datetime(2024, 7, 1, 4), 30000.0, None)]  # 00:00 local on Monday 1 July
    r = _hourly_from(spark, rows).first()
    assert (r.hr_local, r.dow_local, r.date_local) == (0, 1, dt.date(2024, 7, 1))


def test_peak_hour_null_without_demand_and_ties_take_earliest(spark):
    rows = [("R1", "Z1", dt.datetime(2024, 7, 1, 16), None, 40000.0),
            ("R1", "Z1", dt.datetime(2024, 7, 2, 16), 50000.0, None),
            ("R1", "Z1", dt.datetime(2024, 7, 2, 18), 50000.0, None)]
    daily = {r.date_local: r for r in marts.daily_mart(_hourly_from(spark, rows)).collect()}
    d1 = daily[dt.date(2024, 7, 1)]
    assert d1.daily_peak_mw is None and d1.hour_of_peak is None and d1.df_peak_mw == 40000.0
    assert daily[dt.date(2024, 7, 2)].hour_of_peak == 12


def _daily(spark, peaks, start=dt.date(2024, 6, 1), year=None):
    rows = []
    for i, p in enumerate(peaks):
        d = start + dt.timedelta(days=i)
        p = None if p is None else float(p)
        rows.append(("R1", "Z1", d, d.year, d.month, d.isoweekday(), p, 15, p, 30.0, 25.0))
    return spark.createDataFrame(rows, "respondent string, zone string, date_local date, summer_year int, "
                                 "month_local bigint, dow_local bigint, daily_peak_mw double, hour_of_peak bigint, "
                                 "df_peak_mw double, temp_max_c double, temp_mean_c double")


def test_rank_ties_flag_more_than_five(spark):
    labels = marts.summer_labels(_daily(spark, [100.0, 90, 80, 70, 60, 60, 50, None]))
    flagged = [r.daily_peak_mw for r in labels.where("is_top5").collect()]
    assert sorted(flagged) == [60, 60, 70, 80, 90, 100]
    assert labels.where(F.col("daily_peak_mw").isNull()).first().peak_rank == 8


def test_season_completeness_follows_as_of(spark):
    labels = marts.summer_labels(_daily(spark, [1.0]), as_of=dt.date(2024, 9, 30))
    assert labels.first().is_complete_summer is False
    labels = marts.summer_labels(_daily(spark, [1.0]), as_of=dt.date(2024, 10, 1))
    assert labels.first().is_complete_summer is True


def test_running_fifth_peak_and_trailing_max(spark):
    peaks = [90.0, 10, 20, 30, 40, 50, 60, 70, 80]
    f = features.asof_features(_daily(spark, peaks)).orderBy("date_local").collect()
    assert [r.s2d_top5_cutoff for r in f] == [None] * 5 + [10, 20, 30, 40]
    assert [r.recent_max_7d for r in f] == [None] + [90.0] * 7 + [70]
    assert f[0].days_left == 8 and f[-1].days_left == 0


def test_features_do_not_see_the_future(spark):
    base = [50.0, 60, 70, 80, 90, 55, 65, 75, 85]
    changed = list(base)
    changed[6] = 1000.0
    a = features.asof_features(_daily(spark, base)).orderBy("date_local").collect()
    b = features.asof_features(_daily(spark, changed)).orderBy("date_local").collect()
    for i in range(7):
        assert (a[i].s2d_top5_cutoff, a[i].recent_max_7d) == (b[i].s2d_top5_cutoff, b[i].recent_max_7d)


def test_decluster_runs(spark):
    series = _daily(spark, [1.0, 6, 7, 5, 8]).withColumn("is_complete_summer", F.lit(True))
    u = spark.createDataFrame([("R1", "Z1", 0.9, 5.0)], "respondent string, zone string, q double, u_mw double")
    clusters = extremes.decluster(series, u).orderBy("cluster_no").collect()
    assert [(c.max_peak_mw, c.n_days) for c in clusters] == [(7.0, 2), (8.0, 1)]
    clusters = extremes.decluster(series, u, r=2).orderBy("cluster_no").collect()
    assert [(c.max_peak_mw, c.n_days) for c in clusters] == [(8.0, 3)]


def test_weekend_rule_boundary(spark):
    sat = dt.date(2024, 6, 1)  # a Saturday
    labelled = spark.createDataFrame(
        [("R1", "Z1", sat, 2024, 9000.0, 10000.0, True, True)],
        "respondent string, zone string, date_local date, summer_year int, df_peak_mw double, "
        "s2d_top5_cutoff double, is_weekend boolean, is_top5 boolean")
    floors = spark.createDataFrame([("R1", "Z1", 5000.0)], "respondent string, zone string, floor_mw double")
    v2 = alarms.rule_alarms(labelled, floors, version="v2", buffer_mw=1000).first()
    v1 = alarms.rule_alarms(labelled, floors, version="v1", buffer_mw=1000).first()
    assert v2.bar_mw == 10000.0 and v2.alarm is True and v1.alarm is False
    no_cutoff = labelled.withColumn("s2d_top5_cutoff", F.lit(None).cast("double"))
    assert alarms.rule_alarms(no_cutoff, floors).first().bar_mw == 5000.0
