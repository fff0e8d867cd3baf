"""Every query of the classifier and load-model chains, from landed tables to its result.

The landed feeds are synthetic: two zones with hours from 2021 to 2023, so
three complete summers, and demand that follows temperature.
"""

import numpy as np
import pandas as pd
import pytest

from peakwatch.operators import alarms
from peakwatch.plans import extremes, forecasting

ZONES = ("Z1", "Z2")
RUN = "20240101T000000Z"


def feed(zone, seed):
    """Hourly truth of one zone: demand, the operator's forecast and temperature."""
    rng = np.random.default_rng(seed)
    hours = pd.date_range("2021-01-01 05:00", "2024-01-01 04:00", freq="h")
    days = (hours - pd.Timedelta(hours=5)).normalize()
    spell = pd.Series(rng.normal(0, 3, days.nunique()), index=days.unique()).reindex(days).to_numpy()
    temp = 14 - 13 * np.cos(2 * np.pi * (hours.dayofyear - 20) / 365) + 4 * np.sin(2 * np.pi * (hours.hour - 14) / 24) + spell
    demand = 30000 + 45 * np.clip(temp - 15, 0, None) ** 2 + 2500 * np.sin(2 * np.pi * (hours.hour - 15) / 24) - 900 * (hours.dayofweek >= 5)
    demand = demand + rng.normal(0, 150, len(hours))
    return pd.DataFrame({"zone": zone, "hour": hours, "D": demand.round(), "DF": (demand + rng.normal(0, 900, len(hours))).round(), "temp": temp.round(1)})


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landed")
    truth = pd.concat([feed(zone, seed) for seed, zone in enumerate(ZONES)])
    hours = spark.createDataFrame(truth)
    # The feed labels a forecast one hour before the hour it predicts.
    hours.selectExpr(
        "zone", "inline(array(struct('D' as series_type, hour as at, D as mw), struct('DF' as series_type, hour - interval 1 hour as at, DF as mw)))"
    ).selectExpr(
        f"'{RUN}' as run_id", "concat(zone, series_type) as source_file", "1 as source_page", "0L as source_offset",
        "date_format(at, \"yyyy-MM-dd'T'HH\") as period", "'R1' as respondent", "zone", "'Region' as respondent_name", "series_type",
        "series_type as series_name", "cast(cast(mw as bigint) as string) as value", "'megawatthours' as value_units", "'{}' as raw_row",
        "timestamp_ntz'2024-01-01 06:00:00' as loaded_at_utc").write.parquet(f"{folder}/grid_landed.parquet")
    done = "'complete' as status, timestamp_ntz'2024-01-01 05:00:00' as completed_at_utc"
    zones = hours.select("zone").distinct()
    zones.selectExpr(f"'{RUN}' as run_id", "'R1' as respondent", "zone", *done.split(", ")).where("zone = 'Z1'").write.parquet(f"{folder}/grid_runs.parquet")
    zones.selectExpr(
        "concat('W', zone) as run_id", "'R1' as respondent", "zone", *done.split(", "), "array(2021, 2022, 2023) as downloaded_years",
        "array(zone) as stations", "array(named_struct('station', zone, 'station_id', concat('S', zone), 'relative_path', zone)) as files",
        "1 as file_count").write.parquet(f"{folder}/weather_runs.parquet")
    zones.selectExpr("zone as station", "concat('S', zone) as station_id", "zone as station_name", "'R1' as respondent", "zone",
                     "1.0D as weight").write.parquet(f"{folder}/weather_stations.parquet")
    hours.selectExpr(
        "concat('W', zone) as run_id", "zone as source_file", "concat('S', zone) as station_id", "zone as station_name",
        "date_format(hour, \"yyyy-MM-dd'T'HH:mm:ss\") as obs_date", "'0' as latitude", "'0' as longitude", "cast(temp as string) as temperature",
        "'1' as temperature_quality_code", "'0' as dew_point_temperature").write.parquet(f"{folder}/weather_readings.parquet")
    return str(folder)


def test_load_model_beats_the_noisy_forecast(spark, landed):
    predicted = forecasting.additive_load_model(spark, landed).toPandas()
    assert set(pd.to_datetime(predicted.ts_local).dt.year) == {2023} and len(predicted) == 8760 * len(ZONES)
    months = forecasting.head_to_head(spark, landed).toPandas()
    assert len(months) == 12 * len(ZONES) and months.n.sum() == len(predicted)
    assert (months.model_minus_operator < 0).mean() > 0.8
    tests = forecasting.diebold_mariano(spark, landed).toPandas()
    assert tests.groupby("zone").slice.nunique().to_dict() == dict.fromkeys(ZONES, 3)
    assert (tests.statistic < 0).all() and (tests.p_value < 0.01).all()


def test_risk_report_and_tail_sensitivity_cover_every_zone(spark, landed):
    assert set(extremes.peak_risk_report(spark, landed).toPandas().zone) == set(ZONES)
    assert len(extremes.tail_sensitivity(spark, landed).toPandas()) == 3 * len(ZONES)
