"""Streams recompute what late runs, changed stations and late rows touch, and nothing else."""

import datetime as dt
import uuid

from peakwatch.operators import weather
from peakwatch.sources.outputs import OUTPUT_DIR_SETTING, output_root
from peakwatch.streaming.demand_refresh import refresh_demand
from peakwatch.streaming.weather_composite import refresh_weather

LANDED = ("run_id string, source_file string, source_page int, source_offset int, period string, respondent string, zone string, "
          "respondent_name string, series_type string, series_name string, value string, value_units string, raw_row string, "
          "loaded_at_utc timestamp_ntz")
READINGS = "run_id string, source_file string, station_id string, obs_date string, temperature string"
DONE = dt.datetime(2024, 5, 1)


def landed(run, period, zone, value, series="D"):
    return (run, "page", 1, 0, period, "R", zone, "Region", series, series, value, "megawatthours", f"{run}{value}", DONE)


def write(spark, rows, schema, path, mode="overwrite"):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(str(path))


def months_written(spark, name):
    """Last change of each month's folder in a stream's table."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{output_root(spark)}/monthly-streams/{name}/table/month=*/*.parquet")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return {str(f.getPath().getParent().getName())[6:]: str(f.getPath().getName()) for f in found}


def test_demand_follows_late_runs_and_rows_month_by_month(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_SETTING, str(tmp_path / "out"))
    runs, source, name = tmp_path / "runs", tmp_path / "landed", f"d-{uuid.uuid4().hex[:8]}"
    run_rows = lambda late: [("r1", "complete", DONE), ("r2", late, DONE + dt.timedelta(days=1))]
    write(spark, run_rows("running"), "run_id string, status string, completed_at_utc timestamp_ntz", runs)
    write(spark, [landed("r1", "2024-01-31T23", "a", "30000"), landed("r1", "2024-01-31T23", "a", "31000", "DF"),
                  landed("r1", "2024-03-05T10", None, "40000"), landed("r2", "2024-03-05T10", None, "41000"),
                  landed("r1", "not a time", "a", "1")], LANDED, source)

    def refreshed():
        table = refresh_demand(spark, str(source), str(runs), name=name, schema=LANDED)
        return {(r.zone, r.ts_utc.strftime("%m-%dT%H")): (r.demand_mw, r.demand_forecast_mw) for r in table.collect()}

    assert refreshed() == {("a", "01-31T23"): (30000.0, None), ("a", "02-01T00"): (None, 31000.0), (None, "03-05T10"): (40000.0, None)}
    before = months_written(spark, name)
    assert refreshed() and months_written(spark, name) == before
    write(spark, run_rows("complete"), "run_id string, status string, completed_at_utc timestamp_ntz", runs)
    assert refreshed()[None, "03-05T10"] == (41000.0, None)
    after = months_written(spark, name)
    assert {m for m in after if after[m] != before[m]} == {"2024-03"}
    write(spark, [landed("r2", "2024-01-31T23", "a", "32000")], LANDED, source, "append")
    assert refreshed()["a", "01-31T23"] == (32000.0, None)
    assert {m for m, file in months_written(spark, name).items() if file != after[m]} == {"2024-01"}


def test_weather_follows_changed_weights_and_runs(spark, tmp_path):
    spark.conf.set(OUTPUT_DIR_SETTING, str(tmp_path / "out"))
    runs, stations, source = tmp_path / "runs", tmp_path / "stations", tmp_path / "readings"
    name, run_schema = f"w-{uuid.uuid4().hex[:8]}", "run_id string, status string, respondent string, zone string"
    station_rows = lambda weight: [("s1", "X1", "R", "a", weight), ("s2", "X2", "R", "a", 1.0), ("s3", "X3", "R", None, 1.0)]
    station_schema = "station string, station_id string, respondent string, zone string, weight double"
    write(spark, [("r1", "complete", "R", "a")], run_schema, runs)
    write(spark, station_rows(1.0), station_schema, stations)
    write(spark, [("r1", "f", "X1", "2024-01-31T23:40:00", "10"), ("r1", "f", "X2", "2024-02-01T00:10:00", "20"),
                  ("r2", "f", "X1", "2024-02-01T00:00:00", "30"), ("r1", "f", "X3", "2024-04-01T00:00:00", "5")], READINGS, source)

    def refreshed():
        table = refresh_weather(spark, str(source), str(runs), str(stations), name=name, schema=READINGS)
        whole = weather.weighted_composite(weather.nearest_hour(weather.reading_store(weather.loaded_readings(
            weather.classify_readings(spark.read.parquet(str(source)), spark.read.parquet(str(stations))),
            weather.loaded_weather_runs(spark.read.parquet(str(runs)))))), spark.read.parquet(str(stations)))
        got = sorted((str(r.zone), r.ts_utc, r.temp_composite_c, r.n_stations) for r in table.collect())
        assert got == sorted((str(r.zone), r.ts_utc, r.temp_composite_c, r.n_stations) for r in whole.collect())
        return [r[2] for r in got if r[0] == "a"]

    assert refreshed() == [15.0]
    write(spark, station_rows(3.0), station_schema, stations)
    assert refreshed() == [12.5]
    write(spark, [("r1", "complete", "R", "a"), ("r2", "complete", "R", "a")], run_schema, runs)
    assert refreshed() == [30.0]
