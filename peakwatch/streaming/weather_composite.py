"""Maintain the hourly temperature composite per zone while station readings stream in.

A reading counts for its nearest hour.  The months of new readings are
recomputed, and those with readings of a run that was loaded or replaced, or of
a station whose zone or weight changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.parsing import parse_obs_time
from peakwatch.operators import weather
from peakwatch.streaming.common import stream_dir
from peakwatch.streaming.monthly import refresh_months

COMPOSITE_COLUMNS = ["ts_utc", "temp_composite_c", "n_stations"]


def loaded_states(runs: DataFrame, keys) -> DataFrame:
    """``run_id``, ``state``: the zones that load each run."""
    zones = F.to_json(F.struct(*keys))
    return weather.loaded_weather_runs(runs, keys).groupBy("run_id").agg(F.to_json(F.sort_array(F.collect_set(zones))).alias("state"))


def station_states(stations: DataFrame, keys) -> DataFrame:
    """``station_id``, ``state``: all zones and weights of each station, whose short name may cover several ids."""
    entry = F.to_json(F.struct("station_id", "station", *keys, "weight"))
    entries = F.collect_list(entry).over(Window.partitionBy("station"))
    return (stations.select("station_id", F.to_json(F.sort_array(entries)).alias("entries"))
            .groupBy("station_id").agg(F.to_json(F.sort_array(F.collect_set("entries"))).alias("state")))


def refresh_weather(spark: SparkSession, readings_source: str, runs_path: str, stations_path: str,
                    name: str = "weather_composite", keys=DEFAULT_KEYS, schema=None) -> DataFrame:
    """Run the refresh stream until the readings are drained; returns the composite table."""
    keys = list(keys)

    def lookups() -> dict[str, DataFrame]:
        return {"run_id": loaded_states(spark.read.parquet(runs_path), keys),
                "station_id": station_states(spark.read.parquet(stations_path), keys)}

    def build(rows: DataFrame) -> DataFrame:
        stations = spark.read.parquet(stations_path)
        loaded = weather.loaded_weather_runs(spark.read.parquet(runs_path), keys)
        readings = weather.reading_store(weather.loaded_readings(weather.classify_readings(rows, stations), loaded, keys))
        return weather.weighted_composite(weather.nearest_hour(readings), stations, keys).select(*keys, *COMPOSITE_COLUMNS)

    readings = spark.readStream.schema(schema).parquet(readings_source)
    table = refresh_months(readings, stream_dir(spark, name), weather.hour_of(parse_obs_time("obs_date")), lookups, build)
    if table is None:
        return spark.createDataFrame([], ", ".join(f"{k} string" for k in keys)
                                     + ", ts_utc timestamp_ntz, temp_composite_c double, n_stations bigint")
    return table.select(*keys, *COMPOSITE_COLUMNS)
