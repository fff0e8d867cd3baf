"""Streaming refresh queries over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakwatch.sources.tables import read_table, table_path
from peakwatch.sources.outputs import store_name
from peakwatch.streaming.common import stream_glob
from peakwatch.streaming.demand_refresh import refresh_demand
from peakwatch.streaming.weather_composite import refresh_weather


def incremental_demand_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide hourly demand kept current as landed rows stream in; late revisions applied."""
    schema = read_table(spark, data_dir, "grid_landed").schema
    return refresh_demand(spark, stream_glob(table_path(data_dir, "grid_landed")),
                          table_path(data_dir, "grid_runs"), name=store_name("demand_refresh", data_dir), schema=schema)


def stream_weather_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature composite kept current as station readings stream in."""
    schema = read_table(spark, data_dir, "weather_readings").schema
    return refresh_weather(spark, stream_glob(table_path(data_dir, "weather_readings")),
                           table_path(data_dir, "weather_runs"), table_path(data_dir, "weather_stations"),
                           name=store_name("weather_composite", data_dir), schema=schema)
