"""Landed tables of the grid early-warning system, read from Parquet.

Each table is read with only the columns a job needs so that Parquet column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakwatch.session import ensure_utc

TABLES = ("grid_runs", "grid_landed", "weather_stations", "weather_runs", "weather_readings")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    """Read one landed table; ``columns`` prunes the scan."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


class GridTables:
    """The five landed tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str, columns=None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    @property
    def grid_runs(self) -> DataFrame:
        return self.read("grid_runs")

    @property
    def grid_landed(self) -> DataFrame:
        return self.read("grid_landed")

    @property
    def weather_stations(self) -> DataFrame:
        return self.read("weather_stations")

    @property
    def weather_runs(self) -> DataFrame:
        return self.read("weather_runs")

    @property
    def weather_readings(self) -> DataFrame:
        return self.read("weather_readings")
