"""Data-quality queries over the landed tables and the staging layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakwatch.operators import quality as q
from peakwatch.plans.layers import Layers
from peakwatch.sources.tables import GridTables


def check_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest violation of demand and weather runs."""
    t = GridTables(spark, data_dir)
    return q.check_manifests(t.grid_runs, t.grid_landed, t.weather_runs)


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed demand rows that break row rules."""
    t = GridTables(spark, data_dir)
    return q.check_rows(t.grid_landed, t.grid_runs)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose landed rows differ from the manifest's downloaded count."""
    t = GridTables(spark, data_dir)
    return q.reconcile_counts(t.grid_runs, t.grid_landed)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or partly NULL keys of the raw demand rows and the reading store."""
    lay = Layers(spark, data_dir)
    demand = q.key_violations(lay.grid_landed, "demand", ["run_id", "series_type", "period"])
    weather = q.key_violations(lay.reading_store, "weather", ["station", "ts_utc"])
    return demand.unionByName(weather)


def quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of quarantined rows per zone and feed, with an ok flag."""
    lay = Layers(spark, data_dir)
    return q.quarantine_rate(lay.classified_demand, lay.tables.grid_runs, "demand", lay.keys).unionByName(
        q.quarantine_rate(lay.loaded_readings, lay.tables.weather_runs, "weather", lay.keys))


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged hours with a series count outside 1-4 and zones whose station weights do not sum to 1."""
    lay = Layers(spark, data_dir)
    return q.check_bounds(lay.demand_hourly, lay.tables.weather_stations, lay.keys)


def profile_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every station file of every run."""
    return q.profile_station_files(GridTables(spark, data_dir).weather_readings)


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per zone, feed, series and reason."""
    lay = Layers(spark, data_dir)
    return q.quarantine_by_reason(lay.demand_quarantine, lay.classified_readings,
                                  lay.tables.weather_stations, lay.keys)
