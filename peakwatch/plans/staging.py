"""Staging queries: current versions, quarantine, typed series, hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.operators import demand, versions
from peakwatch.operators import weather as weather_ops
from peakwatch.plans.layers import Layers
from peakwatch.session import cut_lineage, materialise
from peakwatch.sources.outputs import write_table
from peakwatch.sources.tables import GridTables, read_table


def latest_complete_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and zone, the newest landing run whose manifest says complete."""
    t = GridTables(spark, data_dir)
    demand = versions.latest_complete_run(t.grid_runs).withColumn("source", F.lit("demand"))
    weather = versions.latest_complete_run(t.weather_runs).withColumn("source", F.lit("weather"))
    return demand.unionByName(weather).select("source", "respondent", "zone", "run_id")


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed row per zone, series and period from complete runs, before validation."""
    return Layers(spark, data_dir).current_versions.select(
        "respondent", "zone", "series_type", "period", "run_id", "completed_at_utc", "value", "raw_row")


def quarantine_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current demand rows that cannot be used, with the first reason; the quarantine table is written."""
    return write_table(Layers(spark, data_dir).demand_quarantine, "demand_quarantine")


def valid_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed long table of current valid demand values with lineage; the long table is written."""
    return write_table(Layers(spark, data_dir).demand_long, "demand_long")


def build_demand_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide hourly demand table, forecast moved onto the hour it predicts.

    The whole staging layer is rebuilt: quarantine, long and wide tables are
    each replaced, and the wide table is built from the long table as written.
    """
    lay = Layers(spark, data_dir)
    write_table(lay.demand_quarantine, "demand_quarantine")
    long = write_table(lay.demand_long, "demand_long")
    return write_table(demand.hourly_demand(long, lay.keys), "demand_hourly")


def classify_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw station lines typed and sorted into valid and quarantined rows."""
    return Layers(spark, data_dir).classified_readings


def nearest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded station readings aligned to whole UTC hours; the station-hour table is written."""
    return write_table(Layers(spark, data_dir).station_hourly, "weather_station_hourly")


def build_weather_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted hourly temperature composite per zone; the composite table is written."""
    return write_table(Layers(spark, data_dir).weather_hourly, "weather_hourly")


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone and series: periods revised by later runs and how far the values moved."""
    t = GridTables(spark, data_dir)
    return versions.revision_impact(t.grid_landed, t.grid_runs)


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station days with hours that no aligned reading covers, per zone."""
    lay = Layers(spark, data_dir)
    return weather_ops.station_gaps(lay.station_hourly, lay.tables.weather_stations, lay.keys)


def patch_quarantined_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid series plus quarantined demand and forecast hours that the bulk balance files correct.

    Rows that stay quarantined are written with their reason; landed rows are left as they are.
    The current versions are picked once and stored, with lineage for quarantined rows only.
    """
    lay = Layers(spark, data_dir)
    lineage = ["run_id", "source_file", "raw_row"]
    current = lay.classified_values(*lineage)
    current = materialise(current.select(*lay.keys, "series_type", "ts_utc", "value_mw", "reason", *[
        F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("period", "value", *lineage)]))
    looked_up = cut_lineage(demand.with_adjusted_values(
        current, read_table(spark, data_dir, "balance_hours"), lay.keys))
    write_table(demand.quarantine_rows(looked_up.where("adjusted_mw IS NULL"), lay.keys), "demand_still_quarantined")
    hour = [*lay.keys, "series_type", "ts_utc"]
    valid = current.where("reason IS NULL").select(*hour, "value_mw", F.lit("api").alias("value_source"),
                                   F.lit(None).cast("timestamp_ntz").alias("patched_at"))
    patched = looked_up.where("adjusted_mw IS NOT NULL").select(
        *hour, F.col("adjusted_mw").alias("value_mw"), F.lit("bulk_adjusted").alias("value_source"),
        F.current_timestamp().cast("timestamp_ntz").alias("patched_at"))
    return valid.unionByName(patched)
