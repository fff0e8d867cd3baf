"""Queries for planning and settling curtailment events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.functions.calendar import with_local_calendar
from peakwatch.operators import curtailment, marts
from peakwatch.sources.tables import read_table


def event_window_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often an event of 1 to 8 hours, placed by the day-ahead forecast, covers the hour of a top-five peak."""
    hours = read_table(spark, data_dir, "zone_hours", ["respondent", "zone", "ts_utc", "demand_mw", "forecast_mw"])
    hourly = with_local_calendar(hours.withColumn("ts_utc", F.col("ts_utc").cast("timestamp_ntz"))
                                 .dropDuplicates(["respondent", "zone", "ts_utc"]))
    return curtailment.window_capture(hourly, marts.peak_hours(hourly))


def curtailment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every curtailment call delivered against the site's usual load and its commitment."""
    calls = read_table(spark, data_dir, "curtailment_calls").dropDuplicates(["site_id", "start_utc"])
    for column in ("start_utc", "end_utc"):
        calls = calls.withColumn(column, F.col(column).cast("timestamp_ntz"))
    readings = (read_table(spark, data_dir, "meter_intervals", ["site_id", "ts_utc", "load_mw"])
                .withColumn("ts_utc", F.col("ts_utc").cast("timestamp_ntz")).dropDuplicates(["site_id", "ts_utc"]))
    return curtailment.settle_calls(calls, readings)
