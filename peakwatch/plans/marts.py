"""Mart and feature queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.operators import marts
from peakwatch.operators.features import leakage_audit as _leakage_audit
from peakwatch.plans.layers import Layers
from peakwatch.sources.outputs import write_csv_extract, write_table


def build_hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly facts: demand, forecast, temperature composite and local calendar; table written."""
    return write_table(Layers(spark, data_dir).hourly, "hourly")


def build_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone and local date with the peak, its hour and temperature summary; table written."""
    return write_table(Layers(spark, data_dir).daily, "daily")


def build_summer_labels(spark: SparkSession, data_dir: str, as_of: dt.date = marts.DEFAULT_AS_OF) -> DataFrame:
    """Summer days ranked by peak, top-five flag and season completeness; table written."""
    return write_table(Layers(spark, data_dir, as_of=as_of).labels, "summer_labels")


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of features of each summer day from earlier days only; table written."""
    return write_table(Layers(spark, data_dir).features, "features")


def day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local dates whose hour count differs from a complete day."""
    return marts.day_coverage(Layers(spark, data_dir).hourly)


def season_day_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of complete summers with peak, top-five flag and hour of peak; CSV extract written."""
    lay = Layers(spark, data_dir)
    keys = list(lay.keys)
    feed = (lay.labels.where(F.col("is_complete_summer"))
            .join(lay.daily_demand.select(*keys, "date_local", "hour_of_peak"), [*keys, "date_local"])
            .select(*keys, "date_local", "summer_year", "daily_peak_mw", "is_top5", "hour_of_peak"))
    write_csv_extract(feed, "summer_days", [*keys, "date_local"])
    return feed


def leakage_audit(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                  last: dt.date | None = None) -> DataFrame:
    """Forecast peak, running cutoff and actual peak side by side for a date range."""
    lay = Layers(spark, data_dir)
    return _leakage_audit(lay.features, lay.daily, lay.keys, first, last)


def peak_histogram(spark: SparkSession, data_dir: str, width: float = 2000.0) -> DataFrame:
    """Daily peaks counted in fixed-width MW bins."""
    daily = Layers(spark, data_dir).daily.where(F.col("daily_peak_mw").isNotNull())
    bin_start = F.floor(F.col("daily_peak_mw") / F.lit(width)) * F.lit(width)
    return daily.groupBy("respondent", "zone", bin_start.cast("double").alias("bin_start_mw")) \
        .agg(F.count("*").alias("n_days"))


def season_summary(spark: SparkSession, data_dir: str, as_of: dt.date = marts.DEFAULT_AS_OF) -> DataFrame:
    """Coverage of each summer per zone: days, date range, peak days, top-five days, completeness."""
    return marts.season_summary(Layers(spark, data_dir, as_of=as_of).labels)
