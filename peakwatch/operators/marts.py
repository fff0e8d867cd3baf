"""Mart layer: hourly facts, daily peaks and summer labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.calendar import expected_hours, iso_weekday, with_local_calendar

SUMMER_MONTHS = (6, 9)
TOP_K = 5
# Completeness of a summer is judged on this date unless the caller gives one.
DEFAULT_AS_OF = dt.date(2025, 8, 20)


def hourly_mart(demand_hourly: DataFrame, weather_hourly: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Every demand hour, with the temperature composite where one exists, and local calendar."""
    weather = weather_hourly.select(*keys, "ts_utc", "temp_composite_c")
    joined = demand_hourly.select(
        *keys, "ts_utc", "demand_mw", F.col("demand_forecast_mw").alias("forecast_mw"),
    ).join(weather, [*keys, "ts_utc"], "left")
    return with_local_calendar(joined).select(
        *keys, "ts_utc", "demand_mw", "forecast_mw", "temp_composite_c", "ts_local",
        "hr_local", "dow_local", "month_local", "date_local")


def daily_mart(hourly: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Per key and local date: peak and its hour, forecast peak, temperature summary.

    The hour of the peak is taken by ``max_by`` over (demand, -epoch) so the
    earliest hour wins ties; the ordering is NULL when demand is NULL, so a
    day without demand has no peak hour.
    """
    epoch = F.unix_timestamp(F.col("ts_utc").cast("timestamp"))
    peak_order = F.when(F.col("demand_mw").isNotNull(), F.struct(F.col("demand_mw"), -epoch))
    return (
        hourly.groupBy(*keys, "date_local")
        .agg(
            F.max("demand_mw").alias("daily_peak_mw"),
            F.max_by("hr_local", peak_order).alias("hour_of_peak"),
            F.max("forecast_mw").alias("df_peak_mw"),
            F.max("temp_composite_c").alias("temp_max_c"),
            F.avg("temp_composite_c").alias("temp_mean_c"),
        )
        .select(
            *keys, "date_local",
            F.year("date_local").cast("int").alias("summer_year"),
            F.month("date_local").cast("bigint").alias("month_local"),
            iso_weekday("date_local").alias("dow_local"),
            "daily_peak_mw", F.col("hour_of_peak").cast("bigint").alias("hour_of_peak"),
            "df_peak_mw", "temp_max_c", "temp_mean_c",
        )
    )


def summer_days(daily: DataFrame) -> DataFrame:
    """Days of the summer months (June to September)."""
    return daily.where(F.col("month_local").between(*SUMMER_MONTHS))


def is_complete_summer(year_col, as_of: dt.date = DEFAULT_AS_OF):
    """A summer is complete when its year is past, or ``as_of`` is after 30 September."""
    y = F.col(year_col) if isinstance(year_col, str) else year_col
    as_of_lit = F.lit(as_of)
    return (y < F.year(as_of_lit)) | (as_of_lit > F.make_date(y, F.lit(9), F.lit(30)))


def summer_labels(daily: DataFrame, keys=DEFAULT_KEYS, as_of: dt.date = DEFAULT_AS_OF,
                  top_k: int = TOP_K) -> DataFrame:
    """Competition rank of each summer day's peak within its season; top-k flag; completeness.

    Ties share a rank, so more than ``top_k`` days may be flagged; NULL peaks
    rank last.  The window is one season of one key (at most 122 rows).
    """
    season = Window.partitionBy(*keys, "summer_year").orderBy(F.col("daily_peak_mw").desc_nulls_last())
    return (
        summer_days(daily)
        .withColumn("peak_rank", F.rank().over(season).cast("bigint"))
        .select(
            *keys, "date_local", "summer_year", "daily_peak_mw", "peak_rank",
            (F.col("peak_rank") <= top_k).alias("is_top5"),
            is_complete_summer("summer_year", as_of).alias("is_complete_summer"),
        )
    )


def peak_hours(hourly: DataFrame, keys=DEFAULT_KEYS, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """UTC hour of the demand peak on each top-ranked day of complete summers, the earliest on ties."""
    epoch = F.unix_timestamp(F.col("ts_utc").cast("timestamp"))
    days = (hourly.where(F.col("demand_mw").isNotNull()).groupBy(*keys, "date_local")
            .agg(F.max("demand_mw").alias("daily_peak_mw"),
                 F.max_by("ts_utc", F.struct("demand_mw", -epoch)).alias("ts_utc"))
            .withColumn("summer_year", F.year("date_local").cast("int"))
            .withColumn("month_local", F.month("date_local").cast("bigint")))
    season = Window.partitionBy(*keys, "summer_year").orderBy(F.col("daily_peak_mw").desc())
    return (summer_days(days).where(is_complete_summer("summer_year", as_of))
            .withColumn("peak_rank", F.rank().over(season)).where(F.col("peak_rank") <= TOP_K)
            .select(*keys, "summer_year", "ts_utc"))


def day_coverage(hourly: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Local dates whose hourly row count differs from a complete day (24, or 23/25 on DST days)."""
    return (
        hourly.groupBy(*keys, "date_local").agg(F.count("*").alias("n_hours"))
        .withColumn("expected_hours", expected_hours("date_local"))
        .where(F.col("n_hours") != F.col("expected_hours"))
    )


def season_summary(labels: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Per key and summer: days present, date range, days with a peak, flagged days, completeness."""
    return labels.groupBy(*keys, "summer_year").agg(
        F.count("*").alias("n_days"), F.min("date_local").alias("first_date"),
        F.max("date_local").alias("last_date"),
        F.count("daily_peak_mw").alias("n_peak_days"),
        F.count_if("is_top5").cast("bigint").alias("n_top5"),
        F.max("daily_peak_mw").alias("max_peak_mw"),
        F.bool_and("is_complete_summer").alias("is_complete_summer"))
