"""Demand staging: classify current versions, type the valid ones, pivot to hourly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.parsing import is_decimal, parse_hour_period, to_double

# Series of a demand feed and the wide column each one fills.
SERIES_COLUMNS = (
    ("D", "demand_mw"),
    ("DF", "demand_forecast_mw"),
    ("NG", "net_generation_mw"),
    ("TI", "total_interchange_mw"),
)
# Demand and its forecast are plausible only inside this band (MW, bounds valid).
PLAUSIBLE_MW = (20000.0, 175000.0)
MAGNITUDE_CHECKED_SERIES = ("D", "DF")
# The feed labels the day-ahead forecast one hour before the hour it predicts.
FORECAST_SERIES = "DF"
FORECAST_SHIFT_HOURS = 1


def classify_current(current: DataFrame, low: float = PLAUSIBLE_MW[0],
                     high: float = PLAUSIBLE_MW[1]) -> DataFrame:
    """Adds ``ts_utc``, ``value_mw`` and ``reason`` (first failing rule, NULL if valid)."""
    ts = parse_hour_period("period")
    value = to_double("value")
    reason = (
        F.when(ts.isNull(), "invalid_period")
        .when(F.col("value").isNull(), "missing_value")
        .when(~is_decimal("value"), "invalid_value")
        .when(F.col("series_type").isin(*MAGNITUDE_CHECKED_SERIES) & ((value < low) | (value > high)),
              "implausible_magnitude")
    )
    return current.withColumn("ts_utc", ts).withColumn("value_mw", value).withColumn("reason", reason)


def value_changes(updated: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Hours whose valid value differs from the one before an update: added, revised or withdrawn.

    ``updated`` holds classified rows with the text they replaced in
    ``replaced_value``; both texts are judged by the same rules.
    """
    fresh = updated.where("is_new").withColumn("new_mw", F.when(F.col("reason").isNull(), F.col("value_mw")))
    before = classify_current(fresh.drop("ts_utc", "value_mw", "reason").withColumn("value", F.col("replaced_value")))
    change = F.when(F.col("old_mw").isNull(), "added").when(F.col("new_mw").isNull(), "withdrawn").otherwise("revised")
    return (before.withColumn("old_mw", F.when(F.col("reason").isNull(), F.col("value_mw")))
            .where(~F.col("old_mw").eqNullSafe(F.col("new_mw")))
            .select(*keys, "series_type", "ts_utc", "old_mw", "new_mw", change.alias("change")))


def quarantine_rows(classified: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Current rows that cannot be used, each with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        *keys, "series_type", "period", "run_id", "source_file", "value", "raw_row", "reason")


def valid_rows(classified: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Typed long series of valid current values with lineage to the landing run."""
    return classified.where(F.col("reason").isNull()).select(
        *keys, "series_type", "ts_utc", "respondent_name", "series_name", "value_mw",
        "value_units", F.col("run_id").alias("source_run_id"), "source_file", "loaded_at_utc")


def hour_served(ts: Column, hours: int = FORECAST_SHIFT_HOURS) -> Column:
    """The hour that a landed value is about: a forecast's label comes ``hours`` before it."""
    return F.when(F.col("series_type") == FORECAST_SERIES, ts + F.expr(f"INTERVAL {int(hours)} HOURS")).otherwise(ts)


def shift_forecast(long: DataFrame, hours: int = FORECAST_SHIFT_HOURS) -> DataFrame:
    """Moves forecast rows onto the hour they predict; other series keep their hour."""
    return long.withColumn("ts_utc", hour_served(F.col("ts_utc"), hours))


def pivot_hourly(long: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """One row per key and hour with one column per series and ``series_count``.

    A single conditional aggregation avoids pivot value discovery; series
    other than the four are ignored and gaps stay gaps.
    """
    types = [t for t, _ in SERIES_COLUMNS]
    aggs = [F.max(F.when(F.col("series_type") == t, F.col("value_mw"))).alias(name)
            for t, name in SERIES_COLUMNS]
    return (
        long.where(F.col("series_type").isin(*types))
        .groupBy(*keys, "ts_utc")
        .agg(*aggs, F.count("*").alias("series_count"))
    )


def hourly_demand(valid: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Wide hourly demand table from the valid long series."""
    return pivot_hourly(shift_forecast(valid), keys)


def with_adjusted_values(classified: DataFrame, balance: DataFrame, keys=DEFAULT_KEYS, low: float = PLAUSIBLE_MW[0],
                         high: float = PLAUSIBLE_MW[1]) -> DataFrame:
    """Quarantined rows with ``adjusted_mw``, the plausible corrected value of their hour, or NULL.

    Only demand and its forecast have corrected values, and only rows with a
    valid period name an hour to look up.
    """
    hour = [*keys, "series_type", "ts_utc"]
    usable = balance.where(F.col("series_type").isin(*MAGNITUDE_CHECKED_SERIES) & F.col("adjusted_mw").between(low, high))
    corrected = (usable.withColumn("ts_utc", F.col("ts_utc").cast("timestamp_ntz"))
                 .groupBy(*hour).agg(F.max("adjusted_mw").alias("adjusted_mw")))
    return classified.where(F.col("reason").isNotNull()).join(corrected, hour, "left")
