"""Forecast evaluation: seasonal naive baseline, error measures and regime maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.grids import with_grid
from peakwatch.functions.stats import exact_quantile, mape

NAIVE_LAG_HOURS = 168
TEST_YEAR = 2023
ALIGNMENT_OFFSETS = (-1, 0, 1)
SUMMARY_COLUMNS = ("demand_mw", "forecast_mw", "temp_composite_c")


def seasonal_naive(hourly: DataFrame, keys=DEFAULT_KEYS, lag_hours: int = NAIVE_LAG_HOURS) -> DataFrame:
    """Prediction = demand exactly ``lag_hours`` earlier, matched by timestamp (never by row)."""
    earlier = hourly.select(
        *keys, (F.col("ts_utc") + F.expr(f"INTERVAL {int(lag_hours)} HOURS")).alias("ts_utc"),
        F.col("demand_mw").alias("pred_naive"))
    return hourly.select(*keys, "ts_utc", "ts_local", "demand_mw", "forecast_mw") \
        .join(earlier, [*keys, "ts_utc"], "left")


def baseline_mape(naive: DataFrame, keys=DEFAULT_KEYS, test_year: int = TEST_YEAR) -> DataFrame:
    """MAPE of the naive and the operator's forecast on the test year's hours."""
    test = naive.where((F.year("ts_local") == test_year) & F.col("pred_naive").isNotNull()
                       & F.col("demand_mw").isNotNull())
    return test.groupBy(*keys).agg(
        F.count("*").alias("n_hours"), F.count("forecast_mw").alias("n_operator"),
        mape("demand_mw", "pred_naive").alias("mape_naive"),
        mape("demand_mw", "forecast_mw").alias("mape_operator"))


def alignment_scan(long: DataFrame, keys=DEFAULT_KEYS, offsets=ALIGNMENT_OFFSETS) -> DataFrame:
    """MAPE of the published forecast at t against demand at t + offset, per offset.

    The offsets are exploded onto the forecast rows in place; the pairing is
    one equi-join on the shifted timestamp.
    """
    fc = (with_grid(long.where(F.col("series_type") == "DF"), [(int(o),) for o in offsets],
                    [("offset_hours", "bigint")])
          .select(*keys, F.col("offset_hours"),
                  (F.col("ts_utc") + F.make_interval(hours=F.col("offset_hours").cast("int"))).alias("ts_utc"),
                  F.col("value_mw").alias("forecast")))
    actual = long.where(F.col("series_type") == "D").select(*keys, "ts_utc", F.col("value_mw").alias("demand"))
    return fc.join(actual, [*keys, "ts_utc"]).groupBy(*keys, "offset_hours").agg(
        F.count("*").alias("n_pairs"), mape("demand", "forecast").alias("mape"))


def _scored_hours(hourly: DataFrame) -> DataFrame:
    return hourly.where(F.col("forecast_mw").isNotNull() & F.col("demand_mw").isNotNull())


def error_regimes(hourly: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """MAPE, bias and count by local month, local hour and weekday/weekend."""
    daytype = F.when(F.col("dow_local").isin(6, 7), "weekend").otherwise("weekday")
    return _scored_hours(hourly).withColumn("daytype", daytype).groupBy(
        *keys, "month_local", "hr_local", "daytype").agg(
        mape("demand_mw", "forecast_mw").alias("mape"),
        F.avg(F.col("forecast_mw") - F.col("demand_mw")).alias("bias_mw"),
        F.count("*").alias("n"))


def forecast_bias(hourly: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    return _scored_hours(hourly).groupBy(*keys).agg(
        F.avg(F.col("forecast_mw") - F.col("demand_mw")).alias("bias_mw"),
        mape("demand_mw", "forecast_mw").alias("mape"), F.count("*").alias("n"))


def worst_regimes(regimes: DataFrame, keys=DEFAULT_KEYS, top: int = 12, min_hours: int = 100) -> DataFrame:
    """Top ``top`` regime cells by MAPE among those with at least ``min_hours`` hours."""
    order = Window.partitionBy(*keys).orderBy(F.col("mape").desc(), "month_local", "hr_local", "daytype")
    return (regimes.where(F.col("n") >= min_hours)
            .withColumn("position", F.row_number().over(order).cast("bigint"))
            .where(F.col("position") <= top)
            .select(*keys, "position", "month_local", "hr_local", "daytype", "mape", "bias_mw", "n"))


def hourly_profile(hourly: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    return hourly.where(F.col("demand_mw").isNotNull()).groupBy(*keys, "hr_local").agg(
        F.avg("demand_mw").alias("mean_demand_mw"), F.count("*").alias("n"))


def series_summary(hourly: DataFrame, keys=DEFAULT_KEYS, columns=SUMMARY_COLUMNS) -> DataFrame:
    """Count, nulls, min, quartiles, mean, max and time range of each column per key."""
    long = hourly.unpivot([*keys, "ts_utc"], list(columns), "column_name", "value")
    return long.groupBy(*keys, "column_name").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("value").isNull()).cast("bigint").alias("n_null"),
        F.min("value").alias("min"), exact_quantile("value", 0.25).alias("q1"),
        exact_quantile("value", 0.5).alias("median"), exact_quantile("value", 0.75).alias("q3"),
        F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts"))


def sample_rows(hourly: DataFrame, keys=DEFAULT_KEYS, n: int = 20000, seed: int = 42) -> DataFrame:
    """Simple random sample without replacement of hours with a temperature, per key.

    Rows are ranked by a hash of (seed, key, hour): a pseudo-random order that
    does not depend on partitioning, and the first ``n`` per key are kept.
    The top-n window lets Spark limit each partition before the shuffle.
    """
    eligible = hourly.where(F.col("temp_composite_c").isNotNull())
    order = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys], F.col("ts_utc"))
    w = Window.partitionBy(*keys).orderBy(order, F.col("ts_utc"))
    return (eligible.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
            .select(*keys, "ts_utc", "demand_mw", "temp_composite_c", "hr_local"))

