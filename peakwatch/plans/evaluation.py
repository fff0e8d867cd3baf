"""Forecast evaluation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peakwatch.operators import evaluation as ev
from peakwatch.plans.layers import Layers
from peakwatch.session import materialise
from peakwatch.sources.outputs import write_csv_extract


def _naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with their seasonal naive forecast; they are stored first, as they are joined with themselves."""
    hours = Layers(spark, data_dir).hourly.select("respondent", "zone", "ts_utc", "ts_local", "demand_mw", "forecast_mw")
    return ev.seasonal_naive(materialise(hours))


def seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's prediction is the demand exactly 168 hours earlier."""
    return _naive(spark, data_dir)


def baseline_forecast_mape(spark: SparkSession, data_dir: str, test_year: int = ev.TEST_YEAR) -> DataFrame:
    """Test-year MAPE of the seasonal naive and the operator's day-ahead forecast."""
    return ev.baseline_mape(_naive(spark, data_dir), test_year=test_year)


def alignment_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE of the unshifted forecast against demand one hour earlier, same hour, one hour later."""
    return ev.alignment_scan(Layers(spark, data_dir).demand_values)


def error_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator forecast MAPE, bias and count by month, hour and day type; CSV extract written."""
    out = materialise(ev.error_regimes(Layers(spark, data_dir).hourly))
    write_csv_extract(out, "error_regime", ["respondent", "zone", "month_local", "hr_local", "daytype"])
    return out


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall operator forecast bias and MAPE per zone."""
    return ev.forecast_bias(Layers(spark, data_dir).hourly)


def worst_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve worst regime cells per zone among cells with at least 100 hours."""
    return ev.worst_regimes(ev.error_regimes(Layers(spark, data_dir).hourly))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean demand by local hour per zone."""
    return ev.hourly_profile(Layers(spark, data_dir).hourly)


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of demand, forecast and temperature per zone."""
    return ev.series_summary(Layers(spark, data_dir).hourly)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 20000) -> DataFrame:
    """Random sample of hours with a temperature per zone, for demand-temperature plots."""
    return ev.sample_rows(Layers(spark, data_dir).hourly, n=n)
