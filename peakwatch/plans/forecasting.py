"""Additive load model, its monthly comparison with the operator, and the accuracy test."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.functions.calendar import LOCAL_ZONE, iso_weekday, with_local_calendar
from peakwatch.functions.stats import mape
from peakwatch.operators import additive, marts, significance
from peakwatch.plans.layers import Layers
from peakwatch.session import cut_lineage, materialise
from peakwatch.sources.outputs import write_csv_extract
from peakwatch.sources.tables import read_table

HORIZON_HOURS = 168
PREDICTION_COLUMNS = ["respondent", "zone", "ts_utc", "ts_local", "demand_mw", "forecast_mw", "pred_gam"]


def _model(lay: Layers):
    rows = materialise(additive.model_rows(lay.hourly))
    coefs = cut_lineage(additive.fit(rows, lay.keys))
    preds = cut_lineage(additive.predict(rows, coefs, lay.keys))
    return coefs, preds


def additive_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-year hourly predictions of the additive model; fit quality and predictions written."""
    lay = Layers(spark, data_dir)
    coefs, preds = _model(lay)
    write_csv_extract(additive.fit_quality(coefs, preds, lay.keys), "gam_fit_quality")
    write_csv_extract(preds.select(*PREDICTION_COLUMNS), "gam_test_predictions", ["respondent", "zone", "ts_utc"])
    return preds.select(*PREDICTION_COLUMNS)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly test-year MAPE of the operator's forecast and the additive model."""
    _, preds = _model(Layers(spark, data_dir))
    return (preds.groupBy("respondent", "zone", F.month("ts_local").cast("bigint").alias("month_local"))
            .agg(mape("demand_mw", "forecast_mw").alias("mape_operator"),
                 mape("demand_mw", "pred_gam").alias("mape_model"), F.count("*").alias("n"))
            .withColumn("model_minus_operator", F.col("mape_model") - F.col("mape_operator"))
            .select("respondent", "zone", "month_local", "mape_operator", "mape_model",
                    "model_minus_operator", "n"))


def diebold_mariano(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-accuracy test of the additive model against the operator's forecast."""
    _, preds = _model(Layers(spark, data_dir))
    return significance.diebold_mariano(preds)


def _zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with a temperature, each once, with their local calendar."""
    return with_local_calendar(
        read_table(spark, data_dir, "zone_hours").withColumn("ts_utc", F.col("ts_utc").cast("timestamp_ntz"))
        .where(F.col("temp_c").isNotNull()).withColumnRenamed("temp_c", "temp_composite_c")
        .dropDuplicates(["respondent", "zone", "ts_utc"]))


def _fit_until(hours: DataFrame, last) -> DataFrame:
    return additive.fit(additive.model_rows(hours.where(F.col("ts_utc") <= last)), train_last_year=None)


def forecast_coming_week(spark: SparkSession, data_dir: str,
                         cutoff: dt.datetime = dt.datetime(2025, 8, 15, 23)) -> DataFrame:
    """Demand per zone for the 168 hours after ``cutoff``, from the history up to it and forecast temperatures."""
    keys = ["respondent", "zone"]
    hours = _zone_hours(spark, data_dir)
    last = F.lit(cutoff).cast("timestamp_ntz")
    week = hours.where((F.col("ts_utc") > last) & (F.col("ts_utc") <= F.lit(cutoff + dt.timedelta(hours=HORIZON_HOURS)).cast("timestamp_ntz")))
    predicted = additive.predict(week.withColumn("doy", F.dayofyear("ts_local")), _fit_until(hours, last), test_year=None)
    return predicted.select(*keys, "ts_utc", "forecast_mw", F.col("pred_gam").alias("predicted_mw"))


def _started(year: int, month: int, cutoff: dt.datetime) -> bool:
    """Whether the local month has begun by ``cutoff`` (UTC)."""
    return dt.datetime(year, month, 1, tzinfo=ZoneInfo(LOCAL_ZONE)) <= cutoff.replace(tzinfo=dt.timezone.utc)


def next_summer_peak(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2025, 8, 15, 23)) -> DataFrame:
    """The peak that each past summer's weather would bring in the first summer after ``cutoff``.

    The demand model knows the history up to ``cutoff``.  Every hour of a past
    summer lends its temperature to the same month, day and hour of the coming
    one, whose own weekdays apply.
    """
    keys = ["respondent", "zone"]
    first, final = marts.SUMMER_MONTHS
    coming = cutoff.year + _started(cutoff.year, first, cutoff)
    last_past = cutoff.year - (not _started(cutoff.year, final + 1, cutoff))
    hours = _zone_hours(spark, data_dir)
    coefs = _fit_until(hours, F.lit(cutoff).cast("timestamp_ntz"))
    past = hours.where(F.col("month_local").between(first, final) & (F.year("ts_local") <= last_past))
    ahead = past.withColumn("ts_local", F.col("ts_local") + F.make_ym_interval(F.lit(coming) - F.year("ts_local"), F.lit(0)))
    ahead = ahead.withColumn("doy", F.dayofyear("ts_local")).withColumn("dow_local", iso_weekday("ts_local"))
    predicted = additive.predict(ahead, coefs, test_year=None)
    return predicted.groupBy(*keys, F.year("ts_utc").cast("int").alias("weather_year")).agg(
        F.count("*").alias("n_hours"), F.max("pred_gam").alias("peak_mw"),
        F.max_by("ts_local", F.struct("pred_gam", -F.unix_timestamp(F.col("ts_utc").cast("timestamp")))).alias("peak_local"))
