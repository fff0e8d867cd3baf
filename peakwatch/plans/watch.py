"""Reports for the running season and for metered sites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.functions.calendar import iso_weekday
from peakwatch.functions.stats import exact_quantile
from peakwatch.operators import alarms, classifier, economics, features, marts
from peakwatch.plans.layers import Layers
from peakwatch.sources.tables import read_table

KEYS = ["respondent", "zone"]
CAPACITY_PRICE_PER_MW_DAY = 329.17


def season_watch(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2025, 8, 20)) -> DataFrame:
    """Alarm and top-five probability of each day of ``as_of``'s summer, learned from the earlier summers.

    A day's row uses no peak of its own or of a later day.
    """
    days = (read_table(spark, data_dir, "season_days").dropDuplicates([*KEYS, "date_local"])
            .withColumn("summer_year", F.year("date_local").cast("int"))
            .withColumn("month_local", F.month("date_local").cast("bigint"))
            .withColumn("dow_local", iso_weekday("date_local"))
            .withColumnRenamed("temp_fc_max", "temp_max_c")
            .where(F.col("summer_year") <= as_of.year))
    known = features.asof_features(days, KEYS).withColumn(
        "days_left", F.datediff(F.make_date("summer_year", F.lit(9), F.lit(30)), "date_local").cast("bigint"))
    earlier = F.col("summer_year") < as_of.year
    floors = marts.summer_days(days).where(earlier).groupBy(*KEYS).agg(exact_quantile("df_peak_mw", classifier.FLOOR_Q).alias("floor"))
    labels = marts.summer_labels(days, KEYS, as_of).select(*KEYS, "date_local", "is_top5", "daily_peak_mw")
    rows = known.join(floors, KEYS, "left").join(labels, [*KEYS, "date_local"]).withColumn(
        "cutoff_filled", F.coalesce("s2d_top5_cutoff", "floor")).withColumn(
        "df_vs_cutoff_filled", F.col("df_peak_mw") - F.col("cutoff_filled"))
    complete = F.col("recent_max_7d").isNotNull() & F.col("df_vs_cutoff_filled").isNotNull() & F.col("temp_fc_max").isNotNull()
    fold = rows.where(complete).withColumn("fold_year", F.lit(as_of.year)).withColumn(
        "role", F.when(earlier, "train").otherwise("test"))
    scored = classifier.out_of_fold_scores(fold, KEYS).select(*KEYS, "date_local", "p_hat")

    bar = F.greatest("s2d_top5_cutoff", "floor")
    return (rows.where(F.col("summer_year") == as_of.year).join(scored, [*KEYS, "date_local"], "left")
            .select(*KEYS, "date_local", "df_peak_mw", "s2d_top5_cutoff", bar.alias("bar_mw"), "days_left",
                    F.coalesce(F.col("df_peak_mw") >= bar - alarms.DEFAULT_BUFFER_MW, F.lit(False)).alias("alarm"), "p_hat"))


def site_capacity_tags(spark: SparkSession, data_dir: str, price_per_mw_day: float = CAPACITY_PRICE_PER_MW_DAY) -> DataFrame:
    """Mean load of each metered site in its zone's peak hours of a summer, and the charge that follows."""
    peak_hours = marts.peak_hours(Layers(spark, data_dir).hourly)
    loads = read_table(spark, data_dir, "site_loads").withColumn("ts_utc", F.col("ts_utc").cast("timestamp_ntz"))
    return economics.capacity_tags(loads, peak_hours, price_per_mw_day)
