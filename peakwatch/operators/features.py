"""As-of features for each summer day, built only from earlier days of the season."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.operators.marts import TOP_K, summer_days

TRAILING_ROWS = 7


def asof_features(daily: DataFrame, keys=DEFAULT_KEYS, top_k: int = TOP_K,
                  trailing_rows: int = TRAILING_ROWS) -> DataFrame:
    """Running k-th highest peak through yesterday, trailing maximum, forecast margin.

    All windows are one season of one key, ordered by date, with frames that
    end at the previous row, so a day's features never see that day or later
    ones.  ``days_left`` counts to the last day of the season present.
    Actual temperature stands in for a temperature forecast.
    """
    season = Window.partitionBy(*keys, "summer_year")
    ordered = season.orderBy("date_local")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    previous = ordered.rowsBetween(-trailing_rows, -1)
    earlier_peaks = F.sort_array(F.collect_list("daily_peak_mw").over(earlier), asc=False)
    cutoff = F.when(F.size(earlier_peaks) >= top_k, F.element_at(earlier_peaks, top_k))
    return (
        summer_days(daily)
        .withColumn("s2d_top5_cutoff", cutoff)
        .withColumn("recent_max_7d", F.max("daily_peak_mw").over(previous))
        .withColumn("days_left", F.datediff(F.max("date_local").over(season), F.col("date_local")).cast("bigint"))
        .select(
            *keys, "date_local", "summer_year", "df_peak_mw",
            F.col("temp_max_c").alias("temp_fc_max"),
            F.col("dow_local").isin(6, 7).alias("is_weekend"),
            "days_left", "s2d_top5_cutoff",
            (F.col("df_peak_mw") - F.col("s2d_top5_cutoff")).alias("df_vs_cutoff"),
            "recent_max_7d",
        )
    )


def labelled_days(features: DataFrame, labels: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Features with their labels, complete summers only."""
    lab = labels.select(*keys, "date_local", "daily_peak_mw", "peak_rank", "is_top5", "is_complete_summer")
    return features.join(lab, [*keys, "date_local"]).where(F.col("is_complete_summer"))


def leakage_audit(features: DataFrame, daily: DataFrame, keys=DEFAULT_KEYS,
                  first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Forecast peak, running cutoff and actual peak side by side, rounded to whole MW."""
    joined = features.select(*keys, "date_local", "df_peak_mw", "s2d_top5_cutoff").join(
        daily.select(*keys, "date_local", "daily_peak_mw"), [*keys, "date_local"])
    if first is not None:
        joined = joined.where(F.col("date_local") >= F.lit(first))
    if last is not None:
        joined = joined.where(F.col("date_local") <= F.lit(last))
    return joined.select(
        *keys, "date_local",
        F.round("df_peak_mw", 0).alias("df_peak_mw"),
        F.round("s2d_top5_cutoff", 0).alias("s2d_top5_cutoff"),
        F.round("daily_peak_mw", 0).alias("daily_peak_mw"),
    )

