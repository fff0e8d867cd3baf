"""Curtailment of metered sites: when to call, and what each call delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.calendar import iso_weekday, to_local

EVENT_HOURS = tuple(range(1, 9))
BASELINE_DAYS = 5
HALF_DAY_SECONDS = 12 * 3600


def event_windows(hourly: DataFrame, keys=DEFAULT_KEYS, lengths=EVENT_HOURS) -> DataFrame:
    """Per day and event length, the run of consecutive hours with the greatest summed forecast.

    Runs stay within the local date and need a forecast in every hour; the
    earliest wins ties.  Demand plays no part.
    """
    epoch = F.unix_timestamp(F.col("ts_utc").cast("timestamp"))
    day = Window.partitionBy(*keys, "date_local").orderBy("epoch")

    def run(hours: int):
        frame = day.rangeBetween(0, (hours - 1) * 3600)
        return F.struct(F.lit(hours).alias("window_hours"), F.count("forecast_mw").over(frame).alias("n"),
                        F.sum("forecast_mw").over(frame).alias("total_mw"))

    runs = (hourly.where(F.col("forecast_mw").isNotNull()).withColumn("epoch", epoch)
            .select(*keys, "date_local", "epoch", F.array(*[run(h) for h in lengths]).alias("runs"))
            .select(*keys, "date_local", "epoch", F.inline("runs")).where(F.col("n") == F.col("window_hours")))
    return runs.groupBy(*keys, "date_local", "window_hours").agg(
        F.max_by("epoch", F.struct("total_mw", -F.col("epoch"))).alias("start_epoch"))


def window_capture(hourly: DataFrame, peak_hours: DataFrame, keys=DEFAULT_KEYS, lengths=EVENT_HOURS) -> DataFrame:
    """Share of peak days whose peak hour lies in the day's event, per event length."""
    peaks = peak_hours.select(*keys, F.to_date(to_local("ts_utc")).alias("date_local"),
                              F.unix_timestamp(F.col("ts_utc").cast("timestamp")).alias("peak_epoch"))
    # Events are chosen on peak days only: a handful of each summer's days.
    days = hourly.join(peaks.select(*keys, "date_local"), [*keys, "date_local"], "left_semi")
    after = F.col("peak_epoch") - F.col("start_epoch")
    return (event_windows(days, keys, lengths).join(peaks, [*keys, "date_local"])
            .groupBy(*keys, "window_hours")
            .agg(F.count("*").alias("n_days"),
                 F.count_if((after >= 0) & (after < F.col("window_hours") * 3600)).cast("bigint").alias("n_covered"))
            .withColumn("capture_rate", F.col("n_covered") / F.col("n_days")))


def call_dates(calls: DataFrame) -> DataFrame:
    """One row per call and local date that it touches; calls without duration touch none."""
    last = to_local(F.col("end_utc") - F.expr("INTERVAL 1 MICROSECOND"))
    return calls.where(F.col("end_utc") > F.col("start_utc")).withColumn(
        "date_local", F.explode(F.sequence(F.to_date(to_local("start_utc")), F.to_date(last))))


def with_baseline(readings: DataFrame, touched: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """``readings`` with ``baseline_mw``: the site's mean load at the same local time on its latest usable days.

    Usable are earlier dates of the same kind (weekday or weekend) that are
    not in ``touched``.  Each usable reading first gets the mean over itself
    and those before it; a reading then takes the latest such mean of an
    earlier date, so no list of past readings is kept.
    """
    local = to_local("ts_utc")
    marked = (readings.where(F.col("load_mw").isNotNull())
              .withColumn("date_local", F.to_date(local)).withColumn("clock", F.date_format(local, "HH:mm:ss.SSSSSS"))
              .withColumn("weekend", iso_weekday("date_local") >= 6)
              .withColumn("epoch", F.unix_timestamp(F.col("ts_utc").cast("timestamp")))
              .join(touched.select("site_id", "date_local", F.lit(True).alias("called")).distinct(), ["site_id", "date_local"], "left")
              .withColumn("called", F.coalesce("called", F.lit(False))))
    alike = ["site_id", "clock", "weekend"]
    recent = Window.partitionBy(*alike, "called").orderBy("epoch").rowsBetween(1 - days, 0)
    # In autumn one clock time comes twice on a date, an hour apart; half a day back is always an earlier date.
    earlier = Window.partitionBy(*alike).orderBy("epoch").rangeBetween(Window.unboundedPreceding, -HALF_DAY_SECONDS)
    usable = F.when(~F.col("called"), F.avg("load_mw").over(recent))
    return marked.withColumn("usable_mean", usable).withColumn(
        "baseline_mw", F.last("usable_mean", ignorenulls=True).over(earlier)).drop("usable_mean", "clock", "weekend", "epoch")


def settle_calls(calls: DataFrame, readings: DataFrame) -> DataFrame:
    """Per call, the mean baseline and load of its readings, the load cut and its share of the commitment."""
    call = ["site_id", "start_utc"]
    by_date = call_dates(calls).select(*call, "end_utc", "date_local")
    during = with_baseline(readings, by_date).where(F.col("called") & F.col("baseline_mw").isNotNull())
    means = (during.join(by_date, ["site_id", "date_local"])
             .where((F.col("ts_utc") >= F.col("start_utc")) & (F.col("ts_utc") < F.col("end_utc")))
             .groupBy(*call).agg(F.count("*").alias("n"), F.avg("baseline_mw").alias("baseline_mw"), F.avg("load_mw").alias("actual_mw")))
    delivered = F.col("baseline_mw") - F.col("actual_mw")
    return calls.join(means, call, "left").select(
        *DEFAULT_KEYS, *call, "committed_mw", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_intervals"),
        "baseline_mw", "actual_mw", delivered.alias("delivered_mw"),
        F.try_divide(delivered, F.col("committed_mw")).alias("performance"))
