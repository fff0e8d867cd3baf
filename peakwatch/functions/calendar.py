"""Local calendar fields for UTC hours.

Naive timestamps mean UTC.  Local fields follow the grid's wall clock, so one
local hour repeats each autumn and one is skipped each spring.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"


def to_local(ts_utc, zone: str = LOCAL_ZONE) -> Column:
    """UTC TIMESTAMP_NTZ shown as wall-clock time of ``zone`` (still NTZ)."""
    ts = F.col(ts_utc) if isinstance(ts_utc, str) else ts_utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def iso_weekday(c) -> Column:
    """ISO day of week, 1 = Monday to 7 = Sunday, as BIGINT."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.weekday(c) + 1).cast("bigint")


def with_local_calendar(df, ts_utc: str = "ts_utc", zone: str = LOCAL_ZONE):
    """Adds ts_local, hr_local, dow_local, month_local and date_local."""
    return (
        df.withColumn("ts_local", to_local(ts_utc, zone))
        .withColumn("hr_local", F.hour("ts_local").cast("bigint"))
        .withColumn("dow_local", iso_weekday("ts_local"))
        .withColumn("month_local", F.month("ts_local").cast("bigint"))
        .withColumn("date_local", F.to_date("ts_local"))
    )


def expected_hours(date_col, zone: str = LOCAL_ZONE) -> Column:
    """Hours in the local calendar day: 24, or 23 / 25 on daylight-saving days.

    Computed as the distance between consecutive local midnights in UTC.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    start = F.convert_timezone(F.lit(zone), F.lit("UTC"), d.cast("timestamp_ntz"))
    end = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.date_add(d, 1).cast("timestamp_ntz"))
    seconds = F.unix_timestamp(end.cast("timestamp")) - F.unix_timestamp(start.cast("timestamp"))
    return (seconds / 3600).cast("bigint")
