"""Weather staging: classify station lines, keep the loaded runs, align to hours, composite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.parsing import is_decimal, is_missing_measure, parse_obs_time
from peakwatch.operators.versions import latest_complete_run

# Plausible station temperatures in degrees C (bounds valid).
PLAUSIBLE_TEMP_C = (-40.0, 50.0)


def classify_readings(readings: DataFrame, stations: DataFrame,
                      low: float = PLAUSIBLE_TEMP_C[0], high: float = PLAUSIBLE_TEMP_C[1]) -> DataFrame:
    """Types raw station lines and gives each its first failing rule (NULL when valid).

    Lines of stations missing from the station table drop out.  Missing
    temperatures (blank, -9999, -9999.0) are kept as NULL readings.
    """
    known = stations.select("station_id", "station")
    temp_text = F.trim(F.col("temperature"))
    missing = is_missing_measure("temperature")
    temp_c = F.when(~missing & is_decimal(temp_text, allow_exponent=False), temp_text.try_cast("double"))
    ts = parse_obs_time("obs_date")
    reason = (
        F.when(ts.isNull(), "invalid_timestamp")
        .when(~missing & ~is_decimal(temp_text, allow_exponent=False), "unparseable_temp")
        .when((temp_c < low) | (temp_c > high), "implausible_temp")
    )
    return readings.join(known, "station_id").select(
        "run_id", "station", "station_id", "source_file", "obs_date",
        F.col("temperature").alias("temp_raw"), ts.alias("ts_utc"), temp_c.alias("temp_c"),
        reason.alias("reason"))


def loaded_weather_runs(weather_runs: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Per zone, the weather run to load: its latest complete run."""
    return latest_complete_run(weather_runs, keys)


def loaded_readings(classified: DataFrame, loaded_runs: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Classified lines of the loaded runs, tagged with the run's keys."""
    return classified.join(loaded_runs.select("run_id", *keys), "run_id")


def weather_audit(loaded: DataFrame, runs: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """One audit row per loaded run: valid and rejected lines, stations, files, time range; zeros for a run without lines."""
    valid = F.col("reason").isNull()
    audit = loaded.groupBy(*keys, "run_id").agg(
        F.count_if(valid).cast("bigint").alias("valid_rows"),
        F.count_if(~valid).cast("bigint").alias("quarantined_rows"),
        F.countDistinct("station_id").alias("stations"),
        F.countDistinct("source_file").alias("files"),
        F.min(F.when(valid, F.col("ts_utc"))).alias("first_ts_utc"),
        F.max(F.when(valid, F.col("ts_utc"))).alias("last_ts_utc"),
    )
    return runs.select(*keys, "run_id").join(audit, [*keys, "run_id"], "left").fillna(
        0, ["valid_rows", "quarantined_rows", "stations", "files"])


def reading_store(loaded: DataFrame) -> DataFrame:
    """The valid readings of the loaded runs as (station, ts_utc, temp_c)."""
    return loaded.where(F.col("reason").isNull()).select("station", "ts_utc", "temp_c")


def hour_of(ts: Column) -> Column:
    """The whole hour nearest to ``ts``; minute 30 rounds up."""
    return F.date_trunc("hour", (ts + F.expr("INTERVAL 30 MINUTES")).cast("timestamp")).cast("timestamp_ntz")


def nearest_hour(store: DataFrame) -> DataFrame:
    """Aligns irregular readings to whole UTC hours.

    A reading belongs to hour trunc(ts + 30 min), so minute 30 rounds up.
    Per station and hour the reading nearest the hour wins; ties go to the
    earlier reading, then the lower temperature.  ``min_by`` runs as a partial
    aggregation, so only one candidate per station-hour and partition crosses
    the shuffle.
    """
    hour = hour_of(F.col("ts_utc"))
    distance = F.abs(F.unix_timestamp(F.col("ts_utc").cast("timestamp")) - F.unix_timestamp(hour.cast("timestamp")))
    return (
        store.where(F.col("temp_c").isNotNull())
        .withColumn("hour", hour)
        .groupBy("station", "hour")
        .agg(F.min_by("temp_c", F.struct(distance, F.col("ts_utc"), F.col("temp_c"))).alias("temp_c"))
        .select("station", F.col("hour").alias("ts_utc"), "temp_c")
    )


def weighted_composite(station_hours: DataFrame, stations: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Population-weighted zone temperature from the stations reporting each hour."""
    weights = stations.select("station", *keys, "weight")
    return (
        station_hours.join(weights, "station")
        .groupBy(*keys, "ts_utc")
        .agg((F.sum(F.col("weight") * F.col("temp_c")) / F.sum("weight")).alias("temp_composite_c"),
             F.count("*").alias("n_stations"))
    )


def station_gaps(station_hours: DataFrame, stations: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Per station and UTC date with any aligned hour: hours covered and hours missing, where any are missing.

    Days without a single reading do not appear; they show as gaps in the
    station's date sequence instead.
    """
    per_day = station_hours.groupBy("station", F.to_date("ts_utc").alias("date_utc")).agg(
        F.count("*").alias("n_hours"))
    return (per_day.where(F.col("n_hours") < 24)
            .join(stations.select("station", *keys), "station")
            .select(*keys, "station", "date_utc", "n_hours", (24 - F.col("n_hours")).cast("bigint").alias("n_missing")))
