"""Data-quality checks.  Each returns every violation as rows; a load refuses a
run when its checks are not empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.parsing import is_missing_measure, parse_obs_time

# Series a demand run must hold, each exactly once.
EXPECTED_SERIES = ["D", "DF", "NG", "TI"]
MAX_QUARANTINE_RATE = 0.005
WEIGHT_TOLERANCE = 1e-9


def _violation(source: str, run_id, item, rule: str):
    return F.struct(F.lit(source).alias("source"), run_id.alias("run_id"),
                    item.alias("item"), F.lit(rule).alias("rule"))


def demand_manifest_violations(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Run-level, series-level and page-level manifest violations of demand runs."""
    expected = F.array(*[F.lit(s) for s in EXPECTED_SERIES])
    entry_types = F.transform("series", lambda s: s["series_type"])
    run_level = runs.select(
        "run_id",
        F.when(~F.col("status").eqNullSafe(F.lit("complete")), True).alias("run_not_complete"),
        F.when(~(F.coalesce(F.sort_array("series_types"), F.array()) == expected)
               | ~(F.coalesce(F.sort_array(entry_types), F.array()) == expected), True).alias("series_list"))
    run_rows = run_level.select("run_id", F.explode(F.array(
        F.when(F.col("run_not_complete"), F.lit("run_not_complete")),
        F.when(F.col("series_list"), F.lit("series_list")))).alias("rule")) \
        .where(F.col("rule").isNotNull()) \
        .select(F.lit("demand").alias("source"), "run_id", F.lit("").alias("item"), "rule")
    entries = runs.select("run_id", F.explode("series").alias("s")).select("run_id", "s.*")
    series_rows = entries.select("run_id", F.coalesce("series_type", F.lit("")).alias("item"), F.explode(F.array(
        F.when(~F.col("status").eqNullSafe(F.lit("complete")), F.lit("series_not_complete")),
        F.when(~F.col("downloaded_rows").eqNullSafe(F.col("server_total")), F.lit("rows_vs_total")),
        F.when(~F.coalesce(F.size("page_files"), F.lit(0)).eqNullSafe(F.col("page_count")), F.lit("page_count")),
    )).alias("rule")).where(F.col("rule").isNotNull()) \
        .select(F.lit("demand").alias("source"), "run_id", "item", "rule")
    pages = entries.select("run_id", F.explode("page_files").alias("source_file"))
    present = landed.select("run_id", "source_file").distinct()
    missing = pages.join(present, ["run_id", "source_file"], "left_anti").select(
        F.lit("demand").alias("source"), "run_id", F.col("source_file").alias("item"),
        F.lit("page_missing").alias("rule"))
    return run_rows.unionByName(series_rows).unionByName(missing)


def weather_manifest_violations(weather_runs: DataFrame) -> DataFrame:
    expected_files = F.size("stations") * F.size("downloaded_years")
    return weather_runs.select("run_id", F.explode(F.array(
        F.when(~F.col("status").eqNullSafe(F.lit("complete")), F.lit("run_not_complete")),
        F.when(~F.col("file_count").eqNullSafe(expected_files), F.lit("file_count")),
    )).alias("rule")).where(F.col("rule").isNotNull()).select(
        F.lit("weather").alias("source"), "run_id", F.lit("").alias("item"), "rule")


def check_manifests(runs: DataFrame, landed: DataFrame, weather_runs: DataFrame) -> DataFrame:
    return demand_manifest_violations(runs, landed).unionByName(
        weather_manifest_violations(weather_runs)).distinct()


def check_rows(landed: DataFrame, runs: DataFrame) -> DataFrame:
    """Row rules: wrong respondent or series folder, empty period, period repeated in a run's series."""
    rows = landed.join(runs.select("run_id", F.col("respondent").alias("run_respondent")), "run_id")
    folder = F.element_at(F.split("source_file", "/"), 2)
    per_row = rows.select("run_id", "series_type", "period", F.explode(F.array(
        F.when(~F.col("respondent").eqNullSafe(F.col("run_respondent")), F.lit("wrong_respondent")),
        F.when(~F.col("series_type").eqNullSafe(F.when(F.size(F.split("source_file", "/")) >= 2, folder)),
               F.lit("wrong_type")),
        F.when(F.col("period") == "", F.lit("empty_period")),
    )).alias("rule")).where(F.col("rule").isNotNull()) \
        .groupBy("run_id", "series_type", "period", "rule").agg(F.count("*").alias("n_rows"))
    dupes = rows.groupBy("run_id", "series_type", "period").agg(F.count("*").alias("n_rows")) \
        .where(F.col("n_rows") > 1).withColumn("rule", F.lit("duplicate_period"))
    return per_row.unionByName(dupes)


def reconcile_counts(runs: DataFrame, landed: DataFrame) -> DataFrame:
    """Series whose landed row count differs from the manifest's downloaded count."""
    entries = runs.select("run_id", F.explode("series").alias("s")).select(
        "run_id", F.col("s.series_type").alias("series_type"), F.col("s.downloaded_rows").alias("expected_rows"))
    counts = landed.groupBy("run_id", "series_type").agg(F.count("*").alias("landed_rows"))
    return (entries.join(counts, ["run_id", "series_type"], "left")
            .withColumn("landed_rows", F.coalesce("landed_rows", F.lit(0)).cast("bigint"))
            .where(~F.col("expected_rows").eqNullSafe(F.col("landed_rows")))
            .select("run_id", "series_type", "expected_rows", "landed_rows"))


def key_violations(df: DataFrame, table_name: str, key_columns) -> DataFrame:
    """Key values seen more than once or with a NULL part; key parts joined by '|'."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_columns]
    any_null = F.lit(False)
    for c in key_columns:
        any_null = any_null | F.col(c).isNull()
    return (df.groupBy(*key_columns).agg(F.count("*").alias("n_rows"))
            .where((F.col("n_rows") > 1) | any_null)
            .select(F.lit(table_name).alias("table_name"), F.concat_ws("|", *parts).alias("key_text"), "n_rows")
            .groupBy("table_name", "key_text").agg(F.sum("n_rows").cast("bigint").alias("n_rows")))


def quarantine_rate(classified: DataFrame, runs: DataFrame, source: str, keys=DEFAULT_KEYS) -> DataFrame:
    """Share of quarantined rows for every key that has a run, also where nothing was classified."""
    total = F.col("n_valid") + F.col("n_quarantined")
    counts = classified.groupBy(*keys).agg(
        F.count_if(F.col("reason").isNull()).alias("valid"), F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    return (runs.select(*keys).distinct().join(counts, list(keys), "left")
            .withColumn("n_valid", F.coalesce("valid", F.lit(0)).cast("bigint"))
            .withColumn("n_quarantined", F.coalesce("quarantined", F.lit(0)).cast("bigint"))
        .withColumn("rate", F.try_divide(F.col("n_quarantined").cast("double"), total.cast("double")))
        .withColumn("ok", (total > 0) & F.coalesce(F.col("rate") < MAX_QUARANTINE_RATE, F.lit(False)))
        .select(F.lit(source).alias("source"), *keys, "n_valid", "n_quarantined", "rate", "ok"))


def check_bounds(demand_hourly: DataFrame, stations: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    counts = demand_hourly.where(~F.col("series_count").between(1, 4)).select(
        F.lit("series_count").alias("check_name"), *keys, "ts_utc", F.col("series_count").cast("double").alias("value"))
    weights = stations.groupBy(*keys).agg(F.sum("weight").alias("value")) \
        .where(F.abs(F.col("value") - 1.0) > WEIGHT_TOLERANCE) \
        .select(F.lit("weight_sum").alias("check_name"), *keys, F.lit(None).cast("timestamp_ntz").alias("ts_utc"), "value")
    return counts.unionByName(weights)


def profile_station_files(readings: DataFrame) -> DataFrame:
    """Per station file: lines, present measures, time range and a one-station-one-year verdict."""
    ts = parse_obs_time("obs_date")
    file_year = F.substring_index(F.substring_index("source_file", "_", -1), ".", 1).try_cast("int")
    return (readings.withColumn("ts", ts).withColumn("file_year", file_year)
            .groupBy("source_file").agg(
                F.min("run_id").alias("run_id"), F.count("*").alias("n_rows"),
                F.countDistinct("station_id").alias("n_stations"),
                F.count_if(~is_missing_measure("temperature")).cast("bigint").alias("temperature_present"),
                F.count_if(~is_missing_measure("dew_point_temperature")).cast("bigint").alias("dewpoint_present"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                F.count_if(F.col("ts").isNotNull() & ~F.year("ts").eqNullSafe(F.col("file_year"))).alias("_off_year"))
            .withColumn("ok", (F.col("n_stations") == 1) & (F.col("_off_year") == 0) & (F.col("n_rows") > 0)
                        & (F.col("temperature_present") > 0))
            .drop("_off_year"))


def quarantine_by_reason(demand_quarantine: DataFrame, classified_readings: DataFrame,
                         stations: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    demand = demand_quarantine.select(F.lit("demand").alias("source"), *keys,
                                      F.col("series_type").alias("series"), "reason")
    weather = (classified_readings.where(F.col("reason").isNotNull())
               .join(stations.select("station", *keys), "station")
               .select(F.lit("weather").alias("source"), *keys, F.lit("temperature").alias("series"), "reason"))
    return demand.unionByName(weather).groupBy("source", *keys, "series", "reason") \
        .agg(F.count("*").alias("n_rows"))
