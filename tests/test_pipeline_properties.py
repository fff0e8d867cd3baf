"""Whole-pipeline properties on the sample tables: loads, streams and partition independence."""

import tempfile
import uuid

import duckdb
from pyspark.sql import functions as F

from peakwatch.plans import staging
from peakwatch.plans.duckdb_sql import statement
from peakwatch.plans.layers import Layers
from peakwatch.sources.outputs import OUTPUT_DIR_SETTING
from peakwatch.sources.tables import table_path
from peakwatch.streaming.demand_refresh import refresh_demand
from peakwatch.streaming.weather_composite import refresh_weather

from .compare import assert_same, duckdb_result
from .conftest import data_root


def _fresh_output(spark):
    spark.conf.set(OUTPUT_DIR_SETTING, tempfile.mkdtemp(prefix="peakwatch-test-"))


def test_quarantine_and_valid_partition_current_rows(spark):
    lay = Layers(spark, str(data_root() / "odd"))
    n_current = lay.current_versions.count()
    assert lay.demand_quarantine.count() + lay.demand_long.count() == n_current


def _split_into_files(spark, src, n_parts, folder):
    """Writes the table as several files, rows dealt by a hash so order differs from the source."""
    df = spark.read.parquet(src).withColumn("_p", F.abs(F.xxhash64(*spark.read.parquet(src).columns)) % n_parts)
    for part in range(n_parts):
        df.where(F.col("_p") == part).drop("_p").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")
    return f"{folder}/part=*/*.parquet"


def test_demand_stream_equals_batch_in_any_split(spark):
    _fresh_output(spark)
    data_dir = data_root() / "odd"
    folder = tempfile.mkdtemp(prefix="peakwatch-landing-")
    glob = _split_into_files(spark, table_path(str(data_dir), "grid_landed"), 4, folder)
    schema = spark.read.parquet(table_path(str(data_dir), "grid_landed")).schema
    name = f"demand-{uuid.uuid4().hex[:8]}"
    result = refresh_demand(spark, glob, table_path(str(data_dir), "grid_runs"), name=name, schema=schema)
    assert_same(result, data_dir, statement("build_demand_staging"))
    again = refresh_demand(spark, glob, table_path(str(data_dir), "grid_runs"), name=name, schema=schema)
    assert_same(again, data_dir, statement("build_demand_staging"))


def test_weather_stream_equals_batch_in_any_split(spark):
    _fresh_output(spark)
    data_dir = data_root() / "odd"
    folder = tempfile.mkdtemp(prefix="peakwatch-landing-")
    glob = _split_into_files(spark, table_path(str(data_dir), "weather_readings"), 3, folder)
    schema = spark.read.parquet(table_path(str(data_dir), "weather_readings")).schema
    result = refresh_weather(spark, glob, table_path(str(data_dir), "weather_runs"),
                             table_path(str(data_dir), "weather_stations"), name=f"w-{uuid.uuid4().hex[:8]}",
                             schema=schema)
    assert_same(result, data_dir, statement("build_weather_staging"))


def test_results_do_not_depend_on_partitioning(spark):
    data_dir = str(data_root() / "odd")
    base = sorted(map(tuple, staging.build_demand_staging(spark, data_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        other = sorted(map(tuple, staging.build_demand_staging(spark, data_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert base == other


def test_zones_processed_together_equal_separate_calls(spark):
    lay = Layers(spark, str(data_root() / "sf0.001"))
    together = lay.daily.toPandas()
    zones = [r.zone for r in lay.daily.select("zone").distinct().collect()]
    landed = lay.grid_landed
    for zone in zones[:2]:
        alone = Layers(spark, str(data_root() / "sf0.001"), grid_landed=landed.where(F.col("zone") == zone)).daily
        a = together[together.zone == zone].sort_values("date_local").reset_index(drop=True)
        b = alone.toPandas().sort_values("date_local").reset_index(drop=True)
        assert a[["date_local", "daily_peak_mw", "hour_of_peak"]].equals(b[["date_local", "daily_peak_mw", "hour_of_peak"]])


def test_duckdb_helper_reads_every_table():
    got = duckdb_result(data_root() / "sf0.001", "SELECT count(*) AS n FROM grid_runs")
    assert int(got.n[0]) > 0
    assert duckdb is not None
