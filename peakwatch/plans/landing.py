"""Landing raw files: envelope checks, fingerprints and restartable loads of pages and station files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.operators import demand, raw_files, versions
from peakwatch.plans.layers import Layers
from peakwatch.session import cut_lineage
from peakwatch.sources.outputs import path_exists, read_partitioned, store_name, table_location, write_table
from peakwatch.sources.tables import read_table

PAGE_ROWS = "raw_page_rows"
PAGE_SERIES_RECORDS = "raw_page_series"
LANDED_COLUMNS = ["run_id", "series_type", "period", "respondent", "zone", "respondent_name", "series_name", "value",
                  "value_units", "source_file", "source_page", "source_offset", "retrieved_at_utc"]


def check_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope check of every downloaded series: pages, rows, total, period range, first violation."""
    return raw_files.check_pages(raw_files.parse_pages(read_table(spark, data_dir, "grid_page_files")))


def file_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and SHA-256 of every landed file with content; empty files are written as errors."""
    pages = read_table(spark, data_dir, "grid_page_files", ["path", "content"]).withColumn("feed", F.lit("demand"))
    stations = read_table(spark, data_dir, "station_files", ["path", "content"]).withColumn("feed", F.lit("weather"))
    prints = raw_files.file_fingerprints(pages.unionByName(stations))
    write_table(prints.where("size_bytes = 0").select("feed", "path", F.lit("empty_file").alias("reason")), "file_errors")
    return prints.where("size_bytes > 0")


def _land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every series that passes its checks and return its rows with their source entries.

    A series is recorded only after its rows are stored, and its rows replace
    their own partition, so a rerun after a stop neither loses nor repeats any.
    """
    pages = raw_files.parse_pages(read_table(spark, data_dir, "grid_page_files"))
    entries = raw_files.page_entries(pages)
    refused = write_table(raw_files.refused_series(pages, entries), "refused_page_series")
    series = list(raw_files.SERIES)
    landed = entries.join(refused, series, "left_anti").drop("entry_type")

    records_path = table_location(spark, store_name(PAGE_SERIES_RECORDS, data_dir))
    new = landed
    if path_exists(spark, records_path):
        new = landed.join(spark.read.parquet(records_path), series, "left_anti")
    rows_path = table_location(spark, store_name(PAGE_ROWS, data_dir))
    (new.repartition(*series).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*series).parquet(rows_path))
    new.select(*series).distinct().write.mode("append").parquet(records_path)
    return landed


def land_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every series that passes its checks; new series are appended to the raw store once."""
    return _land_pages(spark, data_dir).select(*LANDED_COLUMNS)


def apply_new_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly values that newly downloaded pages add, revise or withdraw; the demand tables are written anew.

    Downloaded values count as newer than all landed ones, and are judged only
    after they have replaced them: a new bad value hides an older good one.
    """
    lay = Layers(spark, data_dir)
    newer = _land_pages(spark, data_dir).where("respondent is not null and zone is not null").withColumn(
        "loaded_at_utc", F.col("retrieved_at_utc"))
    updated = cut_lineage(demand.classify_current(versions.with_newer(lay.current_versions, newer, lay.keys)))
    write_table(demand.quarantine_rows(updated, lay.keys), "demand_quarantine")
    long = write_table(demand.valid_rows(updated, lay.keys), "demand_long")
    write_table(demand.hourly_demand(long, lay.keys), "demand_hourly")
    return demand.value_changes(updated, lay.keys)


def stored_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw store of landed page rows, source entries included."""
    return read_partitioned(spark, table_location(spark, store_name(PAGE_ROWS, data_dir)), raw_files.SERIES)


def land_station_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every accepted station file; refused files are written with their reason."""
    # Stored once: a filter on the reason would otherwise be moved into the parsing and repeat it.
    parsed = cut_lineage(raw_files.parse_station_files(read_table(spark, data_dir, "station_files")))
    write_table(parsed.where(F.col("reason").isNotNull()).select("path", "reason"), "refused_station_files")
    return raw_files.station_lines(parsed)
