"""Keep the wide hourly demand table current while landed rows and runs keep arriving.

Late revisions are handled by choosing the current versions of the touched
months from every stored row, so a newer version replaces the old value of its
hour whatever order the rows arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.parsing import parse_hour_period
from peakwatch.operators import demand, versions
from peakwatch.streaming.common import stream_dir
from peakwatch.streaming.monthly import refresh_months

WIDE_SCHEMA = ("ts_utc timestamp_ntz, demand_mw double, demand_forecast_mw double, net_generation_mw double, "
               "total_interchange_mw double, series_count bigint")
WIDE_COLUMNS = ["ts_utc", "demand_mw", "demand_forecast_mw", "net_generation_mw", "total_interchange_mw",
                "series_count"]


def completion_states(runs: DataFrame) -> DataFrame:
    """``run_id``, ``state``: when each complete run was completed."""
    completed = F.coalesce(F.col("completed_at_utc").cast("string"), F.lit(""))
    return versions.completed_runs(runs).groupBy("run_id").agg(F.to_json(F.sort_array(F.collect_set(completed))).alias("state"))


def refresh_demand(spark: SparkSession, landed_source: str, runs_path: str, name: str = "demand_refresh",
                   keys=DEFAULT_KEYS, schema=None) -> DataFrame:
    """Run the refresh stream until the landed source is drained; returns the wide table."""
    keys = list(keys)

    def build(rows: DataFrame) -> DataFrame:
        current = versions.latest_version(rows, spark.read.parquet(runs_path), keys)
        wide = demand.hourly_demand(demand.valid_rows(demand.classify_current(current), keys), keys)
        return wide.select(*keys, *WIDE_COLUMNS)

    landed = spark.readStream.schema(schema).parquet(landed_source)
    table = refresh_months(landed, stream_dir(spark, name), demand.hour_served(parse_hour_period("period")),
                           lambda: {"run_id": completion_states(spark.read.parquet(runs_path))}, build)
    if table is None:
        return spark.createDataFrame([], ", ".join(f"{k} string" for k in keys) + f", {WIDE_SCHEMA}")
    return table.select(*keys, *WIDE_COLUMNS)
