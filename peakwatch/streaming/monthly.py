"""Keep a table current by recomputing only the months that new rows or changed lookup tables touch."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.session import cut_lineage
from peakwatch.sources.outputs import path_exists, read_partitioned
from peakwatch.streaming.common import (
    read_touched, replace_key_partitions, run_until_drained, store_batch, with_placeholders)

MONTH = "month"


def month_of(ts) -> Column:
    """``yyyy-MM`` of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")


def entry_states(lookups: Mapping[str, DataFrame]) -> DataFrame:
    """``of`` (a column of the stored rows), ``id`` (its value) and ``state`` for all entries of the lookup tables."""
    states = None
    for column, entries in lookups.items():
        part = entries.select(F.lit(column).alias("of"), F.col(column).alias("id"), "state")
        states = part if states is None else states.unionAll(part)
    return states


def changed_entries(log: DataFrame, now: DataFrame) -> DataFrame:
    """Entries of ``now`` whose state differs from their last one in ``log``; entries that are gone have state NULL."""
    last = log.groupBy("of", "id").agg(F.max_by(F.struct("state"), "at").alias("last"))
    return (last.join(now.withColumn("here", F.lit(True)), ["of", "id"], "full_outer")
            .where(~F.col("state").eqNullSafe(F.col("last.state"))).select("of", "id", "state"))


def refresh_months(source: DataFrame, folder: str, hour: Column, lookups: Callable[[], Mapping[str, DataFrame]],
                   build: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Drain the stream ``source`` and return the table it keeps in ``folder`` (None before the first row).

    ``hour`` is the time that a row counts for, and ``build`` turns stored rows
    into rows of the table with a column ``ts_utc``: those of a month may only
    depend on stored rows of that month and on the lookup tables.  Rows without
    a time are stored but belong to no month.  ``lookups`` gives, for columns of
    the stored rows, each value's ``state``: whatever of it changes the result.

    States are logged after the months they concern are recomputed, so a job
    that stops in between does that work again rather than not at all.
    """
    spark: SparkSession = source.sparkSession
    store, table, log = f"{folder}/rows", f"{folder}/table", f"{folder}/lookup_log"

    def record(states: DataFrame) -> None:
        states.withColumn("at", F.lit(time.time_ns())).write.mode("append").parquet(log)

    def refresh(months: DataFrame) -> None:
        built = build(read_touched(spark, store, months, [MONTH]).drop("batch_id", MONTH))
        result = built.withColumn(MONTH, month_of("ts_utc"))
        replace_key_partitions(with_placeholders(result, months, [MONTH]), table, [MONTH])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(MONTH, month_of(hour))
        store_batch(batch, batch_id, store, [MONTH])
        refresh(batch.where(F.col(MONTH).isNotNull()).select(MONTH).distinct())

    if not path_exists(spark, log):
        record(entry_states(lookups()))
    run_until_drained(source, handle, f"{folder}/checkpoint")
    if not path_exists(spark, table):
        return None
    changed = cut_lineage(changed_entries(spark.read.parquet(log), entry_states(lookups())))
    if not changed.isEmpty():
        rows, months = read_partitioned(spark, store, [MONTH]).where(F.col(MONTH).isNotNull()), None
        for column in lookups():
            ids = changed.where(F.col("of") == column).select(F.col("id").alias(column))
            part = rows.join(ids, column, "left_semi").select(MONTH)
            months = part if months is None else months.unionAll(part)
        months = cut_lineage(months.distinct())
        if not months.isEmpty():
            refresh(months)
        record(changed)
    return read_partitioned(spark, table, [MONTH]).where(F.col("ts_utc").isNotNull()).drop(MONTH)
