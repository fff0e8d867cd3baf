"""Landing runs and versioned rows: which run is current, which version of a value wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.parsing import to_double

COMPLETE = "complete"


def latest_complete_run(runs: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Greatest ``run_id`` per key among runs whose status is exactly 'complete'.

    Run ids are ``YYYYMMDDTHHMMSSZ`` texts, so text order is time order.  Keys
    without a complete run get no row; callers treat that as an error.
    """
    return (
        runs.where(F.col("status") == COMPLETE)
        .groupBy(*keys)
        .agg(F.max("run_id").alias("run_id"))
    )


def completed_runs(runs: DataFrame) -> DataFrame:
    """Run ids with status 'complete' and their completion time (may be NULL)."""
    return runs.where(F.col("status") == COMPLETE).select("run_id", "completed_at_utc")


VERSION_COLUMNS = ("run_id", "completed_at_utc", "value", "raw_row", "source_file", "source_page", "source_offset",
                   "respondent_name", "series_name", "value_units", "loaded_at_utc")


def latest_version(landed: DataFrame, runs: DataFrame, keys=DEFAULT_KEYS, columns=VERSION_COLUMNS) -> DataFrame:
    """Current version of every landed value, chosen before any validation.

    Candidates are landed rows of complete runs.  Per key, series and raw
    period text the winner has the newest run completion time (NULL last),
    then the greatest run id, then the greatest ``raw_row``; file name and
    offset only break ties between exact copies.  A newest bad value
    therefore hides older good ones, as the feed's revisions intend.

    The pick is the maximum of one struct that starts with this order, so no
    field travels twice.  Its partial (map-side) step keeps one candidate per
    group and partition before the shuffle, and groups are bounded by the number
    of revisions of one hour.  ``columns`` are the landed columns to return
    besides; rows are sorted and shuffled with them, so name only what is needed.
    """
    group = [*keys, "series_type", "period"]
    candidates = landed.join(completed_runs(runs), "run_id")
    order = ["completed_at_utc", "run_id", "raw_row", "source_file", "source_offset", "source_page"]
    extra = [c for c in columns if c not in order]
    version = F.struct(F.col("completed_at_utc").isNotNull().alias("completed"), *order, *extra)
    return candidates.groupBy(*group).agg(F.max(version).alias("w")).select(*group, *[f"w.{c}" for c in columns])


def with_newer(current: DataFrame, newer: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """``current`` versions after ``newer`` landed rows, which replace them whatever their run, or add to them.

    Where several runs of ``newer`` hold a value, the greatest run id wins.
    ``replaced_value`` is the text that stood before, and ``is_new`` tells rows
    that came from ``newer``.
    """
    group = [*keys, "series_type", "period"]
    payload = [c for c in current.columns if c not in group]
    rows = newer.select(*group, F.struct(*[F.col(c) if c in newer.columns else F.lit(None).cast(current.schema[c].dataType).alias(c)
                                           for c in payload]).alias("w"))
    latest = rows.groupBy(*group).agg(F.max_by("w", F.struct("w.run_id", "w.raw_row", "w.source_file")).alias("new"))
    both = current.select(*group, F.struct(*payload).alias("old")).join(latest, group, "full")
    return both.select(*group, F.coalesce("new", "old").alias("w"), F.col("old.value").alias("replaced_value"),
                       F.col("new").isNotNull().alias("is_new")).select(*group, "w.*", "replaced_value", "is_new")


def revision_impact(landed: DataFrame, runs: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """How much later versions change landed values, per key and series.

    Per period the first version is the one of the earliest complete run
    (then the smallest ``raw_row``) and the current version is chosen as in
    :func:`latest_version`.  Reports periods, periods landed by more than one
    run, periods whose current value text differs from the first, and the
    mean and largest absolute change where both values are numbers.
    """
    group = [*keys, "series_type", "period"]
    candidates = landed.join(completed_runs(runs), "run_id")
    current_order = F.struct(
        F.col("completed_at_utc").isNotNull(), F.col("completed_at_utc"), F.col("run_id"),
        F.col("raw_row"), F.col("source_file"), F.col("source_offset"), F.col("source_page"))
    per_period = candidates.groupBy(*group).agg(
        F.max_by("value", current_order).alias("current"),
        F.min_by("value", F.struct("run_id", "raw_row", "source_file", "source_offset")).alias("first"),
        F.countDistinct("run_id").alias("n_runs"))
    change = F.abs(to_double("current") - to_double("first"))
    changed = ~F.col("current").eqNullSafe(F.col("first"))
    return per_period.groupBy(*keys, "series_type").agg(
        F.count("*").alias("n_periods"),
        F.count_if(F.col("n_runs") > 1).cast("bigint").alias("n_revised"),
        F.count_if(changed).cast("bigint").alias("n_changed"),
        F.avg(F.when(changed, change)).alias("mean_abs_change_mw"),
        F.max(F.when(changed, change)).alias("max_abs_change_mw"))
