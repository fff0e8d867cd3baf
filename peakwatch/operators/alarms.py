"""Alarm rules and classifier thresholds, backtested season by season.

Parameter sweeps are a join with a small literal grid rather than a loop, so
every grid point runs in the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.grids import with_grid
from peakwatch.functions.stats import median

DEFAULT_VERSION = "v2"
DEFAULT_BUFFER_MW = 1000.0
# Buffers swept for the weekday-only rule (v1) and the all-days rule (v2).
SWEEP_GRID = (("v1", (0.0, 1000.0, 2000.0, 3000.0, 5000.0, 8000.0)), ("v2", (0.0, 1000.0)))
# Classifier thresholds i / 50 for i = 1..30.
TAU_STEPS, TAU_DENOMINATOR = 30, 50
DEFAULT_TAU = 0.10


def rule_alarms(labelled: DataFrame, floors: DataFrame, keys=DEFAULT_KEYS,
                version: str = DEFAULT_VERSION, buffer_mw: float = DEFAULT_BUFFER_MW) -> DataFrame:
    """Alarm when the forecast peak reaches max(running cutoff, floor) minus the buffer.

    ``v1`` alarms on weekdays only; ``v2`` on every day.  The floor is pooled
    over all complete summers, a known look-ahead kept on purpose.
    """
    if version not in ("v1", "v2"):
        raise ValueError(f"unknown rule version {version!r}")
    df = labelled.join(floors.select(*keys, "floor_mw"), list(keys), "left")
    bar = F.when(F.col("s2d_top5_cutoff").isNull(), F.col("floor_mw")) \
        .otherwise(F.greatest("s2d_top5_cutoff", "floor_mw"))
    df = df.withColumn("bar_mw", bar)
    cond = F.col("df_peak_mw").isNotNull() & (F.col("df_peak_mw") >= F.col("bar_mw") - F.lit(float(buffer_mw)))
    if version == "v1":
        cond = cond & ~F.col("is_weekend")
    return df.select(*keys, "date_local", "summer_year", "df_peak_mw", "s2d_top5_cutoff", "bar_mw",
                     "is_weekend", "is_top5", F.coalesce(cond, F.lit(False)).alias("alarm"))


def season_backtest(alarms: DataFrame, keys=DEFAULT_KEYS, extra=()) -> DataFrame:
    """Per key and summer: peaks caught (alarm on a top-five day) and alarms raised."""
    return alarms.groupBy(*keys, *extra, "summer_year").agg(
        F.count_if(F.col("alarm") & F.col("is_top5")).cast("bigint").alias("caught"),
        F.count_if("alarm").cast("bigint").alias("alarms"),
    )


def season_scorecard(backtest: DataFrame, labelled: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Across summers: total caught of the possible peaks, median and worst alarms."""
    per = backtest.groupBy(*keys).agg(
        F.count("*").alias("n_summers"),
        F.sum("caught").cast("bigint").alias("total_caught"),
        median("alarms").alias("median_alarms"),
        F.max("alarms").cast("bigint").alias("max_alarms"),
    )
    peaks = labelled.groupBy(*keys).agg(F.count_if("is_top5").cast("bigint").alias("total_peaks"))
    return per.join(peaks, list(keys), "left").select(
        *keys, "n_summers", "total_caught", F.coalesce("total_peaks", F.lit(0)).alias("total_peaks"),
        "median_alarms", "max_alarms")


def sweep_points(grid=SWEEP_GRID):
    return [(v, float(b)) for v, buffers in grid for b in buffers]


def buffer_sweep(labelled: DataFrame, floors: DataFrame, keys=DEFAULT_KEYS, grid=SWEEP_GRID) -> DataFrame:
    """Per-summer scorecards for every (version, buffer) of the grid.

    The grid's eight points are exploded onto the labelled days in place;
    alarms for all points are computed in one pass.
    """
    df = with_grid(labelled.join(floors.select(*keys, "floor_mw"), list(keys), "left"), sweep_points(grid),
                   [("version", "string"), ("buffer_mw", "double")])
    bar = F.when(F.col("s2d_top5_cutoff").isNull(), F.col("floor_mw")) \
        .otherwise(F.greatest("s2d_top5_cutoff", "floor_mw"))
    cond = F.col("df_peak_mw").isNotNull() & (F.col("df_peak_mw") >= bar - F.col("buffer_mw"))
    cond = cond & ((F.col("version") == "v2") | ~F.col("is_weekend"))
    alarms = df.withColumn("alarm", F.coalesce(cond, F.lit(False)))
    per = season_backtest(alarms, keys, extra=("version", "buffer_mw"))
    point = Window.partitionBy(*keys, "version", "buffer_mw")
    return per.select(
        *keys, "version", "buffer_mw", "summer_year", "caught", "alarms",
        F.sum("caught").over(point).cast("bigint").alias("total_caught"),
        F.percentile(F.col("alarms"), F.lit(0.5)).over(point).alias("median_alarms"),
    )


def missed_peaks(alarms: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """True top-five days that raised no alarm."""
    return alarms.where(F.col("is_top5") & ~F.col("alarm")).select(
        *keys, "date_local", "is_weekend", "df_peak_mw", "s2d_top5_cutoff", "bar_mw")


def tau_points():
    """Thresholds i / 50, i = 1..30, built from integers to avoid float drift."""
    return [(i, i / TAU_DENOMINATOR) for i in range(1, TAU_STEPS + 1)]


def scores_per_summer_tau(scores: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Caught and alarms per key, summer and threshold (alarm = p_hat > tau)."""
    alarms = with_grid(scores, tau_points(), [("tau_i", "bigint"), ("tau", "double")]) \
        .withColumn("alarm", F.col("p_hat") > F.col("tau"))
    return season_backtest(alarms, keys, extra=("tau_i", "tau"))


def threshold_frontier(scores: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Total caught, median and worst alarms per threshold."""
    per = scores_per_summer_tau(scores, keys)
    return per.groupBy(*keys, "tau").agg(
        F.sum("caught").cast("bigint").alias("total_caught"),
        median("alarms").alias("med_alarms"),
        F.max("alarms").cast("bigint").alias("max_alarms"),
    )


def best_operating_points(frontier: DataFrame, scorecard: DataFrame, keys=DEFAULT_KEYS, n: int = 3) -> DataFrame:
    """Thresholds that catch every peak with fewest alarms, and best catches within the rule's budget.

    'all_caught' keeps rows whose median alarms is at most the n-th smallest
    such value; 'within_budget' keeps rows whose catch is at least the n-th
    largest among rows within the rule's median alarms.  Ties are kept.
    """
    sc = scorecard.select(*keys, "total_peaks", F.col("median_alarms").alias("rule_median"))
    df = frontier.join(sc, list(keys))
    by_key = Window.partitionBy(*keys)
    all_caught = df.where(F.col("total_caught") == F.col("total_peaks"))
    all_caught = all_caught.withColumn(
        "cut", F.element_at(F.sort_array(F.collect_list("med_alarms").over(by_key)),
                            F.least(F.lit(n), F.count("*").over(by_key)).cast("int"))
    ).where(F.col("med_alarms") <= F.col("cut")).withColumn("set_name", F.lit("all_caught"))
    budget = df.where(F.col("med_alarms") <= F.col("rule_median"))
    budget = budget.withColumn(
        "cut", F.element_at(F.sort_array(F.collect_list("total_caught").over(by_key), asc=False),
                            F.least(F.lit(n), F.count("*").over(by_key)).cast("int"))
    ).where(F.col("total_caught") >= F.col("cut")).withColumn("set_name", F.lit("within_budget"))
    cols = [*keys, "set_name", "tau", "total_caught", "med_alarms", "max_alarms"]
    return all_caught.select(*cols).unionByName(budget.select(*cols))


def _median_of_sorted(arr):
    """Median of a sorted numeric array (mean of the two middle values); NULL when empty."""
    m = F.size(arr)
    lo = F.element_at(arr, F.floor((m - 1) / 2).cast("int") + 1)
    hi = F.element_at(arr, F.ceil((m - 1) / 2).cast("int") + 1)
    return F.when(m > 0, (lo + hi) / 2.0)


def nested_threshold(scores: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """Per held-out summer, pick tau on the other summers, then score the held-out one.

    Choice: most caught, then lowest median alarms, then smallest tau.  For
    each key and tau the summers' catches are summed and their alarm counts
    gathered (sorted) once; a held-out summer subtracts its own catch and
    removes its own alarm count, so no summer is ever paired with another.
    """
    per = scores_per_summer_tau(scores, keys)
    by_tau = per.groupBy(*keys, "tau_i").agg(
        F.sum("caught").alias("caught_all"), F.sort_array(F.collect_list("alarms")).alias("alarms_all"),
        F.count("*").alias("n_summers"))
    rows = per.join(by_tau, [*keys, "tau_i"]).where(F.col("n_summers") >= 2)
    pos = F.array_position("alarms_all", F.col("alarms")).cast("int")
    others = F.concat(F.slice("alarms_all", 1, pos - 1),
                      F.slice("alarms_all", pos + 1, F.size("alarms_all") - pos))
    rows = (rows.withColumn("c_other", F.col("caught_all") - F.col("caught"))
            .withColumn("m_other", _median_of_sorted(others)))
    pick = Window.partitionBy(*keys, "summer_year").orderBy(
        F.col("c_other").desc(), F.col("m_other").asc(), F.col("tau_i").asc())
    best = rows.withColumn("r", F.row_number().over(pick)).where(F.col("r") == 1)
    return best.select(*keys, F.col("summer_year").cast("int").alias("summer_year"),
                       F.col("tau").alias("tau_star"), "caught", "alarms")


def alarm_outcomes(scores: DataFrame, daily: DataFrame, keys=DEFAULT_KEYS, tau: float = DEFAULT_TAU) -> DataFrame:
    """Each scored day's outcome at ``tau`` with its realised peak."""
    alarm = F.col("p_hat") > F.lit(tau)
    outcome = (F.when(alarm & F.col("is_top5"), "caught peak").when(F.col("is_top5"), "missed peak")
               .when(alarm, "false alarm").otherwise("quiet"))
    return (scores.withColumn("alarm", alarm).withColumn("outcome", outcome)
            .join(daily.select(*keys, "date_local", "daily_peak_mw"), [*keys, "date_local"], "left")
            .select(*keys, "date_local", "summer_year", "p_hat", "is_top5", "alarm", "outcome", "daily_peak_mw"))


def outcome_counts(outcomes: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    return outcomes.groupBy(*keys, "outcome").agg(F.count("*").alias("n_days"))


def score_separation(scores: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    return scores.groupBy(*keys, "is_top5").agg(
        F.avg("p_hat").alias("mean_p"), F.max("p_hat").alias("max_p"), F.count("*").alias("n"))


def alarm_lead_time(alarms_df: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    """For each top-five day, how many days earlier the unbroken alarm streak reaching it began.

    Streaks are runs of consecutive alarm rows in date order within a season
    (gaps and islands: a running count of non-alarm rows labels each streak).
    ``lead_days`` is 0 when the alarm started that day and NULL without an alarm.
    """
    season = Window.partitionBy(*keys, "summer_year").orderBy("date_local")
    upto = season.rowsBetween(Window.unboundedPreceding, 0)
    df = alarms_df.withColumn("_streak", F.sum(F.when(F.col("alarm"), 0).otherwise(1)).over(upto))
    start = Window.partitionBy(*keys, "summer_year", "_streak")
    df = df.withColumn("_start", F.min(F.when(F.col("alarm"), F.col("date_local"))).over(start))
    return df.where(F.col("is_top5")).select(
        *keys, "date_local", "summer_year", "alarm",
        F.when(F.col("alarm"), F.datediff("date_local", "_start")).cast("bigint").alias("lead_days"))
