"""Per-key thresholds from quantiles of daily and forecast peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.stats import exact_quantile

FLOOR_Q = 0.75
TAIL_Q = 0.90


def forecast_floor(labelled: DataFrame, keys=DEFAULT_KEYS, q: float = FLOOR_Q) -> DataFrame:
    """``floor_mw``: the q quantile of forecast peaks over all complete summers pooled."""
    return labelled.groupBy(*keys).agg(exact_quantile("df_peak_mw", q).alias("floor_mw"))


def tail_threshold(labels: DataFrame, keys=DEFAULT_KEYS, q: float = TAIL_Q) -> DataFrame:
    """``tail_u_mw`` over complete-summer peaks, with exceedance and day counts.

    The quantile is joined back to the days to count exceedances: one extra
    shuffle-free pass when both sides share the key partitioning.
    """
    peaks = labels.where(F.col("is_complete_summer") & F.col("daily_peak_mw").isNotNull())
    u = peaks.groupBy(*keys).agg(exact_quantile("daily_peak_mw", q).alias("tail_u_mw"),
                                 F.count("*").alias("n_days"))
    exceed = (peaks.join(u.select(*keys, "tail_u_mw"), list(keys))
              .groupBy(*keys).agg(F.count_if(F.col("daily_peak_mw") > F.col("tail_u_mw"))
                                  .cast("bigint").alias("n_exceed")))
    return u.join(exceed, list(keys))


def quantile_thresholds(labelled: DataFrame, labels: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    floor = forecast_floor(labelled, keys)
    tail = tail_threshold(labels, keys)
    return floor.join(tail, list(keys), "full").select(*keys, "floor_mw", "tail_u_mw", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_exceed", "n_days")])


# Probabilities at which the approximate quantile sketch is read: every 0.001.
SKETCH_GRID = tuple(i / 1000 for i in range(1001))


def approx_interpolated_quantile(sketch, n, q: float):
    """Linear interpolation at position q * (n - 1) between approximate order statistics.

    ``sketch`` holds approximate quantiles at SKETCH_GRID.  Order statistic j
    (0-based) is read at probability (j + 0.5) / n, so for up to about a
    thousand values per key the result equals the exact interpolated
    quantile, and beyond that it carries only the sketch's rank error.
    """
    steps = len(SKETCH_GRID) - 1
    pos = F.lit(float(q)) * (n - 1)
    k = F.floor(pos)
    frac = pos - k

    def order_stat(j):
        idx = F.round((j + 0.5) / n * steps).cast("int") + 1
        return F.element_at(sketch, F.greatest(F.lit(1), F.least(F.lit(steps + 1), idx)))

    lo = order_stat(k)
    hi = order_stat(F.least(k + 1, n - 1))
    return F.when(n > 0, lo + frac * (hi - lo))


def approx_thresholds(labelled: DataFrame, labels: DataFrame, keys=DEFAULT_KEYS,
                      accuracy: int = 10000) -> DataFrame:
    """The same thresholds from bounded-memory quantile sketches, for very many keys."""
    grid = list(SKETCH_GRID)
    peaks = labels.where(F.col("is_complete_summer") & F.col("daily_peak_mw").isNotNull())
    u = peaks.groupBy(*keys).agg(F.percentile_approx("daily_peak_mw", grid, accuracy).alias("sk"),
                                 F.count("*").alias("n_days")) \
        .select(*keys, approx_interpolated_quantile(F.col("sk"), F.col("n_days"), TAIL_Q).alias("u_approx_mw"),
                "n_days")
    floor = labelled.where(F.col("df_peak_mw").isNotNull()).groupBy(*keys).agg(
        F.percentile_approx("df_peak_mw", grid, accuracy).alias("sk"), F.count("*").alias("n")) \
        .select(*keys, approx_interpolated_quantile(F.col("sk"), F.col("n"), FLOOR_Q).alias("floor_approx_mw"))
    return u.join(floor, list(keys), "full").select(
        *keys, "u_approx_mw", "floor_approx_mw", F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"))
