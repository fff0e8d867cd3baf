"""Diebold-Mariano test of equal forecast accuracy, per key and slice.

Loss differentials are centred within each group, lagged autocovariances
for k < h come from ``lag`` windows over the group's hours in time order
(lags count rows), and a single aggregation yields every statistic.  The
window holds one key's test-year hours.  The small-sample correction is that
of Harvey, Leybourne and Newbold (1997).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.distributions import t_two_sided_p_udf
from peakwatch.functions.grids import with_grid

HORIZON = 24
# (slice, months of ts_local or None for all, power)
SLICES = (("year", None, 2), ("jul_aug", (7, 8), 2), ("jul_aug", (7, 8), 1), ("apr_may", (4, 5), 2))


def _slice_points():
    return [(name, months[0] if months else None, months[1] if months else None, int(p))
            for name, months, p in SLICES]


def diebold_mariano(pred: DataFrame, model_col: str = "pred_gam", benchmark_col: str = "forecast_mw",
                    keys=DEFAULT_KEYS, h: int = HORIZON) -> DataFrame:
    """Positive statistics mean the benchmark forecast is more accurate than the model."""
    rows = pred.where(F.col(benchmark_col).isNotNull() & F.col("demand_mw").isNotNull())
    month = F.month("ts_local")
    sliced = with_grid(rows, _slice_points(), [("slice", "string"), ("m_lo", "int"), ("m_hi", "int"),
                                               ("power", "bigint")]).where(F.col("m_lo").isNull() | month.between(F.col("m_lo"), F.col("m_hi")))
    e1 = F.abs(F.col("demand_mw") - F.col(model_col))
    e2 = F.abs(F.col("demand_mw") - F.col(benchmark_col))
    d = F.pow(e1, F.col("power")) - F.pow(e2, F.col("power"))
    group = [*keys, "slice", "power"]
    whole = Window.partitionBy(*group)
    ordered = whole.orderBy("ts_utc")
    df = sliced.withColumn("d", d).withColumn("dc", F.col("d") - F.avg("d").over(whole))
    for k in range(1, h):
        df = df.withColumn(f"l{k}", F.lag("dc", k).over(ordered))
    sums = df.groupBy(*group).agg(
        F.count("*").alias("n"), F.avg("d").alias("dbar"), F.sum(F.col("dc") * F.col("dc")).alias("s0"),
        *[F.sum(F.col("dc") * F.col(f"l{k}")).alias(f"s{k}") for k in range(1, h)])
    n = F.col("n").cast("double")
    v_h = (F.col("s0") + 2 * sum(F.coalesce(F.col(f"s{k}"), F.lit(0.0)) for k in range(1, h))) / n / n
    v_1 = F.col("s0") / n / n
    use_h = v_h > 0
    hh = F.when(use_h, F.lit(float(h))).otherwise(F.lit(1.0))
    v = F.when(use_h, v_h).otherwise(v_1)
    correction = F.sqrt((n + 1 - 2 * hh + hh * (hh - 1) / n) / n)
    stat = F.when(v > 0, F.col("dbar") / F.sqrt(v) * correction)
    out = sums.withColumn("statistic", stat)
    return out.select(*keys, "slice", "power", "n", "statistic",
                      t_two_sided_p_udf(F.col("statistic"), (F.col("n") - 1).cast("double")).alias("p_value"))
