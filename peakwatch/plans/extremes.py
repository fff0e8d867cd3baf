"""Tail-risk queries over complete-summer daily peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.operators import extremes as ex
from peakwatch.plans.alarms import rule_scorecard
from peakwatch.plans.layers import Layers
from peakwatch.session import cut_lineage
from peakwatch.sources.outputs import write_csv_extract

SENSITIVITY_QS = (0.85, 0.90, 0.95)


def _clusters(lay: Layers, qs=(ex.DEFAULT_Q,), r: int = ex.DEFAULT_R):
    series = ex.peak_series(lay.labels)
    u = ex.thresholds_by_q(series, lay.keys, qs)
    return ex.decluster(series, u, lay.keys, r), u, ex.series_counts(series, lay.keys)


def decluster_runs(spark: SparkSession, data_dir: str, q: float = ex.DEFAULT_Q, r: int = ex.DEFAULT_R) -> DataFrame:
    """Heat-wave clusters of above-threshold summer peaks per zone, with each cluster's maximum."""
    clusters, _, _ = _clusters(Layers(spark, data_dir), (q,), r)
    return clusters.select("respondent", "zone", "cluster_no", "u_mw", "first_date", "last_date",
                           "n_days", "max_peak_mw")


def _fit(lay: Layers, qs=(ex.DEFAULT_Q,)) -> DataFrame:
    clusters, thresholds, counts = _clusters(lay, qs)
    clusters = cut_lineage(clusters)
    return cut_lineage(ex.tail_fit(clusters, thresholds, counts, lay.keys, group=("q",)))


def tail_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalised Pareto tail of declustered peak excesses per zone; parameters written as an extract."""
    out = _fit(Layers(spark, data_dir)).select(
        "respondent", "zone", "u_mw", "sigma", "xi", "n_clusters", "n_days", "n_summers", "exceed_per_summer")
    write_csv_extract(out, "gpd_params", ["respondent", "zone"])
    return out


def return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """5, 10 and 20-summer demand levels with 95% intervals."""
    fit = _fit(Layers(spark, data_dir))
    return ex.return_levels(fit).select("respondent", "zone", "period_summers", "level_mw", "lower_mw", "upper_mw")


def tail_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-summer level refitted at the 0.85, 0.90 and 0.95 thresholds."""
    fit = _fit(Layers(spark, data_dir), SENSITIVITY_QS)
    levels = ex.return_levels(fit, periods=(10,), group=("q",))
    return fit.join(levels.select("respondent", "zone", "q", F.col("level_mw").alias("level_10_mw")),
                    ["respondent", "zone", "q"]) \
        .select("respondent", "zone", "q", "u_mw", "n_clusters", "level_10_mw")


def exceedance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected summer days above u + 5, 10, 15 and 20 GW, from the tail fit."""
    return ex.exceedance_rate(_fit(Layers(spark, data_dir)))


def peak_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per zone: tail parameters, 10-summer level and the rule's alarm record."""
    lay = Layers(spark, data_dir)
    fit = _fit(lay)
    level10 = ex.return_levels(fit, periods=(10,)).select("respondent", "zone", F.col("level_mw").alias("level_10_mw"))
    tail = fit.select("respondent", "zone", "u_mw", "sigma", "xi", "exceed_per_summer").join(
        level10, ["respondent", "zone"], "left")
    card = rule_scorecard(lay).select("respondent", "zone", "n_summers", "total_caught", "total_peaks", "median_alarms")
    return tail.join(card, ["respondent", "zone"], "full").select(
        "respondent", "zone", "u_mw", "sigma", "xi", "exceed_per_summer", "level_10_mw",
        "n_summers", "total_caught", "total_peaks", "median_alarms")
