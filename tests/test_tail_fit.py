"""The Pareto tail on few excesses, as real zones have them, against a brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakwatch.functions.parsing import to_double
from peakwatch.operators import extremes, quality, weather


def log_likelihood(ys, sigma, xi):
    if abs(xi) < 1e-12:
        return -len(ys) * np.log(sigma) - ys.sum() / sigma
    z = 1 + xi * ys / sigma
    return -np.inf if (z <= 0).any() else -len(ys) * np.log(sigma) - (1 + 1 / xi) * np.log(z).sum()


def brute_maximum(ys):
    grid = [(s, x) for s in np.geomspace(ys.max() / 200, ys.max() * 20, 300) for x in np.linspace(-0.9999, 4, 300)]
    return max(log_likelihood(ys, s, x) for s, x in grid)


def test_small_samples_reach_the_maximum(spark):
    rng = np.random.default_rng(3)
    groups = {g: np.round(rng.exponential(5000, n) if g % 2 else rng.uniform(100, 9000, n), 1) for g, n in enumerate([3, 4, 5, 6, 8, 11, 3, 5])}
    rows = [(g, float(y)) for g, ys in groups.items() for y in ys]
    for r in extremes.fit_gpd(spark.createDataFrame(rows, "g int, y double"), ["g"]).collect():
        ys = groups[r.g]
        found = -len(ys) * np.log(r.sigma) if r.xi == -1 else log_likelihood(ys, r.sigma, r.xi)
        assert r.sigma > 0 and r.xi >= -1 and found >= brute_maximum(ys) - 1e-3


def test_levels_and_intervals_are_continuous_at_xi_zero(spark):
    ys = [float(y) for y in np.random.default_rng(1).exponential(1000, 30)]
    rows = [(k, x, 1000.0, ys) for k, x in enumerate((-2e-4, -1e-9, 0.0, 1e-9, 2e-4))]
    fit = extremes._observed_information(spark.createDataFrame(rows, "zone int, xi double, sigma double, ys array<double>"))
    fit = fit.withColumns({"respondent": F.lit("r"), "u_mw": F.lit(5000.0), "n_clusters": F.lit(30), "n_days": F.lit(1220)})
    levels = extremes.return_levels(fit, periods=(10,)).orderBy("zone").toPandas()
    assert levels.level_mw[2] == pytest.approx(5000 + 1000 * np.log(30), rel=1e-12)
    for column in ("level_mw", "lower_mw", "upper_mw"):
        assert np.ptp(levels[column]) < 5 and levels[column].notna().all()


def test_a_zone_without_clusters_or_lines_keeps_its_row(spark):
    clusters = spark.createDataFrame([], "respondent string, zone string, u_mw double, max_peak_mw double")
    u = spark.createDataFrame([("r", "z", 10.0)], "respondent string, zone string, u_mw double")
    counts = spark.createDataFrame([("r", "z", 1, 1)], "respondent string, zone string, n_days long, n_summers long")
    row = extremes.tail_fit(clusters, u, counts).first()
    assert (row.u_mw, row.n_clusters, row.sigma) == (10.0, 0, None)
    runs = spark.createDataFrame([("r", "z", "run")], "respondent string, zone string, run_id string")
    lines = spark.createDataFrame([], "respondent string, zone string, run_id string, reason string, station_id string, "
                                      "source_file string, ts_utc timestamp_ntz")
    assert weather.weather_audit(lines, runs).first().valid_rows == 0
    rate = quality.quarantine_rate(lines, runs, "weather").first()
    assert (rate.n_valid, rate.rate, rate.ok) == (0, None, False)


def test_a_number_ends_where_the_text_ends(spark):
    texts = spark.createDataFrame([("45000",), ("45000\n",), ("1e3",)], "t string")
    assert [r[0] for r in texts.select(to_double("t")).collect()] == [45000.0, None, 1000.0]
