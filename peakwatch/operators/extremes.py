"""Extreme summer peaks: declustering, generalised Pareto tail, return levels.

The tail fit maximises the generalised Pareto likelihood through its profile
in theta = xi / sigma (Grimshaw 1993): for fixed theta the best
xi is mean(log1p(theta * y)) and sigma = xi / theta, so the search is
one-dimensional.  Each search step evaluates a grid of theta values per key
and narrows the grid around the best point.  Standard errors come from the
observed information, whose entries are sums over the excesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch import DEFAULT_KEYS
from peakwatch.functions.grids import with_grid

DEFAULT_Q = 0.90
DEFAULT_R = 1
RETURN_PERIODS = (5, 10, 20)
SEASON_DAYS = 122
MIN_CLUSTERS = 3
# Below this size of xi, expressions that divide by it use their series around 0.
SMALL_XI = 1e-4
EXCEEDANCE_OFFSETS_MW = (5000.0, 10000.0, 15000.0, 20000.0)
Z95 = 1.96

# Grid search on a = log(1 + theta * max(y)); a spans theta*max(y) from -1 + 1e-6 to e**40,
# beyond any tail that can be told apart in double precision.
_A_RANGE = (-13.815510557964274, 40.0)
_GRID_POINTS = 300
_ROUNDS = 3


def peak_series(labels: DataFrame) -> DataFrame:
    """Complete-summer days with a peak: the series the tail is fitted to."""
    return labels.where(F.col("is_complete_summer") & F.col("daily_peak_mw").isNotNull()) \
        .select(*[c for c in labels.columns if c not in ("peak_rank", "is_top5", "is_complete_summer")])


def thresholds_by_q(series: DataFrame, keys=DEFAULT_KEYS, qs=(DEFAULT_Q,)) -> DataFrame:
    """Per key and q, the exact interpolated q quantile of the peaks (one pass for all q)."""
    qs = [float(q) for q in qs]
    u = series.groupBy(*keys).agg(
        F.percentile(F.col("daily_peak_mw"), F.array(*[F.lit(q) for q in qs])).alias("us"))
    return u.select(*keys, F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                  F.col("us").alias("u"))).alias("z")) \
        .select(*keys, F.col("z.q").alias("q"), F.col("z.u").alias("u_mw"))


def decluster(series: DataFrame, u: DataFrame, keys=DEFAULT_KEYS, r: int = DEFAULT_R, group=("q",)) -> DataFrame:
    """Clusters of consecutive exceedances; ``r`` values at or below u in a row end a cluster.

    Gaps and islands: days are numbered in date order per key (all summers
    end to end), exceedances keep their number, and a new cluster starts
    where the gap to the previous exceedance holds at least ``r`` days.  The
    windows hold one key's summer days, bounded by the calendar.
    """
    part = [*keys, *group]
    pos = Window.partitionBy(*part).orderBy("date_local")
    days = series.join(u, list(keys)).withColumn("pos", F.row_number().over(pos))
    exc = days.where(F.col("daily_peak_mw") > F.col("u_mw"))
    prev = F.lag("pos").over(pos)
    exc = exc.withColumn("new", F.when(prev.isNull() | (F.col("pos") - prev - 1 >= r), 1).otherwise(0))
    exc = exc.withColumn("cluster_no", F.sum("new").over(pos.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint"))
    return exc.groupBy(*part, "cluster_no").agg(
        F.first("u_mw").alias("u_mw"), F.min("date_local").alias("first_date"),
        F.max("date_local").alias("last_date"), F.count("*").alias("n_days"),
        F.max("daily_peak_mw").alias("max_peak_mw"))


def series_counts(series: DataFrame, keys=DEFAULT_KEYS) -> DataFrame:
    return series.groupBy(*keys).agg(F.count("*").alias("n_days"),
                                     F.countDistinct("summer_year").alias("n_summers"))


def _candidate(a, ys, n, y_max):
    """Profile log-likelihood at a = log(1 + theta * max(y)), as struct(ll, a, theta, xi)."""
    theta = F.expm1(a) / y_max
    xi = F.aggregate(ys, F.lit(0.0), lambda acc, y: acc + F.log1p(theta * y)) / n
    ll = F.when((xi > -1.0) & (F.abs(theta) > 1e-300), -n * (F.log(xi / theta) + xi + 1.0))
    return F.struct(ll.alias("ll"), a.alias("a"), theta.alias("theta"), xi.alias("xi"))


_BEST_TYPE = "struct<ll: double, a: double, theta: double, xi: double>"


def _refine(ys, n, y_max):
    """Best grid point after ``_ROUNDS`` narrowing steps, as one array aggregation.

    The accumulator carries the best point so far and the half-width of the
    next grid; each step's grid is centred on the previous best.
    """
    lo, hi = _A_RANGE
    init = F.struct(F.struct(F.lit(None).cast("double").alias("ll"), F.lit((lo + hi) / 2).alias("a"),
                             F.lit(None).cast("double").alias("theta"),
                             F.lit(None).cast("double").alias("xi")).cast(_BEST_TYPE).alias("best"),
                    F.lit((hi - lo) / 2).alias("w"))

    def step(acc, _k):
        start, width = acc["best"]["a"] - acc["w"], acc["w"] * 2.0 / (_GRID_POINTS - 1)
        cands = F.transform(F.sequence(F.lit(0), F.lit(_GRID_POINTS - 1)),
                            lambda i: _candidate(start + width * i, ys, n, y_max))
        valid = F.filter(cands, lambda c: c["ll"].isNotNull() & ~F.isnan(c["ll"]))
        return F.struct(F.array_max(valid).cast(_BEST_TYPE).alias("best"), width.alias("w"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), init, step)["best"]


def fit_gpd(excesses: DataFrame, group) -> DataFrame:
    """Maximum-likelihood (sigma, xi) per group of excesses ``y`` (xi > -1).

    The excesses of a group (one per heat-wave cluster, so bounded by the
    days of its summers) are gathered into an array once; the grid search,
    its refinements and the observed information are then array expressions
    on that row, with no further shuffle.  Returns the group columns with
    n_clusters, sigma, xi and the covariance entries var_sigma, var_xi,
    cov_sigma_xi; sigma and xi are NULL for fewer than three excesses.
    """
    group = list(group)
    per = excesses.groupBy(*group).agg(F.collect_list("y").alias("ys"), F.count("*").alias("n_clusters"),
                                       F.max("y").alias("y_max"), F.avg("y").alias("y_mean"))
    ys, n, y_max = F.col("ys"), F.col("n_clusters").cast("double"), F.col("y_max")
    fit = per.where((F.col("n_clusters") >= MIN_CLUSTERS) & (y_max > 0)).withColumn("best", _refine(ys, n, y_max))
    # The exponential model (xi = 0) is the theta -> 0 limit; take it when it is at least as likely.
    exp_ll = -n * (F.log("y_mean") + 1.0)
    use_exp = F.col("best").isNull() | (exp_ll >= F.col("best.ll"))
    # At the bound xi = -1 the likelihood is sigma ** -n, so it is highest at sigma = max(y): a uniform tail.
    at_bound = -n * F.log(y_max) > F.greatest(exp_ll, F.col("best.ll"))
    fit = fit.select(*group, "ys",
                     F.when(at_bound, y_max).when(use_exp, F.col("y_mean"))
                     .otherwise(F.try_divide(F.col("best.xi"), F.col("best.theta"))).alias("sigma"),
                     F.when(at_bound, F.lit(-1.0)).when(use_exp, F.lit(0.0)).otherwise(F.col("best.xi")).alias("xi"))
    fit = _observed_information(fit)
    return per.select(*group, "n_clusters").join(fit.drop("ys"), group, "left")


def _observed_information(fit: DataFrame) -> DataFrame:
    """Covariance of (sigma, xi) from the inverse of the negative Hessian of the log-likelihood.

    Close to xi = 0 the second derivative in xi comes from its series, as the
    closed form cancels there.  At the bound xi = -1 there is no curvature to
    invert, and the covariance is NULL.
    """
    s, x = F.col("sigma"), F.when(F.col("xi") > -1.0, F.col("xi"))
    away = F.when(F.abs(x) >= SMALL_XI, x)

    def total(term):
        return F.aggregate("ys", F.lit(0.0), lambda acc, y: acc + term(y / s))

    def l_ss(a):
        z = 1.0 + x * a
        return 1.0 / (s * s) + (x + 1.0) * (a / (s * s)) * (-2.0 / z + x * a / (z * z))

    def l_sx(a):
        z = 1.0 + x * a
        return a / (s * z) - (x + 1.0) * a * a / (s * z * z)

    def l_xx(a):
        z = 1.0 + away * a
        closed = -2.0 * F.log(z) / (away * away * away) + 2.0 * a / (away * away * z) + (1.0 + 1.0 / away) * a * a / (z * z)
        return F.coalesce(closed, a * a - 2.0 * a * a * a / 3.0 - x * (2.0 * a * a * a - 1.5 * a * a * a * a))

    i_ss, i_sx, i_xx = -total(l_ss), -total(l_sx), -total(l_xx)
    det = i_ss * i_xx - i_sx * i_sx
    ok = det > 0
    return fit.select("*", F.when(ok, i_xx / det).alias("var_sigma"), F.when(ok, i_ss / det).alias("var_xi"),
                      F.when(ok, -i_sx / det).alias("cov_sigma_xi"))


def tail_fit(clusters: DataFrame, thresholds: DataFrame, counts: DataFrame, keys=DEFAULT_KEYS, group=()) -> DataFrame:
    """Per key: threshold, fitted (sigma, xi), clusters, series days and summers.

    A key whose peaks never exceed its threshold has no clusters and no fit, but keeps its row.
    """
    part = [*keys, *group]
    exc = clusters.select(*part, "u_mw", (F.col("max_peak_mw") - F.col("u_mw")).alias("y"))
    fitted = fit_gpd(exc, part)
    return (thresholds.select(*part, "u_mw").join(fitted, part, "left").join(counts, list(keys))
            .withColumn("n_clusters", F.coalesce("n_clusters", F.lit(0).cast("bigint")))
            .withColumn("exceed_per_summer", F.col("n_clusters") / F.col("n_summers"))
            .select(*part, "u_mw", "sigma", "xi", "n_clusters", "n_days", "n_summers", "exceed_per_summer",
                    "var_sigma", "var_xi", "cov_sigma_xi"))


def cluster_rate(fit: DataFrame):
    """Clusters per summer of SEASON_DAYS days."""
    return F.lit(float(SEASON_DAYS)) * F.col("n_clusters") / F.col("n_days")


def return_levels(fit: DataFrame, keys=DEFAULT_KEYS, periods=RETURN_PERIODS, group=()) -> DataFrame:
    """T-summer return levels with 95% delta-method intervals (rate held fixed)."""
    s, x = F.col("sigma"), F.col("xi")
    tl = F.col("period_summers") * F.col("lam")
    log_tl = F.when(tl > 0, F.log(tl))
    away = F.when(F.abs(x) >= SMALL_XI, x)
    pw = F.pow(tl, away)
    d_s = F.coalesce((pw - 1.0) / away, log_tl * (1.0 + x * log_tl / 2.0 + x * x * log_tl * log_tl / 6.0))
    d_x = F.coalesce(-(s / (away * away)) * (pw - 1.0) + (s / away) * pw * log_tl,
                     s * log_tl * log_tl * (0.5 + x * log_tl / 3.0))
    level = F.col("u_mw") + s * d_s
    var = d_s * d_s * F.col("var_sigma") + 2.0 * d_s * d_x * F.col("cov_sigma_xi") + d_x * d_x * F.col("var_xi")
    se = F.when(var >= 0, F.sqrt(var))
    df = with_grid(fit.withColumn("lam", cluster_rate(fit)), [(int(t),) for t in periods],
                   [("period_summers", "bigint")]).withColumn("level_mw", F.when(s.isNotNull(), level))
    return df.select(*keys, *group, "period_summers", "level_mw",
                     (F.col("level_mw") - Z95 * se).alias("lower_mw"),
                     (F.col("level_mw") + Z95 * se).alias("upper_mw"),
                     "lam")


def exceedance_rate(fit: DataFrame, keys=DEFAULT_KEYS, offsets=EXCEEDANCE_OFFSETS_MW) -> DataFrame:
    """Expected days per summer above u + offset, from the fitted tail."""
    s, x, off = F.col("sigma"), F.col("xi"), F.col("offset_mw")
    lam = cluster_rate(fit)
    base = 1.0 + x * off / s
    rate = (F.when(s.isNull(), None).when(x == 0, lam * F.exp(-off / s))
            .when(base <= 0, F.lit(0.0)).otherwise(lam * F.pow(base, -1.0 / F.nullif(x, F.lit(0.0)))))
    return with_grid(fit, [(float(o),) for o in offsets], [("offset_mw", "double")]).select(
        *keys, "offset_mw", (F.col("u_mw") + off).alias("level_mw"),
                                      rate.alias("rate_per_summer"))
