"""Statistical column expressions: error measures, quantiles, reproducible randomness."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ape(actual, predicted) -> Column:
    """Absolute percentage error |pred - actual| / actual; NULL when either is NULL or actual is 0."""
    a, p = _col(actual), _col(predicted)
    return F.try_divide(F.abs(p - a), a)


def mape(actual, predicted) -> Column:
    """Aggregate: 100 * mean absolute percentage error, skipping NULL pairs."""
    return F.avg(ape(actual, predicted)) * 100


def exact_quantile(c, q: float) -> Column:
    """Aggregate: exact quantile interpolated at position q * (n - 1) (NULLs skipped)."""
    return F.percentile(_col(c), F.lit(q))


def median(c) -> Column:
    """Aggregate: median, the mean of the two middle values for even counts."""
    return exact_quantile(c, 0.5)


def hash_uniform(*parts) -> Column:
    """A uniform draw in (0, 1) that depends only on ``parts``.

    Derived from the first 52 bits of SHA-256 of the '|'-joined parts, so it is
    the same whatever the partitioning or execution order.
    """
    text = F.concat_ws("|", *[_col(p).cast("string") for p in parts])
    bits = F.conv(F.substring(F.sha2(text, 256), 1, 13), 16, 10).cast("double")
    return (bits + 0.5) / float(2 ** 52)


def hash_normal(*parts) -> Column:
    """A standard normal draw (Box-Muller) that depends only on ``parts``."""
    u1 = hash_uniform(*parts, F.lit("u1"))
    u2 = hash_uniform(*parts, F.lit("u2"))
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
