"""Strict parsing of landed text: hourly periods, station times, numbers.

Spark's own casts are lenient in places (``'1d'`` casts to a double and
unpadded dates can parse), so every parse is guarded by a regular expression
that states the accepted form exactly, then validated by a strict parse that
rejects impossible dates and hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms; \z is the very end, where $ would allow a final newline.
HOUR_PERIOD_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}\z"
OBS_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Sign, digits, optional fraction, optional exponent (demand values).
DECIMAL_EXP_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Sign, digits, optional fraction (station temperatures).
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Station files mark a missing measurement with these texts after trimming.
MISSING_MEASURE_TEXTS = ("", "-9999", "-9999.0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_hour_period(c) -> Column:
    """``YYYY-MM-DDTHH`` (zero-padded, real date, hour 00-23) to TIMESTAMP_NTZ, else NULL."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH"))
    return F.when(c.rlike(HOUR_PERIOD_PATTERN), parsed.cast("timestamp_ntz"))


def parse_obs_time(c) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` (a real date and time) to TIMESTAMP_NTZ, else NULL."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    return F.when(c.rlike(OBS_TIME_PATTERN), parsed.cast("timestamp_ntz"))


def is_decimal(c, allow_exponent: bool = True) -> Column:
    """True when the text is a plain decimal number; NULL text gives false."""
    pattern = DECIMAL_EXP_PATTERN if allow_exponent else DECIMAL_PATTERN
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def to_double(c, allow_exponent: bool = True) -> Column:
    """The number as a double when the text is a decimal number, else NULL."""
    c = _col(c)
    return F.when(is_decimal(c, allow_exponent), c.try_cast("double"))


def is_missing_measure(c) -> Column:
    """Station-file convention: NULL, blank, -9999 and -9999.0 all mean missing."""
    c = _col(c)
    return c.isNull() | F.trim(c).isin(*MISSING_MEASURE_TEXTS)
