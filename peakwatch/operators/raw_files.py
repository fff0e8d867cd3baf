"""Raw landed files held as table rows: response pages, station files and their fingerprints.

Every file is one row with its ``path`` and its text in ``content``, so the
rules run as plain column expressions wherever Spark reads the rows from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwatch.functions.parsing import is_missing_measure
from peakwatch.sources.pages import FIELD_SPELLINGS, PAGE_NAME
from peakwatch.sources.station_files import BOM, LOADED_COLUMNS, REQUIRED_COLUMNS

SERIES = ("run_id", "series_type")
# ISO date and time with an offset: Z, +hh:mm or -hh:mm.
OFFSET_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
STATION_FILE_NAME = r"([^/]+)_([^_/]+)\.psv$"


def file_fingerprints(files: DataFrame) -> DataFrame:
    """Size in bytes and SHA-256 of each file's UTF-8 text; empty files have size 0."""
    content = F.coalesce("content", F.lit("")).cast("binary")
    return files.select("feed", "path", F.octet_length(content).cast("bigint").alias("size_bytes"),
                        F.sha2(content, 256).alias("sha256"))


def parse_pages(files: DataFrame) -> DataFrame:
    """Lineage from the path, total and entries of each page; both are NULL on unreadable pages.

    A page is readable when its text is a JSON object whose ``response`` has a
    whole-number ``total`` (a number or its text) and a list ``data``.
    """
    page = files.withColumn("json", F.try_parse_json("content"))
    total = F.try_variant_get("json", "$.response.total", "string")
    data = F.try_variant_get("json", "$.response.data", "array<variant>")
    readable = total.rlike(r"^[0-9]+\z") & total.try_cast("bigint").isNotNull() & data.isNotNull()
    return page.select(
        F.regexp_extract("path", PAGE_NAME, 1).alias("run_id"),
        F.regexp_extract("path", PAGE_NAME, 2).alias("series_type"),
        F.col("path").alias("source_file"),
        F.regexp_extract("path", PAGE_NAME, 3).try_cast("int").alias("source_page"),
        F.regexp_extract("path", PAGE_NAME, 4).try_cast("bigint").alias("source_offset"),
        "retrieved_at",
        F.when(readable, total.try_cast("bigint")).alias("total"),
        F.when(readable, data).alias("entries"))


def _text(entry, *names):
    """The first of ``names`` that the entry has, as text; a key present with null counts as present."""
    values = [F.try_variant_get(entry, f"$['{name}']", "string") for name in names]
    present = [F.try_variant_get(entry, f"$['{name}']", "variant").isNotNull() for name in names]
    return reduce(lambda rest, pair: F.when(pair[0], pair[1]).otherwise(rest),
                  reversed(list(zip(present, values))), F.lit(None).cast("string"))


def check_pages(pages: DataFrame) -> DataFrame:
    """One row per run and series with its first broken envelope rule, NULL when all hold.

    The rules, in order: ``bad_envelope`` (an unreadable page),
    ``total_changed``, ``empty_page`` (a page without entries before the total
    is reached) and ``incomplete`` (entries and total differ).
    """
    order = F.struct("source_page", "source_offset", "source_file")
    periods = F.filter(F.transform("entries", lambda e: _text(e, "period")), lambda p: F.length(p) > 0)
    sized = pages.select(*SERIES, order.alias("page_order"), "total",
                         F.when(F.col("total").isNotNull(), F.size("entries")).alias("n_entries"),
                         F.array_min(periods).alias("first_period"), F.array_max(periods).alias("last_period"))
    series = Window.partitionBy(*SERIES).orderBy("page_order")
    first_total = F.first("total", ignorenulls=True).over(
        series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    before = F.coalesce(F.sum("n_entries").over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = sized.withColumn("server_total", first_total).withColumn("before", before).groupBy(*SERIES).agg(
        F.count("*").alias("page_count"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.first("server_total").alias("server_total"),
        F.min("first_period").alias("first_period"), F.max("last_period").alias("last_period"),
        F.bool_or(F.col("total").isNull()).alias("unreadable"),
        (F.min("total") != F.max("total")).alias("changed"),
        F.bool_or((F.col("n_entries") == 0) & (F.col("before") < F.col("server_total"))).alias("early_empty"))
    violation = (F.when(F.col("unreadable"), "bad_envelope").when(F.col("changed"), "total_changed")
                 .when(F.col("early_empty"), "empty_page")
                 .when(F.col("n_rows") != F.col("server_total"), "incomplete"))
    return found.select(*SERIES, "page_count", "n_rows", "server_total", "first_period", "last_period",
                        violation.alias("violation"))


def page_entries(pages: DataFrame) -> DataFrame:
    """One row per entry with its lineage, fields as text and the entry itself as key-sorted JSON."""
    entry = F.col("entry")
    retrieved = F.when(F.col("retrieved_at").rlike(OFFSET_TIME_PATTERN), F.col("retrieved_at").try_cast("timestamp"))
    rows = pages.select(*SERIES, "source_file", "source_page", "source_offset",
                        retrieved.cast("timestamp_ntz").alias("retrieved_at_utc"), F.explode("entries").alias("entry"))
    return rows.select(
        *SERIES, _text(entry, "period").alias("period"), _text(entry, "respondent").alias("respondent"),
        _text(entry, "subba").alias("zone"),
        *[_text(entry, *FIELD_SPELLINGS[c]).alias(c) for c in ("respondent_name", "series_name")],
        _text(entry, "value").alias("value"), _text(entry, *FIELD_SPELLINGS["value_units"]).alias("value_units"),
        "source_file", "source_page", "source_offset", "retrieved_at_utc",
        _text(entry, "type").alias("entry_type"), F.to_json(entry).alias("raw_row"))


def refused_series(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Series that may not be landed, each with its first reason.

    After the envelope rules: ``bad_retrieval_time``, ``wrong_series`` (an
    entry that is no object or of another type), ``mixed_respondents``,
    ``missing_period`` and ``repeated_period``.
    """
    stamped = F.coalesce(F.col("retrieved_at").rlike(OFFSET_TIME_PATTERN)
                         & F.col("retrieved_at").try_cast("timestamp").isNotNull(), F.lit(False))
    times = pages.groupBy(*SERIES).agg(F.bool_and(stamped).alias("stamped"))
    who = F.struct("respondent")  # a struct also compares NULL respondents
    by_period = entries.groupBy(*SERIES, "period").agg(
        F.count("*").alias("n"), F.min(who).alias("low"), F.max(who).alias("high"),
        F.bool_and(F.col("entry_type").eqNullSafe(F.col("series_type"))).alias("own_type"))
    rules = by_period.groupBy(*SERIES).agg(
        F.bool_and("own_type").alias("own_type"), (~F.min("low").eqNullSafe(F.max("high"))).alias("mixed"),
        F.bool_or(F.coalesce(F.col("period") == "", F.lit(True))).alias("no_period"), (F.max("n") > 1).alias("repeated"))
    reason = (F.when(F.col("violation").isNotNull(), F.col("violation"))
              .when(~F.col("stamped"), "bad_retrieval_time").when(~F.col("own_type"), "wrong_series")
              .when(F.col("mixed"), "mixed_respondents").when(F.col("no_period"), "missing_period")
              .when(F.col("repeated"), "repeated_period"))
    return (check_pages(pages).join(times, list(SERIES)).join(rules, list(SERIES), "left")
            .select(*SERIES, reason.alias("reason")).where(F.col("reason").isNotNull()))


def parse_station_files(files: DataFrame) -> DataFrame:
    """Each station file's readings as an array, and the first file rule it breaks (NULL when accepted).

    Columns are matched by name.  A file holds one station's year, so its
    lines fit in one row.
    """
    lines = F.filter(F.split(F.regexp_replace("content", "^" + BOM, ""), r"\r?\n"), lambda line: line != "")
    parsed = files.withColumn("lines", F.coalesce(lines, F.array().cast("array<string>"))).withColumn(
        "header", F.coalesce(F.split(F.get("lines", F.lit(0)), r"\|", -1), F.array().cast("array<string>")))

    def reading(line):
        fields = F.split(line, r"\|", -1)
        picked = {name: F.get(fields, (F.array_position("header", name) - 1).cast("int")) for name, _ in LOADED_COLUMNS}
        return F.struct(*[(F.trim(picked[name]) if name in ("STATION", "DATE") else picked[name]).alias(column)
                          for name, column in LOADED_COLUMNS])

    data = F.slice("lines", F.lit(2), F.greatest(F.size("lines") - 1, F.lit(0)))
    parsed = parsed.withColumn("readings", F.transform(data, reading))
    station, year = (F.regexp_extract("path", STATION_FILE_NAME, i) for i in (1, 2))
    missing = F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), F.col("header"))
    reason = (
        F.when(F.size(missing) > 0, "missing_columns")
        .when(F.size("readings") == 0, "no_rows")
        .when(F.exists("readings", lambda r: ~r["station_id"].eqNullSafe(station)), "wrong_station")
        .when(F.exists("readings", lambda r: ~F.coalesce(F.startswith(r["obs_date"], F.concat(year, F.lit("-"))), F.lit(False))),
              "wrong_year")
        .when(F.forall("readings", lambda r: is_missing_measure(r["temperature"])), "no_temperature"))
    return parsed.select("path", "readings", reason.alias("reason"))


def station_lines(parsed: DataFrame) -> DataFrame:
    """One row per data line of the accepted files, text as read."""
    accepted = parsed.where(F.col("reason").isNull()).select("path", F.explode("readings").alias("r"))
    return accepted.select("path", *[F.col(f"r.{column}") for _, column in LOADED_COLUMNS])
