"""Raw paginated demand responses: flatten pages into landed rows.

Pages are files ``<run_id>/<series>/page_NNN_offset_NNNNNN.json`` holding
``{"response": {"total": ..., "data": [...]}}``.  They are read with an
explicit schema (each data row as a string map), so no schema inference
pass runs over the files; lineage comes from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_SCHEMA = "response struct<total string, data array<map<string, string>>>"
PAGE_NAME = r"([^/]+)/([^/]+)/page_([0-9]+)_offset_([0-9]+)\.json$"
# Each field may be spelled hyphenated or in camelCase; the first spelling present wins.
FIELD_SPELLINGS = {
    "respondent_name": ("respondent-name", "respondentName"),
    "series_name": ("type-name", "typeName"),
    "value_units": ("value-units", "valueUnits"),
}


def read_pages(spark: SparkSession, pages_glob: str) -> DataFrame:
    """One row per page file with its lineage parts and envelope."""
    raw = spark.read.schema(PAGE_SCHEMA).option("multiLine", True).json(pages_glob)
    path = F.col("_metadata.file_path")
    return raw.select(
        F.regexp_extract(path, PAGE_NAME, 1).alias("run_id"),
        F.regexp_extract(path, PAGE_NAME, 2).alias("series_type"),
        F.concat_ws("/", F.regexp_extract(path, PAGE_NAME, 1), F.regexp_extract(path, PAGE_NAME, 2),
                    F.regexp_extract(path, r"(page_[0-9]+_offset_[0-9]+\.json)$", 1)).alias("source_file"),
        F.regexp_extract(path, PAGE_NAME, 3).cast("int").alias("source_page"),
        F.regexp_extract(path, PAGE_NAME, 4).cast("bigint").alias("source_offset"),
        F.col("response.total").alias("total"), F.col("response.data").alias("data"))


def _first_present(m, names):
    out = None
    for name in reversed(names):
        val = F.when(F.map_contains_key(m, F.lit(name)), F.element_at(m, F.lit(name)))
        out = val if out is None else F.coalesce(val, out)
    return out


def scan_json_pages(spark: SparkSession, pages_glob: str, loaded_at=None) -> DataFrame:
    """Landed rows: lineage, typed-as-text fields and the row as key-sorted JSON."""
    pages = read_pages(spark, pages_glob)
    rows = pages.select("run_id", "source_file", "source_page", "source_offset",
                        F.explode("data").alias("row"))
    m = F.col("row")
    sorted_row = F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))
    loaded = F.current_timestamp().cast("timestamp_ntz") if loaded_at is None else F.lit(loaded_at)
    return rows.select(
        "run_id", "source_file", "source_page", "source_offset",
        F.element_at(m, F.lit("period")).alias("period"),
        F.element_at(m, F.lit("respondent")).alias("respondent"),
        F.element_at(m, F.lit("subba")).alias("zone"),
        _first_present(m, FIELD_SPELLINGS["respondent_name"]).alias("respondent_name"),
        F.element_at(m, F.lit("type")).alias("series_type"),
        _first_present(m, FIELD_SPELLINGS["series_name"]).alias("series_name"),
        F.element_at(m, F.lit("value")).alias("value"),
        _first_present(m, FIELD_SPELLINGS["value_units"]).alias("value_units"),
        sorted_row.alias("raw_row"), loaded.alias("loaded_at_utc"))
