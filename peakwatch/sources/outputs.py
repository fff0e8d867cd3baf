"""Where written tables and CSV extracts go, and how they are written and read back.

The output root is the session setting ``peakwatch.output.dir`` when given,
else a folder inside the cluster-shared checkpoint folder.  Tables are
Parquet; every write makes a new version in a folder of its own, and a small
record then names it as the current one.  Results that were read from an
earlier version stay readable, and a write that stops midway changes nothing.
Old versions stay until the owner of the folder clears them.  Extracts are
headed CSV with NULL written as ``NA``, replaced on every write.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from peakwatch.session import shared_dir

OUTPUT_DIR_SETTING = "peakwatch.output.dir"
NULL_TEXT = "NA"
VERSION_RECORDS = "_versions"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    return (configured or f"{shared_dir(spark)}/peakwatch-output").rstrip("/")


def _located(spark: SparkSession, path: str):
    """``path`` as a Hadoop path, and the file system it names."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on whichever file system it names."""
    located, files = _located(spark, path)
    return bool(files.exists(located))


def store_name(table: str, data_dir: str) -> str:
    """Name of a store that keeps growing, so that every data folder has its own."""
    return f"{table}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def table_location(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/tables/{name}"


def extract_location(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/extracts/{name}"


def read_partitioned(spark: SparkSession, path: str, text_columns=()) -> DataFrame:
    """Read a partitioned Parquet table, keeping the partition columns ``text_columns`` as text.

    Spark infers partition column types from folder names, so an all-digit
    key such as station ``0123`` would come back as the number 123 and no
    longer match its text value elsewhere.  The inferred schema only supplies
    the other columns; the named ones are read as strings, as written.
    """
    text_columns = set(text_columns)
    inferred = spark.read.parquet(path).schema
    fields = [T.StructField(f.name, T.StringType(), True) if f.name in text_columns else f
              for f in inferred.fields]
    return spark.read.schema(T.StructType(fields)).parquet(path)


def current_version(spark: SparkSession, name: str) -> str | None:
    """Name of the current version of table ``name``; None if it has never been written."""
    records, files = _located(spark, f"{table_location(spark, name)}/{VERSION_RECORDS}")
    return max((r.getPath().getName() for r in files.listStatus(records)), default=None) if files.exists(records) else None


def read_current(spark: SparkSession, name: str, text_columns=()) -> DataFrame:
    """The current version of table ``name``."""
    version = current_version(spark, name)
    if version is None:
        raise FileNotFoundError(f"table {name} has not been written")
    return read_partitioned(spark, f"{table_location(spark, name)}/{version}", text_columns)


def write_table(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Write ``df`` as the new version of table ``name`` and return that version as read back.

    Versions are numbered in the order of writing.  The record that makes a
    version current is an empty file created after all rows are written, so
    readers see either the old version or the whole new one.
    """
    spark = df.sparkSession
    before = current_version(spark, name)
    version = f"{int(before.split('-')[0]) + 1 if before else 1:08d}-{uuid.uuid4().hex[:12]}"
    path = f"{table_location(spark, name)}/{version}"
    df.write.partitionBy(*partition_by or ()).parquet(path)
    record, files = _located(spark, f"{table_location(spark, name)}/{VERSION_RECORDS}/{version}")
    files.createNewFile(record)
    text = [c for c in partition_by or () if isinstance(df.schema[c].dataType, T.StringType)]
    return read_partitioned(spark, path, text)


def write_csv_extract(df: DataFrame, name: str, order_by=None) -> str:
    """Write a headed CSV extract (NULL as NA); returns its folder.

    Rows are sorted within each output file only: a global order would add a
    sampling pass and a range shuffle for what is presentation.
    """
    path = extract_location(df.sparkSession, name)
    out = df.sortWithinPartitions(*order_by) if order_by else df
    out.write.mode("overwrite").option("header", True).option("nullValue", NULL_TEXT).csv(path)
    return path


def read_csv_extract(spark: SparkSession, name: str, schema) -> DataFrame:
    """Read an extract back with an explicit schema (NA read as NULL)."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", NULL_TEXT)
            .csv(extract_location(spark, name)))
