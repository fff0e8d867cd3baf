"""Shared pieces of the refresh streams: sources, batch store, partition replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.sources.outputs import output_root, read_partitioned


def stream_glob(path: str) -> str:
    """A glob that the file stream source accepts for a landed file or folder."""
    path = path.rstrip("/")
    return path[:-1] + f"[{path[-1]}]"


def stream_dir(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/monthly-streams/{name}"


def store_batch(batch: DataFrame, batch_id: int, store_path: str, partition_cols=()) -> None:
    """Write a micro-batch under its id; a replay of the same id replaces it.

    The store is partitioned by ``partition_cols`` first, so a refresh that
    needs a few keys reads only their folders, not the whole history.
    """
    (batch.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").parquet(store_path))


def replace_key_partitions(df: DataFrame, path: str, keys) -> None:
    """Replace the partitions of ``df``'s keys in the table at ``path``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*keys).parquet(path))


def run_until_drained(source: DataFrame, handler, checkpoint: str):
    query = (source.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def with_placeholders(df: DataFrame, keys_df: DataFrame, keys) -> DataFrame:
    """Adds one all-NULL row per key so that its partition is replaced even when ``df`` has none.

    Readers drop rows whose time column is NULL.
    """
    filler = keys_df.select(*keys)
    for field in df.schema.fields:
        if field.name not in keys:
            filler = filler.withColumn(field.name, F.lit(None).cast(field.dataType))
    return df.unionByName(filler.select(*df.columns))


def read_touched(spark: SparkSession, store_path: str, touched: DataFrame, cols) -> DataFrame:
    """Rows of the store whose partition columns ``cols`` match a touched key; NULL matches NULL.

    The join is on partition columns, so Spark can prune the folders of other keys while it runs.
    """
    store = read_partitioned(spark, store_path, list(cols))
    keys = touched.select(*[F.col(c).alias(f"touched_{c}") for c in cols]).distinct()
    same = F.lit(True)
    for c in cols:
        same = same & store[c].eqNullSafe(F.col(f"touched_{c}"))
    return store.join(keys, same, "left_semi")
