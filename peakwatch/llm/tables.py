"""Intermediate tables and the batches in which their texts reach Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

from peakwatch.session import materialise

__all__ = ["bound_batches", "materialise"]

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Send texts to Python workers in batches of about ``size``, unless the session sets its own limit.

    Spark otherwise counts rows, so the memory of a batch grows with the length of its documents.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, size)
