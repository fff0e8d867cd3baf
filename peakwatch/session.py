"""Spark session helpers.

Jobs read the shared checkpoint folder from the session
(``spark.checkpoint.dir``).  Only a local session without one configured gets
a private scratch folder, so tests and laptop runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def build_session(master: str = "local[*]", app_name: str = "peakwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the library relies on (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Naive timestamps mean UTC; calendar functions must agree with that."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When it
    is unset and the session is local, a private scratch folder is created
    once per session and registered as the checkpoint dir.  A cluster session
    without one is an error: executors need a folder they all see.
    """
    sc = spark.sparkContext
    # The configured folder itself: the context's own is a new folder below it in every session.
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="peakwatch-")
    sc.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def spread(df: DataFrame, *by: str) -> DataFrame:
    """``df`` dealt by ``by`` to as many partitions as shuffles have, for few rows with much work each.

    Spark joins small partitions into one task, whatever is done with their
    rows; it leaves a number of partitions that is asked for.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where a result is reused several times or sits behind an expensive
    Python stage: the reliable checkpoint survives lost executors and stops
    recomputation of the plan below it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder below the shared checkpoint folder and read it back.

    Like a checkpoint it outlives lost executors, but it is compressed and can
    be read by column.  Results refer to the files, so these stay until the
    checkpoint folder is cleared.
    """
    path = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
