"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import math
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_materialized: weakref.WeakSet[DataFrame] = weakref.WeakSet()


def build_session(
    app_name: str = "zonetag", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. The jobs also run without them."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (settings or {}))
        .getOrCreate()
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, which is ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="zonetag-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path on shared storage."""
    return f"{get_shared_root(spark)}/zonetag/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it survives executor loss, unless already materialized."""
    if df not in _materialized:
        get_shared_root(df.sparkSession)
        df = df.checkpoint()
        _materialized.add(df)
    return df


def materialize_with_metrics(df: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Materialize ``df`` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    columns = {f"value_{i}": expr(sql) for i, sql in enumerate(aggregates)}
    df = materialize(
        df.observe(observation, *(c.alias(name) for name, c in columns.items()))
    )
    metrics = observation.get
    return df, [metrics[name] for name in columns]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, or the default parallelism if larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def compute_task_count(
    spark: SparkSession, row_count: int, rows_per_task: float
) -> int:
    """Return the task count needed to use all cores with at most ``rows_per_task`` rows per task.

    Spark sizes tasks by compressed bytes, which is misleading when rows expand after the shuffle.
    """
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )
