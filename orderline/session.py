"""Spark session setup and configuration overrides scoped to a single step."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Per-task input limits for steps that hold full rows in memory. Deserialized order lines take
# about 30 times as much space as they do in Parquet.
SCAN_BYTES = 16 << 20
ROWS_PER_TASK = 1_000_000

# Adaptive query execution (AQE) splits join partitions that are skewed by a hot key.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
if sys.platform == "linux":
    # Hadoop spawns a process for every local file it writes; vfork reduces that overhead.
    SESSION_SETTINGS["spark.driver.defaultJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=vfork"
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("orderline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [
        key for key, value in settings.items() if previous_settings[key] != value
    ]
    try:
        for key in changed_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in changed_keys:
            if previous_settings[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_settings[key])


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to saturate the cluster.

    A cluster may still be scaling up, so the shuffle partition count is used as a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def estimate_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return a task count that saturates the cluster and averages at most ``max_per_task`` each."""
    return max(parallelism(spark), -(-total_size // max_per_task))


def get_small_split_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap splits at ``SCAN_BYTES`` without reducing small files per task."""
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = sql_conf.filesMaxPartitionBytes()
    open_cost = sql_conf.filesOpenCostInBytes()
    if split_bytes <= SCAN_BYTES:
        return {}
    return {
        "spark.sql.files.maxPartitionBytes": str(SCAN_BYTES),
        "spark.sql.files.openCostInBytes": str(open_cost * SCAN_BYTES // split_bytes),
    }


@contextmanager
def small_tasks(spark: SparkSession, n_rows: int) -> Iterator[None]:
    """Size splits and shuffle partitions for a ``with`` block that groups ``n_rows`` full rows."""
    n_tasks = estimate_task_count(spark, n_rows, ROWS_PER_TASK)
    with scoped_settings(
        spark, {**get_small_split_settings(spark), SHUFFLE_PARTITIONS: str(n_tasks)}
    ):
        yield
