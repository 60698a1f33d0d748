"""Helpers for persisting intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from orderline.session import SKEW_SETTINGS, is_single_machine, scoped_settings
from orderline.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are not read again once a table is written, so they can be cleaned up.
_WRITE_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderline-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    scratch_dir = (
        f"{get_shared_dir(spark).rstrip('/')}/orderline-{purpose}-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = storage.resolve_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def write_intermediate(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet to a new directory and clean up its upstream shuffle files."""
    with scoped_settings(df.sparkSession, _WRITE_SETTINGS):
        df.write.mode("append").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it to a scratch Parquet table and return that table.

    This truncates the lineage and helps downstream joins in two ways. Spark knows the table's actual
    size, so it is broadcast only if below the broadcast threshold. Otherwise both sides of the join
    are plain shuffles, which adaptive query execution (AQE) needs to split a skewed key.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark, "step")
    write_intermediate(df, path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_tables[materialized_df] = path
    _scope.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by :func:`materialize`; ignore all others."""
    for df in dfs:
        if scratch_dir := _scratch_tables.pop(df, None):
            file_system, hadoop_path = storage.resolve_path(
                df.sparkSession, scratch_dir
            )
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release every DataFrame materialized inside the ``with`` block when the block exits."""
    token = _scope.set([])
    try:
        yield
    finally:
        release_materialized(*_scope.get())
        _scope.reset(token)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
