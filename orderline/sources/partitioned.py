"""Hive-style partitioned tables, usually partitioned by day.

A partition is identified by its value as a string (``"2015-01-04"``), or ``None`` for the null
partition. Partition lists are small: they have one entry per directory, not per row.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
)
from pyspark.sql.types import DateType, StructType

from orderline.operators.joins import join_lookup
from orderline.schedule import Day, among, get_months
from orderline.session import (
    SKEW_SETTINGS,
    parallelism,
    scoped_settings,
    get_small_split_settings,
)
from orderline.sources import storage
from orderline.sources.tables import create_counts_df, empty_table
from orderline.workspace import materialize, release_materialized

Partition = str | None
PartitionSizes = Mapping[Partition, int]

# Partitions are never split below SMALL_FILE_ROWS and always split above LARGE_FILE_ROWS.
SMALL_FILE_ROWS = 1_000_000
LARGE_FILE_ROWS = 10_000_000

# Exceeds the number of days in a typical write, so each day gets its own shuffle partition.
# Above this count, Spark no longer tracks exact shuffle partition sizes.
_WRITE_SHUFFLE_PARTITIONS = 2000
_shuffle_keys: list[int] = []

# A map task feeding a write buffers its rows in memory: about 500 MB for this many order lines.
LARGE_SPLIT_ROWS = 2_000_000

# Up to this many shuffle partitions, Spark streams a task's rows to disk without buffering them.
_STREAMED_SHUFFLE_PARTITIONS = 200

# The JSON writer truncates timestamps to milliseconds by default.
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Avoid coalescing tiny partitions into a single task, because writing many small daily
# partitions is dominated by file open and close overhead.
WRITE_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


class RowCountMismatchError(RuntimeError):
    """Raised when row counts differ between two steps that must preserve them."""


def get_partition_values(rows: DataFrame, partition_col: str = "dt") -> list[Partition]:
    """Return the sorted, distinct partition values in ``rows``."""
    values_df = (
        rows.select(partition_col).distinct().select(col(partition_col).cast("string"))
    )
    return sorted((row[0] for row in values_df.collect()), key=str)


def get_partition_sizes(rows: DataFrame, partition_col: str = "dt") -> PartitionSizes:
    """Return the row count of each partition."""
    counts_df = rows.groupBy(partition_col).count()
    return dict(counts_df.select(col(partition_col).cast("string"), "count").collect())


def require_partition_sizes(
    rows: DataFrame, expected: PartitionSizes, partition_col: str = "dt"
) -> None:
    """Raise unless the partitions and row counts of ``rows`` match ``expected`` exactly."""
    actual = get_partition_sizes(rows, partition_col)
    mismatches = {
        value: (actual.get(value, 0), expected.get(value, 0))
        for value in sorted({*actual, *expected}, key=str)
        if actual.get(value) != expected.get(value)
    }
    if mismatches:
        raise RowCountMismatchError(
            f"Rows found and expected differ by {partition_col}: {mismatches}"
        )


def _get_shuffle_key(spark: SparkSession, day: str) -> Column:
    """Return a per-day key such that nearby days hash to different shuffle partitions."""
    if not _shuffle_keys:
        partition_id = pmod(F.hash("id"), lit(_WRITE_SHUFFLE_PARTITIONS))
        keys = (
            spark.range(0, 16 * _WRITE_SHUFFLE_PARTITIONS, 1, 1)
            .groupBy(partition_id)
            .agg(F.min("id").alias("key"))
        )
        _shuffle_keys[:] = sorted(keys.toArrow()["key"].to_pylist())
    keys = from_json(lit(json.dumps(_shuffle_keys)), "array<long>")
    return get(keys, pmod(unix_date(day), lit(_WRITE_SHUFFLE_PARTITIONS)))


def rebalanced(rows: DataFrame, partition_col: str = "dt") -> DataFrame:
    """Co-locate each partition's rows, splitting partitions that exceed Spark's advisory size.

    Spark splits shuffle partitions, not column values. Each day gets its own shuffle partition so
    that a small day is not fragmented into many files along with a large one.
    """
    is_date = rows.schema[partition_col].dataType == DateType()
    shuffle_key = (
        _get_shuffle_key(rows.sparkSession, partition_col)
        if is_date
        else col(partition_col)
    )
    return (
        rows.withColumn("_slot", shuffle_key)
        .hint("rebalance", _WRITE_SHUFFLE_PARTITIONS, "_slot")
        .drop("_slot")
    )


def repartition_if_oversized(rows: DataFrame, max_task_rows: int) -> DataFrame:
    """Rebalance ``rows`` to Spark's advisory size if a task could exceed ``LARGE_SPLIT_ROWS``.

    Rows are hashed on all columns, so the partitioning is deterministic across task retries.
    """
    if max_task_rows <= LARGE_SPLIT_ROWS:
        return rows
    return rows.hint("rebalance", _STREAMED_SHUFFLE_PARTITIONS, *rows.columns)


def ensure_small_splits(rows: DataFrame) -> DataFrame:
    """Ensure stored ``rows`` feed a write from small tasks, regardless of their file layout.

    A task reads at least one Parquet row group, which can hold over ten million lines. Rows are
    counted per split first, which should be cheap, so that only large splits trigger a shuffle.
    """
    with scoped_settings(
        rows.sparkSession, get_small_split_settings(rows.sparkSession)
    ):
        max_split_rows = (
            rows.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
    return repartition_if_oversized(rows, max_split_rows or 0)


def repartition_by_size(
    rows: DataFrame, sizes: PartitionSizes, partition_col: str = "dt"
) -> DataFrame:
    """Like :func:`rebalanced`, but use known ``sizes`` so that small partitions are never split.

    Large partitions are salted with the input split ID. This is stable across task retries and,
    unlike a row hash, also distributes duplicate rows.
    """
    spark = rows.sparkSession
    n_rows = sum(sizes.values())
    n_tasks = max(parallelism(spark), math.ceil(n_rows / LARGE_FILE_ROWS))
    row_limit = max(n_rows / n_tasks, SMALL_FILE_ROWS)
    salt_counts = {
        value: math.ceil(size / row_limit)
        for value, size in sizes.items()
        if size > row_limit
    }
    if not salt_counts:
        return rows.repartition(n_tasks, partition_col)
    salt_counts_df = broadcast(
        create_counts_df(spark, salt_counts, "_value", "_shares")
    )
    return (
        rows.withColumn("_split", spark_partition_id())
        .join(
            salt_counts_df,
            col(partition_col).cast("string").eqNullSafe(col("_value")),
            "left",
        )
        .repartition(2 * n_tasks, partition_col, col("_split") % col("_shares"))
        .select(*rows.columns)
    )


def write_partitions(
    rows: DataFrame,
    path: str,
    partition_col: str,
    *,
    file_format: str = "parquet",
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    rebalance: bool = True,
) -> list[Partition]:
    """Write one file per partition, or several for a large one; return the partitions written.

    Dynamic overwrite replaces only the partitions present in ``rows``, and only after every task
    has succeeded. Pass ``rebalance=False`` to skip the shuffle if ``rows`` is already partitioned.
    """
    observation = Observation()
    values = collect_set(partition_col).cast("array<string>").alias("values")
    has_null = bool_or(col(partition_col).isNull()).alias("has_null")
    options = {
        "partitionOverwriteMode": "dynamic",
        **_FORMAT_OPTIONS,
        **(options or {}),
    }
    # Keep splits small: with this many shuffle partitions, a map task sorts all its rows in memory.
    scan_settings = get_small_split_settings(rows.sparkSession) if rebalance else {}
    with scoped_settings(rows.sparkSession, {**WRITE_SETTINGS, **scan_settings}):
        output_df = rebalanced(rows, partition_col) if rebalance else rows
        writer = output_df.observe(observation, values, has_null).write.options(
            **options
        )
        writer.save(path, format=file_format, mode=mode, partitionBy=partition_col)
    metrics = observation.get
    return sorted(metrics["values"]) + ([None] if metrics["has_null"] else [])


@dataclass(frozen=True)
class PartitionedTable:
    """A table of ``column=value`` partitions with an explicit schema. Assumes a single writer."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str = "dt"
    file_format: str = "parquet"

    def holds(self, partitions: Iterable[object] | None = None) -> bool:
        """Return whether a directory exists for any of ``partitions`` (default: any partition)."""
        return storage.exists(self.spark, self._pattern(partitions))

    def read(self, partitions: Sequence[object] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing any other directories.

        Only data files are read; markers, checksums and incomplete files are skipped.
        """
        if not self.holds(partitions):
            return empty_table(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .options(basePath=self.path, pathGlobFilter=f"*.{self.file_format}")
        )
        source_path = self.path if partitions is None else self._pattern(partitions)
        return self._conform(storage.load(self.spark, reader, source_path))

    def read_days(self, days: Sequence[Day]) -> DataFrame:
        """Read the rows whose ``dt`` is in ``days`` from a table partitioned by month."""
        return self.read(get_months(days)).filter(among(days))

    def create(self, rows: DataFrame) -> list[Partition]:
        """Create the table from ``rows``, overwriting any existing table."""
        return self._write(rows, options={"partitionOverwriteMode": "static"})

    def append(self, rows: DataFrame, *, rebalance: bool = True) -> list[Partition]:
        """Append ``rows`` as new files, leaving existing files untouched."""
        self.recover()
        return self._write(rows, mode="append", rebalance=rebalance)

    def replace(self, rows: DataFrame, *, rebalance: bool = True) -> list[Partition]:
        """Overwrite the partitions present in ``rows``, which must come from another table.

        A failed write leaves all partitions unchanged, and empty input is a no-op.
        """
        self.recover()
        return self._write(rows, rebalance=rebalance)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> list[Partition]:
        """Upsert ``rows`` by ``keys``. The input must have one row per key.

        Only partitions with a matching key are rewritten; the others are appended to. A key must
        always map to the same partition. The operation is idempotent.
        """
        self.recover()
        if not self.holds():
            return self._write(rows)
        updates_df = materialize(self._conform(rows))
        partitions = get_partition_values(updates_df, self.column)
        matched_df = join_lookup(
            self.read(partitions), updates_df.select(*keys), keys, "left_semi"
        )
        matched_partitions = get_partition_values(matched_df, self.column)
        partition_name = coalesce(
            col(self.column).cast("string"), lit(storage.NULL_PARTITION)
        )
        needs_rewrite = partition_name.isin(
            [value or storage.NULL_PARTITION for value in matched_partitions]
        )

        def merge(existing_df: DataFrame) -> DataFrame:
            unmatched_df = join_lookup(
                existing_df, updates_df.select(*keys), keys, "left_anti"
            )
            return unmatched_df.union(updates_df.filter(needs_rewrite))

        self.rewrite(matched_partitions, merge)
        if matched_partitions != partitions:
            self._write(updates_df.filter(~needs_rewrite), mode="append")
        release_materialized(updates_df)
        return partitions

    def rewrite(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
        expected_sizes: PartitionSizes | None = None,
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows.

        Overwriting destroys the source rows, so the result is first staged under ``_pending`` and
        validated against ``expected_sizes``. If the job fails before that, the table is unchanged.
        If it fails later, :meth:`recover` completes the rewrite.
        """
        self.recover()
        if not partitions:
            return
        transformed_df = self._conform(transform(self.read(partitions)))
        if not self.holds(partitions):
            self._write(transformed_df)
            return
        with storage.folder_until_success(
            self.spark, f"{self.path}/_pending"
        ) as pending_dir:
            with scoped_settings(transformed_df.sparkSession, SKEW_SETTINGS):
                # Cap file size: these files feed the next write, and row groups are not splittable.
                writer = transformed_df.write.option(
                    "maxRecordsPerFile", LARGE_SPLIT_ROWS
                )
                writer.parquet(f"{pending_dir}/rows")
            if expected_sizes is not None:
                require_partition_sizes(
                    self._pending_rows(pending_dir), expected_sizes, self.column
                )
            storage.write_text(
                self.spark, f"{pending_dir}/ready", json.dumps(list(partitions))
            )
            self._publish(pending_dir, partitions, expected_sizes)

    def recover(self) -> None:
        """Complete a :meth:`replace` or :meth:`rewrite` that was interrupted during its commit.

        Spark writes new partitions to a staging directory and then moves them into place one at a
        time. Any partitions left there by a failed application are written again.
        """
        for success_marker in storage.glob(
            self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"
        ):
            self._write(
                replace(self, path=success_marker.removesuffix("/_SUCCESS")).read()
            )
            storage.rename(self.spark, success_marker, f"{success_marker}.recovered")
        for ready_marker in storage.glob(self.spark, f"{self.path}/_pending/*/ready"):
            partitions = json.loads(storage.read_text(self.spark, ready_marker))
            self._publish(ready_marker.removesuffix("/ready"), partitions, None)

    def _publish(
        self,
        pending_dir: str,
        partitions: Sequence[Partition],
        sizes: PartitionSizes | None,
    ) -> None:
        rows = self._pending_rows(pending_dir)
        if sizes is not None:
            rows = repartition_by_size(rows, sizes, self.column)
        written_partitions = self._write(rows, rebalance=sizes is None)
        for value in set(partitions) - set(written_partitions):
            self._clear(value)
        storage.rename(self.spark, f"{pending_dir}/ready", f"{pending_dir}/published")

    def _clear(self, partition: Partition) -> None:
        for partition_dir in storage.glob(self.spark, self._pattern([partition])):
            empty_df = empty_table(self.spark, self.schema).drop(self.column)
            empty_df.write.save(
                partition_dir, format=self.file_format, mode="overwrite"
            )

    def _pending_rows(self, pending_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{pending_dir}/rows")

    def _pattern(self, partitions: Iterable[object] | None) -> str:
        return storage.build_partition_glob(self.path, self.column, partitions)

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.schema.names)

    def _write(self, rows: DataFrame, **kwargs: object) -> list[Partition]:
        rows = self._conform(rows)
        return write_partitions(
            rows, self.path, self.column, file_format=self.file_format, **kwargs
        )
