"""Utilities for running this package's Python code on Spark executors."""

import ctypes
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import orderline
from orderline.session import parallelism
from orderline.sources import storage
from orderline.workspace import create_scratch_dir

SLICE_BYTES = 4 << 20

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to executors via shared storage, once per application."""
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_app_ids:
        return
    package_dir = Path(orderline.__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    file_system, zip_path = storage.resolve_path(
        spark, f"{create_scratch_dir(spark, 'code')}/orderline.zip"
    )
    stream = file_system.create(zip_path)
    try:
        stream.write(archive.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.resolvePath(zip_path).toString())
    _shipped_app_ids.add(app_id)


def release_memory() -> None:
    """Return freed memory to the OS, since allocators retain it and workers are reused."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame whose input files are small and too few to use all cores."""
    spark = df.sparkSession
    if not 0 < len(df._jdf.inputFiles()) < spark.sparkContext.defaultParallelism / 2:
        return df
    all_files_small = all(
        storage.file_size(spark, file) <= 128 << 20 for file in df.inputFiles()
    )
    return df.repartition(parallelism(spark)) if all_files_small else df


def iter_slice_bounds(texts: pa.Array, n_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) row ranges of about ``n_bytes`` of text. A text is never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // n_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(texts)])


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to a few megabytes of ``text`` at a time to bound task memory usage."""
    ship_package(docs.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            for start, stop in iter_slice_bounds(batch["text"], SLICE_BYTES):
                yield from func(batch[start:stop])
        release_memory()

    return docs.mapInArrow(process_partition, schema)
