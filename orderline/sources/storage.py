"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from orderline.session import parallelism, scoped_settings

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if the path is a directory or does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    return (
        file_system.getFileStatus(hadoop_path).getLen()
        if file_system.isFile(hadoop_path)
        else 0
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern. Intended for a small number of matches."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def status(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop ``FileStatus`` of a file."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path)


def glob_statuses(spark: SparkSession, pattern: str) -> Iterator[JavaObject]:
    """Return the Hadoop ``FileStatus`` of every glob match, including local checksum files."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    if file_system.getUri().getScheme() == "file":
        file_system = file_system.getRawFileSystem()
    return iter(file_system.globStatus(hadoop_path) or [])


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a control file in a single file system operation."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small control file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = resolve_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, f"{path}.draft", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def folder_until_success(spark: SparkSession, parent_dir: str) -> Iterator[str]:
    """Create a directory that is deleted if the ``with`` block succeeds and kept if it fails."""
    temp_dir = f"{parent_dir}/{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    yield temp_dir
    file_system.delete(hadoop_path, True)


def build_partition_glob(
    root: str, column: str, values: Iterable[object] | None = None
) -> str:
    """Build a glob pattern for the given partitions of a table, or for all of them by default."""
    if values is None:
        return f"{root}/{column}=*"
    names = [NULL_PARTITION if value is None else str(value) for value in values]
    for name in names:
        if not re.fullmatch(r"[\w+-]+", name):
            raise ValueError(f"Not a partition value: {name!r}")
    return f"{root}/{column}={{{','.join(names)}}}"


def load(spark: SparkSession, reader: DataFrameReader, pattern: str) -> DataFrame:
    """Load the matching paths, listing them with one task per core instead of one per directory."""
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }
    if pattern.endswith(("*", "}")):
        # Otherwise Spark looks for file sink metadata under the glob and warns it is not a directory.
        settings["spark.sql.streaming.fileStreamSink.ignoreMetadata"] = "true"
    with scoped_settings(spark, settings):
        return reader.load(pattern)
