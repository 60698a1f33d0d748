"""File listings as DataFrames, for landing folder uploads and staged files."""

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    parse_url,
    pmod,
    regexp_extract,
    replace,
    shiftleft,
    substr,
    substring,
    substring_index,
    timestamp_millis,
    url_decode,
    xxhash64,
    zeroifnull,
)

from orderline.functions import object_keys
from orderline.functions.dates import iso_date, to_utc_ntz
from orderline.functions.object_keys import LANDING, Convention
from orderline.schemas import BINARY, INSTANT, LONG, RAW_DROPS_SCHEMA, TEXT, struct_of
from orderline.session import scoped_settings
from orderline.sources import mounted, storage
from orderline.sources.partitioned import get_partition_values
from orderline.sources.tables import empty_table
from orderline.workspace import materialize

FILES_PER_BATCH = 100_000

_BINARY_FILE_SCHEMA = struct_of(
    path=TEXT, modificationTime=INSTANT, length=LONG, content=BINARY
)
_FILE_STATUS_SCHEMA = pa.schema(
    {"uri": pa.string(), "length": pa.int64(), "milliseconds": pa.int64()}
)
_HASH_BITS = 36
_NO_LISTING_CACHE_SETTINGS = {"spark.sql.hive.filesourcePartitionFileCacheSize": "0"}


def _binary_file_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true")


def _with_uri(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumn("uri", col("_metadata.file_path"))


def _normalize_file_metadata(files_df: DataFrame, root: str) -> DataFrame:
    """Derive ``key``, relative to ``root``, from the encoded ``uri`` and normalize column names."""
    file_system, root_path = storage.resolve_path(files_df.sparkSession, root)
    prefix = file_system.makeQualified(root_path).toUri().getPath().rstrip("/") + "/"
    escaped_path = replace(parse_url("uri", lit("PATH")), lit("+"), lit("%2B"))
    return files_df.select(
        "uri",
        substr(url_decode(escaped_path), lit(len(prefix) + 1)).alias("key"),
        col("length").alias("size_bytes"),
        to_utc_ntz("modificationTime").alias("modified_at"),
        col("content").alias("body"),
    )


def _iter_batches(items: Iterable) -> Iterator[list]:
    items = iter(items)
    while batch := list(islice(items, FILES_PER_BATCH)):
        yield batch


def _iter_paths(files_df: DataFrame) -> Iterator[str]:
    """Iterate over the paths of a small set of files, collecting one partition at a time."""
    return (unquote(row.uri) for row in files_df.select("uri").toLocalIterator())


def _statuses_to_df(spark: SparkSession, statuses: Iterable[JavaObject]) -> DataFrame:
    """Convert Hadoop file statuses to a scan-compatible DataFrame, for files that scans skip."""
    rows = (
        {
            "uri": status.getPath().toUri().toString(),
            "length": status.getLen(),
            "milliseconds": status.getModificationTime(),
        }
        for status in statuses
        if status.isFile()
    )
    arrow_tables = [
        pa.Table.from_pylist(batch, _FILE_STATUS_SCHEMA)
        for batch in _iter_batches(rows)
    ]
    df = spark.createDataFrame(
        pa.concat_tables([_FILE_STATUS_SCHEMA.empty_table(), *arrow_tables])
    )
    scan_columns = {
        "modificationTime": timestamp_millis("milliseconds"),
        "content": lit(b""),
    }
    return df.withColumns(scan_columns)


def _list_empty_files(scan_df: DataFrame) -> DataFrame:
    """List the zero-byte files that a scan skips. Only their paths are collected from the JVM."""
    spark = scan_df.sparkSession
    jvm = scan_df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    input_files_ds = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    scanned_paths_df = scan_df.select(col("_metadata.file_path").alias("shown"))
    path_matches = parse_url("uri", lit("PATH")) == parse_url("shown", lit("PATH"))
    skipped_df = (
        DataFrame(input_files_ds.toDF(), spark)
        .toDF("uri")
        .join(scanned_paths_df, path_matches, "left_anti")
    )
    return _statuses_to_df(
        spark, (storage.status(spark, path) for path in _iter_paths(skipped_df))
    )


def _scan_files(spark: SparkSession, root: str, pattern: str = "") -> DataFrame:
    """Return one row per file with ``key``, ``size_bytes``, ``modified_at`` and ``body``.

    Keys are relative to ``root``. File contents are read only if the caller selects ``body``.
    Spark ignores names that start with ``_`` or ``.``.
    """
    scan_df = storage.load(spark, _binary_file_reader(spark), root + pattern)
    return _normalize_file_metadata(_with_uri(scan_df), root).union(
        _normalize_file_metadata(_list_empty_files(scan_df), root)
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def _iter_batch_globs(
    file_system: JavaObject, folder: JavaObject, pattern: str = ""
) -> Iterator[str]:
    """Yield globs that cover a directory tree, each matching at most ``FILES_PER_BATCH`` files."""
    names, n_files = [], 0
    for child in file_system.listStatus(folder):
        path = child.getPath()
        if re.search(mounted.HIDDEN_NAME, name := path.getName()):
            continue
        n_child_files = file_system.getContentSummary(path).getFileCount()
        if n_child_files > FILES_PER_BATCH:
            yield from _iter_batch_globs(
                file_system, path, f"{pattern}/{_escape_glob(name)}"
            )
            continue
        if n_files + n_child_files > FILES_PER_BATCH:
            yield f"{pattern}/{{{','.join(names)}}}"
            names, n_files = [], 0
        names.append(_escape_glob(name))
        n_files += n_child_files
    if names:
        yield f"{pattern}/{{{','.join(names)}}}"


def _read_file_tree(spark: SparkSession, root: str, predicate: Column) -> DataFrame:
    """Read ``key``, ``modified_at`` and ``body`` for matching files in a tree of any size.

    Executors traverse mounted file systems directly. Other stores require a Spark scan, which
    holds the full listing in one process, so large trees are materialized in batches.
    """
    if path := mounted.local_path(spark, root):
        files_df = mounted.read_files(
            path, mounted.list_files(spark, path).filter(predicate)
        )
        return files_df.withColumn(
            "modified_at", to_utc_ntz(timestamp_millis("milliseconds"))
        )
    file_system, root_path = storage.resolve_path(spark, root)
    is_directory = file_system.isDirectory(root_path)
    if (
        not is_directory
        or file_system.getContentSummary(root_path).getFileCount() <= FILES_PER_BATCH
    ):
        return _scan_files(spark, root).filter(predicate)
    with scoped_settings(spark, _NO_LISTING_CACHE_SETTINGS):
        batch_dfs = [
            materialize(_scan_files(spark, root, pattern).filter(predicate))
            for pattern in _iter_batch_globs(file_system, root_path)
        ]
    return reduce(
        DataFrame.union,
        batch_dfs,
        _normalize_file_metadata(_statuses_to_df(spark, []), root),
    )


def _to_drops(files_df: DataFrame, bucket: str) -> DataFrame:
    file_hash = pmod(xxhash64("key", "modified_at", "body"), lit(1 << _HASH_BITS))
    date_key = zeroifnull(object_keys.file_date_key("key")).cast("long")
    return files_df.select(
        (shiftleft(date_key, _HASH_BITS) + file_hash).alias("drop_id"),
        lit(bucket).alias("bucket"),
        col("key").alias("object_key"),
        col("modified_at").alias("dropped_at"),
        "body",
    )


def read_uploads(
    spark: SparkSession,
    root: str,
    bucket: str = LANDING.bucket,
    only: Convention | None = None,
) -> DataFrame:
    """Read the files under a landing folder, including empty ones, in the ``raw_drops`` schema.

    The high bits of ``drop_id`` hold the digits of the file name, so the greatest name wins when
    files in a folder have the same timestamp. The low bits hash the key, timestamp and content, so
    an overwritten file is a new drop even if its size and timestamp are unchanged. If ``only`` is
    given, files that do not follow that naming convention are excluded.
    """
    return _to_drops(
        _read_file_tree(spark, root, only.well_formed("key") if only else lit(True)),
        bucket,
    )


def fetch_uploads(
    root: str, keys_df: DataFrame, bucket: str = LANDING.bucket
) -> DataFrame:
    """Like :func:`read_uploads`, but only for the given well-formed ``object_key`` values.

    Lists only the date partitions of those keys and opens only the matching files.
    """
    spark = keys_df.sparkSession
    dates_df = keys_df.select(
        substring(object_keys.folder("object_key"), -10, 10).alias("dt")
    )
    pattern = storage.build_partition_glob("/*", "dt", get_partition_values(dates_df))
    if not storage.exists(spark, root + pattern):
        return empty_table(spark, RAW_DROPS_SCHEMA)
    key_matches = col("key") == col("object_key")
    matched_df = _scan_files(spark, root, pattern).join(
        keys_df, key_matches, "left_semi"
    )
    paths = map(_escape_glob, _iter_paths(matched_df))
    batch_dfs = [
        _normalize_file_metadata(
            _with_uri(_binary_file_reader(spark).load(batch)), root
        )
        for batch in _iter_batches(paths)
    ]
    return _to_drops(
        reduce(DataFrame.union, batch_dfs, matched_df.filter("size_bytes = 0")), bucket
    )


def watch_uploads(
    spark: SparkSession, root: str, bucket: str = LANDING.bucket
) -> DataFrame:
    """Stream new files from a landing folder, in the same schema as :func:`read_uploads`.

    The file stream source processes each path once and skips empty files. To detect empty or
    overwritten files on arrival, consume the store's event notifications instead.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    stream_df = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    ).load(root)
    return _to_drops(_normalize_file_metadata(_with_uri(stream_df), root), bucket)


def list_stage(spark: SparkSession, root: str) -> DataFrame:
    """List name, size and mtime of all files in a stage's date partitions, even hidden ones."""
    hidden_statuses = storage.glob_statuses(spark, root + "/dt=*/{[._]*,*._COPYING_}")
    files_df = _scan_files(spark, root).union(
        _normalize_file_metadata(_statuses_to_df(spark, hidden_statuses), root)
    )
    return (
        files_df.drop("uri", "body")
        .distinct()
        .select(
            iso_date(regexp_extract("key", r"\Adt=([^/]*)/", 1)).alias("dt"),
            substring_index("key", "/", -1).alias("file_name"),
            "size_bytes",
            "modified_at",
        )
    )
