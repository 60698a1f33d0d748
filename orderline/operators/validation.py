"""CSV validation rules, markers that record the results, and folder readiness checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    format_string,
    length,
    lit,
    max_by,
    size,
    struct,
    trunc,
    when,
    zeroifnull,
)

from orderline.functions import csv_text, object_keys
from orderline.functions.dates import month_label
from orderline.functions.object_keys import LANDING, Convention
from orderline.operators.rows import with_columns_evaluated_once
from orderline.operators.uploads import DROP, watched_drops, with_text
from orderline.schemas import DAY_MARKER_SCHEMA, MARKER_SCHEMA, REQUIRED_COLUMNS

# Marker messages. Downstream consumers match on these exact strings.
NOT_UTF8 = "Decode error: expected UTF-8 CSV"
NO_DATA = "No data rows found"
MISSING_COLUMNS = "Missing columns: ['%s']"
VALIDATED = "Validated %d rows"
NO_SUCH_KEY = "S3 error: no such key"


def _find_missing_columns() -> Column:
    return csv_text.find_missing_columns("header", REQUIRED_COLUMNS)


def _with_validation_result(files_df: DataFrame) -> DataFrame:
    """Add ``ok`` and ``message`` based on ``is_utf8``, ``n_records`` and ``header``."""
    missing_columns = _find_missing_columns()
    error_message = (
        when(~col("is_utf8"), NOT_UTF8)
        .when(col("n_records") == 0, NO_DATA)
        .when(
            size(missing_columns) > 0,
            format_string(MISSING_COLUMNS, array_join(missing_columns, "', '")),
        )
    )
    message = coalesce(error_message, format_string(VALIDATED, "n_records"))
    return files_df.withColumns({"ok": error_message.isNull(), "message": message})


def validate_drops(drops_df: DataFrame, convention: Convention = LANDING) -> DataFrame:
    """Return uploads matching the convention, with their text, header and validation result."""
    files_df = with_text(watched_drops(drops_df, convention))
    counted_df = with_columns_evaluated_once(
        files_df, {"n_records": csv_text.count_data_records("text")}
    )
    return _with_validation_result(
        counted_df.withColumn("is_utf8", col("text").isNotNull())
    )


def judge_drops(drops_df: DataFrame, convention: Convention = LANDING) -> DataFrame:
    """Return a validation result for each upload matching the convention, ignoring the rest.

    Each file is validated in the task that reads it, so only the small result rows are shuffled.
    """
    results_df = validate_drops(drops_df, convention).withColumn(
        "size_bytes", length("body").cast("long")
    )
    return results_df.drop("bucket", "body", "text", "header", "is_utf8")


def latest_validation_result() -> Column:
    """Return an aggregate expression for a group's ``latest`` drop and its validation result."""
    result = struct(*DROP, "size_bytes", "ok", "message", "n_records")
    return max_by(result, struct("dropped_at", "drop_id", "object_key")).alias("latest")


def build_folder_markers(results_df: DataFrame) -> DataFrame:
    """Build one marker per folder from its latest drop. Supports streaming DataFrames."""
    return (
        results_df.groupBy("folder")
        .agg(latest_validation_result(), count("drop_id").alias("n_files"))
        .select("*", "latest.*", object_keys.folder_date("folder").alias("dt"))
        .withColumn("week", trunc("dt", "week"))
        .select(*MARKER_SCHEMA.names)
    )


def day_markers(days_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Build one marker per ``dt`` in ``days_df``.

    A day's files are validated together, so a bad encoding or header in any file fails the day.
    """
    folders_df = (
        days_df.join(files_df, "dt", "left")
        .groupBy("dt")
        .agg(
            bool_and("is_utf8").alias("is_utf8"),
            max_by("header", size(_find_missing_columns())).alias("header"),
            zeroifnull(F.sum("n_records")).alias("n_records"),
            count("file").alias("n_files"),
        )
    )
    key_columns = {"folder": concat(lit("dt="), "dt"), "ym": month_label("dt")}
    return (
        _with_validation_result(folders_df)
        .withColumns(key_columns)
        .select(*DAY_MARKER_SCHEMA.names)
    )


def check_folder_readiness(results_df: DataFrame) -> DataFrame:
    """Flag folders that are ready for curation, and those whose earlier success is now stale."""
    latest_ok = col("latest.ok")
    return (
        results_df.groupBy("folder", "dt")
        .agg(latest_validation_result(), bool_or("ok").alias("ever_ok"))
        .select(
            "folder",
            "dt",
            "latest.drop_id",
            (col("dt").isNotNull() & latest_ok).alias("ready"),
            (col("ever_ok") & ~latest_ok).alias("stale_ok"),
        )
    )
