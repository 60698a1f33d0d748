"""Audits of uploaded files that go beyond pass/fail validation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count_if,
    date_sub,
    lead,
    least,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
)

from orderline.functions import csv_text, object_keys
from orderline.functions.dates import date_key, month_label
from orderline.functions.object_keys import LANDING, Convention
from orderline.operators.calendar import explode_date_range
from orderline.operators.ordered import with_running_columns
from orderline.operators.uploads import (
    bind_lines,
    split_records,
    watched_drops,
    with_text,
)
from orderline.operators.validation import validate_drops, judge_drops
from orderline.schedule import run_deadline
from orderline.schemas import (
    LINE_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    header_name,
)
from orderline.workspace import materialize

OUTCOMES = ("on_time", "late", "failed", "missing")


def audit_names(drops: DataFrame, convention: Convention = LANDING) -> DataFrame:
    """Check every upload's bucket and object key to surface files that validation ignores."""
    valid_key = when(convention.well_formed("object_key"), col("object_key"))
    folder_date = object_keys.folder_date("key")
    status = (
        when(col("bucket") != convention.bucket, "other_bucket")
        .when(col("key").isNull(), "bad_name")
        .when(folder_date.isNull(), "bad_folder_date")
        .when(
            date_key(folder_date) != object_keys.file_date_key("key"),
            "name_date_mismatch",
        )
        .otherwise("ok")
    )
    return drops.withColumn("key", valid_key).select(
        "drop_id",
        status.alias("verdict"),
        object_keys.feed("key").alias("feed"),
        folder_date.alias("dt"),
        octet_length("body").cast("long").alias("size_bytes"),
    )


def audit_headers(drops: DataFrame, convention: Convention = LANDING) -> DataFrame:
    """List each feed's header layouts, when they were seen, and their missing and extra columns."""
    column_names = split("layout", r"\|")
    extra_columns = array_except(
        column_names, lit([header_name(name) for name in LINE_COLUMNS])
    )
    header_diffs = {
        "missing_required": csv_text.find_missing_columns(
            column_names, REQUIRED_COLUMNS
        ),
        "missing_optional": csv_text.find_missing_columns(
            column_names, OPTIONAL_COLUMNS
        ),
        "extra_columns": sort_array(extra_columns),
    }
    return (
        with_text(watched_drops(drops, convention))
        .filter(col("header").isNotNull())
        .groupBy("feed", array_join("header", "|").alias("layout"))
        .agg(
            F.count("*").alias("n_drops"),
            F.min("dropped_at").alias("first_seen"),
            F.max("dropped_at").alias("last_seen"),
        )
        .withColumns(
            {name: array_join(diff, "|") for name, diff in header_diffs.items()}
        )
    )


def ragged_records(drops: DataFrame, convention: Convention = LANDING) -> DataFrame:
    """Return records from valid files that have more or fewer ``fields`` than their header."""
    valid_drops = validate_drops(drops, convention).filter("ok")
    files = valid_drops.withColumn("n_expected", size("header"))
    return (
        split_records(files, ["drop_id", "n_expected"])
        .select(
            "drop_id",
            "record_no",
            size("fields").alias("n_fields"),
            "n_expected",
            "fields",
        )
        .filter(col("n_fields") != col("n_expected"))
    )


def diff_redrops(drops: DataFrame, convention: Convention = LANDING) -> DataFrame:
    """Count unchanged, added and removed records between consecutive valid uploads to a folder.

    A file appears in at most two comparisons, once as the newer side and once as the older.
    Only files that appear in a comparison are parsed into records.
    """
    valid_drops = materialize(judge_drops(drops, convention)).filter("ok")
    drops_with_previous = with_running_columns(
        valid_drops.select("folder", "dropped_at", "drop_id"),
        ["folder"],
        ["dropped_at", "drop_id"],
        previous={"previous_drop_id": col("drop_id")},
    )
    comparison = struct("drop_id", "previous_drop_id").alias("comparison")
    comparison_sides = materialize(
        drops_with_previous.filter(col("previous_drop_id").isNotNull()).select(
            comparison,
            posexplode(array("previous_drop_id", "drop_id")).alias(
                "is_newer", "drop_id"
            ),
        )
    )
    files = with_text(drops.join(comparison_sides, "drop_id"))
    n_unchanged = least("in_newer", "in_older")
    return (
        bind_lines(files, ["comparison", "is_newer"])
        .groupBy("comparison", *LINE_COLUMNS)
        .agg(
            F.sum("is_newer").alias("in_newer"),
            F.sum(1 - col("is_newer")).alias("in_older"),
        )
        .groupBy("comparison")
        .agg(
            F.sum(n_unchanged).alias("n_kept"),
            F.sum(col("in_newer") - n_unchanged).alias("n_added"),
            F.sum(col("in_older") - n_unchanged).alias("n_removed"),
        )
        .select("comparison.*", "n_kept", "n_added", "n_removed")
    )


def classify_wait_outcomes(validation_results: DataFrame) -> DataFrame:
    """Classify each feed and day by whether a valid file arrived by the run deadline.

    Missing days are filled in by exploding each folder's date up to the feed's next folder.
    """
    folders = validation_results.filter(col("dt").isNotNull()).groupBy(
        "feed", col("dt").alias("day")
    )
    feed_window = Window.partitionBy("feed").orderBy("day")
    has_folder = col("dt") == col("day")
    outcome = (
        when(col("first_ok_at") <= run_deadline(col("dt")), "on_time")
        .when(col("first_ok_at").isNotNull(), "late")
        .when(col("n_drops") > 0, "failed")
        .otherwise("missing")
    )
    return (
        folders.agg(
            F.count("*").alias("n_drops"),
            F.min(when(col("ok"), col("dropped_at"))).alias("first_ok_at"),
        )
        .withColumn(
            "until", coalesce(date_sub(lead("day").over(feed_window), 1), "day")
        )
        .withColumn("dt", explode_date_range(col("day"), col("until")))
        .select(
            "feed",
            "dt",
            when(has_folder, col("n_drops")).otherwise(0).alias("n_drops"),
            when(has_folder, col("first_ok_at")).alias("first_ok_at"),
        )
        .withColumn("outcome", outcome)
    )


def summarise_feed_reliability(validation_results: DataFrame) -> DataFrame:
    """Aggregate :func:`classify_wait_outcomes` by feed and month to identify unreliable feeds."""
    outcome_counts = {name: count_if(col("outcome") == name) for name in OUTCOMES}
    delay_seconds = (col("first_ok_at") - run_deadline(col("dt"))).cast("long")
    return (
        classify_wait_outcomes(validation_results)
        .groupBy("feed", month_label("dt").alias("ym"))
        .agg(
            *[count.alias(f"n_{name}") for name, count in outcome_counts.items()],
            (outcome_counts["on_time"] / F.count("*")).alias("on_time_share"),
            F.max(when(col("outcome") == "late", delay_seconds)).alias(
                "worst_delay_seconds"
            ),
        )
    )
