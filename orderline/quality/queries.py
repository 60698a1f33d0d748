"""Entry points that run the data quality checks and audits on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from orderline.operators import name_binding, repairs, staging, validation
from orderline.quality import arrivals, fact, stage, uploads
from orderline.schedule import FIRST_DAY, Day
from orderline.sources.lake import Lake
from orderline.sources.tables import read_fact, read_table, save_table


def drop_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's size and whether its bucket and object key follow the convention."""
    return uploads.audit_names(read_table(spark, data_dir, "raw_drops"))


def drop_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's header layouts with their missing and unexpected columns."""
    return uploads.audit_headers(read_table(spark, data_dir, "raw_drops"))


def drop_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ragged records from valid files. The saved review table also includes their fields."""
    ragged = uploads.ragged_records(read_table(spark, data_dir, "raw_drops"))
    return save_table(ragged, Lake.scratch(spark).path("ragged_records")).drop("fields")


def redrop_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed records for each re-uploaded file."""
    return uploads.diff_redrops(read_table(spark, data_dir, "raw_drops"))


def ready_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which upload folders are ready for curation and where an earlier success is stale."""
    return validation.check_folder_readiness(
        validation.judge_drops(read_table(spark, data_dir, "raw_drops"))
    )


def gate_wait_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per feed and day whether a valid file arrived on time, late or not at all."""
    return uploads.classify_wait_outcomes(
        validation.judge_drops(read_table(spark, data_dir, "raw_drops"))
    )


def feed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late, failed and missing days per feed and month."""
    drops = read_table(spark, data_dir, "raw_drops")
    return uploads.summarise_feed_reliability(validation.judge_drops(drops))


def late_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many later runs it takes for each month's raw partitions to be complete."""
    return arrivals.compute_arrival_completeness(
        read_table(spark, data_dir, "raw_day_lines")
    )


def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, bytes and records in each daily stage partition."""
    return stage.summarise_files(read_table(spark, data_dir, "stage_files"))


def stage_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, row count, total sales and status of every staged version."""
    return stage.build_version_history(read_table(spark, data_dir, "staged_lines"))


def stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview five rows from the latest version of each staged day."""
    return staging.preview_rows(
        staging.get_current_versions(read_table(spark, data_dir, "staged_lines"))
    )


def stage_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record or value that would abort its day's load when loading by column name."""
    return name_binding.find_load_errors(read_table(spark, data_dir, "stage_files"))


def stage_fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each staged day against the fact table at row level."""
    return stage.reconcile(
        read_table(spark, data_dir, "staged_lines"), read_fact(spark, data_dir)
    )


def dq_partitions(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = FIRST_DAY,
    last_day: Day | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check whether each scheduled day has rows; ``strict`` raises on an empty day."""
    return fact.check_days(
        read_fact(spark, data_dir), first_day, last_day, strict=strict
    )


def fact_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges missing from the fact table and count the days that have staged data."""
    return fact.find_load_gaps(
        read_fact(spark, data_dir), read_table(spark, data_dir, "staged_lines")
    )


def double_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's load count and the number of surplus rows from duplicate loads."""
    return fact.infer_load_counts(read_fact(spark, data_dir))


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, invalid and distinct values per fact column and month."""
    return fact.profile_columns(read_fact(spark, data_dir))


def date_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, repairable and unrecoverable date keys per month."""
    return repairs.build_date_key_report(read_fact(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's row count with the baseline for its weekday."""
    return fact.detect_volume_anomalies(read_fact(spark, data_dir))
