"""Jobs that load staged rows into the fact table, by day or by order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from orderline.functions.dates import iso_date, to_utc_ntz
from orderline.operators import name_binding
from orderline.operators.joins import join_daily_table
from orderline.operators.staging import (
    get_current_versions,
    is_data_file,
    get_latest_order_lines,
    select_version_rows,
    resolve_call_versions,
)
from orderline.schedule import Day, run_date
from orderline.sources.lake import Lake
from orderline.sources.partitioned import (
    Partition,
    PartitionedTable,
    repartition_if_oversized,
    ensure_small_splits,
    get_partition_values,
)
from orderline.sources.tables import save_table
from orderline.workspace import materialize

# Loader response messages. Callers match on these exact strings.
LOADED_MESSAGE_PREFIX = "OK: loaded "
REJECTED_MESSAGE = "Rejected: invalid run date"


class RejectedDaysError(RuntimeError):
    """Raised when one or more days have failed validation."""


def require_not_rejected(lake: Lake, days: Sequence[Day]) -> None:
    """Raise if the stored marker for any of the days records a validation failure."""
    if failed_markers := lake.day_markers.read_days(days).filter("not ok").collect():
        reasons = sorted(
            f"{marker.dt}: rejected: {marker.message}" for marker in failed_markers
        )
        raise RejectedDaysError("\n".join(reasons))


def load_days(lake: Lake, days: Sequence[Day], *, append: bool = False) -> list[str]:
    """Copy curated days into the fact table, file by file and without a shuffle.

    Each day overwrites its partition, so the load is idempotent. With ``append``, every call
    adds the day's rows again. Days without curated rows are left unchanged, and uploaded rows
    are always preserved. Nothing is loaded if any of the days failed validation.
    """
    run_dates = [run_date(day) for day in days]
    require_not_rejected(lake, run_dates)
    write = lake.fact.daily.append if append else lake.fact.daily.replace
    write(lake.curated.read(run_dates), rebalance=False)
    return [f"{LOADED_MESSAGE_PREFIX}{day}" for day in run_dates]


def replace_staged_days(
    fact_table: PartitionedTable, staged_df: DataFrame
) -> list[str]:
    """Overwrite each staged day with its latest version, and return those days."""
    return fact_table.replace(ensure_small_splits(get_current_versions(staged_df)))


def replay_calls_as_appends(
    fact_table: PartitionedTable, staged_df: DataFrame, calls_df: DataFrame
) -> None:
    """Replay each loader call as a forced append of the version staged at its call time."""
    resolved_calls_df = resolve_call_versions(calls_df, staged_df).filter(
        col("staged_at").isNotNull()
    )
    count_exprs = count("*").alias("n_calls"), F.sum("n_staged").alias("n_rows")
    call_counts_df = materialize(
        resolved_calls_df.groupBy("dt", "staged_at").agg(*count_exprs)
    )
    lines_df = staged_df.filter(is_data_file()).join(
        call_counts_df.drop("n_rows"), ["dt", "staged_at"]
    )
    replicated_df = lines_df.withColumn("copy", explode(sequence(lit(1), "n_calls")))
    # Adjacent duplicate rows compress so well that Spark might assign them all to one task.
    fact_table.append(
        repartition_if_oversized(
            replicated_df, call_counts_df.agg(F.sum("n_rows")).first()[0] or 0
        )
    )


def process_load_calls(
    fact_table: PartitionedTable, staged_df: DataFrame, calls_df: DataFrame
) -> DataFrame:
    """Process loader calls as if each overwrote its day in sequence, and return the responses.

    A later call never resolves to an older version, so only each day's last call needs to write.
    Calls with no matching version precede all calls with one, so they report the day's existing
    row count.
    """
    fact_table.recover()
    resolved_calls_df = materialize(resolve_call_versions(calls_df, staged_df))
    is_valid = col("dt").isNotNull()
    has_no_version = col("staged_at").isNull()
    existing_df = fact_table.read(
        get_partition_values(resolved_calls_df.filter(is_valid & has_no_version))
    )
    existing_counts_df = existing_df.groupBy("dt").agg(count("*").alias("n_before"))
    message = when(is_valid, concat(lit(LOADED_MESSAGE_PREFIX), "run_ds")).otherwise(
        REJECTED_MESSAGE
    )
    responses_df = materialize(
        join_daily_table(resolved_calls_df, existing_counts_df, "left").select(
            "call_id",
            "run_ds",
            message.alias("message"),
            zeroifnull("n_staged").alias("rows_loaded"),
            when(is_valid, coalesce("n_staged", "n_before", lit(0))).alias(
                "rows_in_day"
            ),
        )
    )
    latest_versions_df = resolved_calls_df.groupBy("dt").agg(
        F.max("staged_at").alias("staged_at")
    )
    fact_table.replace(
        ensure_small_splits(select_version_rows(staged_df, latest_versions_df))
    )
    return responses_df


def call_loader(
    fact_table: PartitionedTable, staged_df: DataFrame, run_ds: str | None
) -> Row:
    """Process a single loader call at the current time.

    ``run_ds`` is unvalidated input. An invalid value returns a rejection instead of raising.
    """
    run_ds_col = lit(run_ds).cast("string")
    now = to_utc_ntz(current_timestamp())
    call_df = (
        fact_table.spark.range(1)
        .toDF("call_id")
        .withColumns({"run_ds": run_ds_col, "called_at": now})
    )
    staged_day_df = staged_df.filter(col("dt") == iso_date(run_ds_col))
    return (
        process_load_calls(fact_table, staged_day_df, call_df).drop("call_id").first()
    )


def load_by_name(lake: Lake, staged_files_df: DataFrame) -> DataFrame:
    """Create the fact table from files with differing schemas. Each day is all-or-nothing.

    Returns the stored report of aborted days, with each day's first error.
    """
    first_error = F.min(struct("file_id", "record_no", "column_name", "raw_value"))
    aborted_days_df = save_table(
        name_binding.find_load_errors(staged_files_df)
        .groupBy("dt")
        .agg(count("*").alias("n_errors"), first_error.alias("first_error")),
        lake.path("aborted_days"),
    )
    valid_files_df = join_daily_table(
        staged_files_df, aborted_days_df.select("dt"), "left_anti"
    )
    lake.fact.daily.create(name_binding.fact_rows(valid_files_df))
    return aborted_days_df


def upsert_orders(
    fact_table: PartitionedTable, staged_df: DataFrame
) -> list[Partition]:
    """Replace each staged order's lines across all partitions, and return the days rewritten."""
    fact_table.recover()
    updates_df = materialize(get_latest_order_lines(staged_df))
    order_ids_df = materialize(updates_df.select("order_id").distinct())
    matched_df = fact_table.read().join(order_ids_df, "order_id", "left_semi")
    days = get_partition_values(matched_df.select("dt").union(updates_df.select("dt")))
    fact_table.rewrite(
        days,
        lambda existing_df: existing_df.join(
            order_ids_df, "order_id", "left_anti"
        ).unionByName(updates_df),
    )
    return days
