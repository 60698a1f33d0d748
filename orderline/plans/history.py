"""Loads with rollback support: each load archives the rows it overwrites.

A load is logged before it modifies the fact table and marked as done or undone afterwards. An
interrupted job therefore loses no data and can be completed by rerunning it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_format,
    lead,
    lit,
    row_number,
    when,
    year,
    zeroifnull,
)

from orderline.analytics.sales import total_sales
from orderline.operators.joins import join_daily_table, join_lookup
from orderline.operators.staging import is_data_file, select_version_rows
from orderline.schemas import (
    DATE,
    FACT_SCHEMA,
    FACT_COLUMNS,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from orderline.sources.lake import Lake
from orderline.sources.partitioned import (
    PartitionedTable,
    ensure_small_splits,
    get_partition_values,
)
from orderline.workspace import materialize

LOAD_HISTORY_SCHEMA = struct_of(
    dt=DATE, staged_at=TIMESTAMP, n_rows=LONG, state=TEXT, year_no=INT
)

_LOAD_KEY_COLUMNS = ["dt", "staged_at"]


def load_log(lake: Lake) -> PartitionedTable:
    """Return the log of staged version loads, each ``started``, ``done`` or ``undone``."""
    return lake.table("load_log", LOAD_HISTORY_SCHEMA, "year_no")


def replaced_lines(lake: Lake) -> PartitionedTable:
    """Return the archive table of rows overwritten by each ``load``."""
    return lake.table("replaced_lines", struct_of(FACT_SCHEMA, load=TEXT), "load")


def _format_load_name(time: str) -> Column:
    return concat_ws("_", "dt", date_format(time, "yyyyMMdd-HHmmss-SSSSSS")).alias(
        "load"
    )


def _mark(lake: Lake, loads_df: DataFrame, state: str) -> None:
    load_log(lake).upsert(
        loads_df.withColumns({"state": lit(state), "year_no": year("dt")}),
        _LOAD_KEY_COLUMNS,
    )


def _complete_pending_loads(lake: Lake, staged: DataFrame) -> list[str]:
    pending_df = materialize(load_log(lake).read().filter(col("state") == "started"))
    if pending_df.isEmpty():
        return []
    latest_versions_df = pending_df.groupBy("dt").agg(
        F.max("staged_at").alias("staged_at")
    )
    days = lake.fact.daily.replace(
        ensure_small_splits(select_version_rows(staged, latest_versions_df))
    )
    _mark(lake, pending_df, "done")
    return days


def load_with_history(lake: Lake, staged: DataFrame) -> list[str]:
    """Apply, in order, the staged versions that are newer than their day's latest logged load.

    Versions superseded within the same run are archived directly, so each day is written once.
    Returns the days loaded.
    """
    for table in (lake.fact.daily, load_log(lake)):
        table.recover()
    resumed_days = _complete_pending_loads(lake, staged)
    lines_df = staged.filter(is_data_file())
    last_logged_df = (
        load_log(lake).read().groupBy("dt").agg(F.max("staged_at").alias("logged_at"))
    )
    version_window = Window.partitionBy("dt").orderBy("staged_at")
    loads_df = materialize(
        join_daily_table(
            lines_df.groupBy(*_LOAD_KEY_COLUMNS).agg(count("*").alias("n_rows")),
            last_logged_df,
            "left",
        )
        .filter("logged_at is null or staged_at > logged_at")
        .withColumn("is_first", row_number().over(version_window) == 1)
        .withColumn("next_at", lead("staged_at").over(version_window))
    )
    first_loads_df = loads_df.filter("is_first").select(
        "dt", _format_load_name("staged_at")
    )
    existing_df = join_daily_table(
        lake.fact.daily.read(get_partition_values(first_loads_df)), first_loads_df
    )
    superseded_df = lines_df.join(
        loads_df.filter("next_at is not null"), _LOAD_KEY_COLUMNS
    )
    replaced_df = superseded_df.select(
        *FACT_COLUMNS, _format_load_name("next_at")
    ).unionByName(existing_df)
    replaced_lines(lake).replace(ensure_small_splits(replaced_df))
    _mark(lake, loads_df, "started")
    return sorted({*resumed_days, *_complete_pending_loads(lake, staged)})


def _compute_daily_totals(rows: DataFrame, suffix: str) -> DataFrame:
    totals_df = rows.groupBy("dt").agg(count("*"), total_sales())
    return materialize(totals_df.toDF("dt", f"rows_{suffix}", f"sales_{suffix}"))


def roll_back(lake: Lake, restore_time: datetime) -> DataFrame:
    """Roll back the loads staged after ``restore_time`` (UTC), using only the load history.

    Returns each day's ``outcome`` (``untouched``, ``restored`` or ``removed``), ``n_undone``, and
    its row count and sales before and after. Only days with a rolled-back load are rewritten.
    Uploaded rows are not affected.
    """
    fact_table = lake.fact.daily
    log_table = load_log(lake)
    for table in (fact_table, log_table):
        table.recover()
    is_after_restore_time = col("staged_at") > lit(restore_time.isoformat()).cast(
        "timestamp_ntz"
    )
    rollback_df = materialize(
        log_table.read().filter(is_after_restore_time & (col("state") != "undone"))
    )
    daily_rollback_df = rollback_df.groupBy("dt").agg(
        count("*").alias("n_undone"), F.min("staged_at").alias("first")
    )
    totals_before_df = _compute_daily_totals(fact_table.read(), "before")
    days = get_partition_values(rollback_df)
    archived_df = replaced_lines(lake).read(
        get_partition_values(
            daily_rollback_df.select(_format_load_name("first")), "load"
        )
    )
    fact_table.rewrite(days, lambda _: archived_df)
    _mark(lake, rollback_df, "undone")

    changed_df = daily_rollback_df.join(
        _compute_daily_totals(fact_table.read(days), "after"), "dt", "left"
    )
    is_untouched = col("n_undone").isNull()
    outcome = when(is_untouched, "untouched").when(
        col("rows_after").isNull(), "removed"
    )

    def get_metric_after(metric: str) -> Column:
        return when(is_untouched, col(f"{metric}_before")).otherwise(
            col(f"{metric}_after")
        )

    all_days_df = (
        totals_before_df.select("dt").union(log_table.read().select("dt")).distinct()
    )
    return materialize(
        join_lookup(
            join_lookup(all_days_df, totals_before_df, ["dt"]), changed_df, ["dt"]
        ).select(
            "dt",
            outcome.otherwise("restored").alias("outcome"),
            zeroifnull("n_undone").alias("n_undone"),
            zeroifnull("rows_before").alias("rows_before"),
            zeroifnull(get_metric_after("rows")).alias("rows_after"),
            "sales_before",
            get_metric_after("sales").alias("sales_after"),
        )
    )
