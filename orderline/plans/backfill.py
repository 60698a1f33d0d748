"""Resumable backfill of a date range.

The master data is sliced once for all pending days, which are then loaded into the fact table
in batches. A batch is checkpointed only after its load is verified. A day that was loaded but
not checkpointed is reloaded on resume, overwriting its partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderline.operators.ingest import slice_days
from orderline.operators.joins import join_daily_table
from orderline.plans.daily import promote_days, quarantine
from orderline.plans.retries import DEFAULT_RETRY_POLICY, Retry
from orderline.schedule import FIRST_DAY, Day, run_date, in_date_range
from orderline.schemas import DATE, LONG, struct_of
from orderline.sources import storage
from orderline.sources.lake import Lake
from orderline.sources.partitioned import PartitionSizes, get_partition_values
from orderline.sources.tables import create_counts_df, empty_table

FINISHED_DAYS_SCHEMA = struct_of(dt=DATE, n_rows=LONG)


@dataclass(frozen=True)
class BackfillProgress:
    """Progress event for the ``days`` in batch ``part_no`` of ``n_parts``.

    ``state`` is either ``loaded`` or ``recorded`` (checkpointed).
    """

    state: str
    days: list[str]
    part_no: int
    n_parts: int


def read_finished_days(lake: Lake) -> DataFrame:
    """Read the checkpoint table of days that have been backfilled."""
    path = lake.path("finished_days")
    if not storage.exists(lake.spark, path):
        return empty_table(lake.spark, FINISHED_DAYS_SCHEMA)
    return lake.spark.read.schema(FINISHED_DAYS_SCHEMA).parquet(path)


def _record_finished(lake: Lake, row_counts: PartitionSizes) -> None:
    counts_df = create_counts_df(lake.spark, row_counts, "dt", "n_rows")
    checkpoint_df = counts_df.withColumn("dt", col("dt").cast("date")).coalesce(1)
    checkpoint_df.write.mode("append").parquet(lake.path("finished_days"))


def iter_backfill_steps(
    lake: Lake,
    master_df: DataFrame,
    first_day: Day = FIRST_DAY,
    last_day: Day | None = None,
    *,
    days_per_part: int | None = None,
    retry: Retry = DEFAULT_RETRY_POLICY,
) -> Iterator[BackfillProgress]:
    """Load the days that are not yet checkpointed, yielding progress events.

    The caller can safely stop after any event. Smaller batches lose less work when interrupted;
    by default all days form a single batch.
    """
    finished_days_df = read_finished_days(lake).select("dt").distinct()
    pending_df = join_daily_table(
        slice_days(master_df, first_day, last_day), finished_days_df, "left_anti"
    )
    retry.run(quarantine, lake, master_df, min(run_date(first_day), FIRST_DAY))
    days = retry.run(lake.raw.replace, pending_df)
    batch_size = days_per_part or max(len(days), 1)
    batches = [
        days[start : start + batch_size] for start in range(0, len(days), batch_size)
    ]
    for batch_no, batch in enumerate(batches, start=1):
        row_counts = promote_days(lake, batch, retry)
        yield BackfillProgress("loaded", batch, batch_no, len(batches))
        retry.run(_record_finished, lake, row_counts)
        yield BackfillProgress("recorded", batch, batch_no, len(batches))


def backfill(
    lake: Lake,
    master_df: DataFrame,
    first_day: Day = FIRST_DAY,
    last_day: Day | None = None,
    *,
    days_per_part: int | None = None,
    retry: Retry = DEFAULT_RETRY_POLICY,
) -> list[str]:
    """Run or resume a backfill to completion.

    Returns the days that have rows, including those from earlier runs. ``last_day`` defaults to
    the latest order date.
    """
    days = set(
        get_partition_values(
            read_finished_days(lake).filter(in_date_range(first_day, last_day))
        )
    )
    for progress in iter_backfill_steps(
        lake, master_df, first_day, last_day, days_per_part=days_per_part, retry=retry
    ):
        days.update(progress.days)
    return sorted(days)
