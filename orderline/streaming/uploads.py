"""Streaming jobs that validate and load uploads as the files or their notices arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from orderline.functions.object_keys import LANDING, Convention
from orderline.operators.validation import build_folder_markers, judge_drops
from orderline.plans.marts import refresh_reports
from orderline.plans.upload_loads import load_valid_drops
from orderline.plans.uploads import Store, handle_notices, store_markers
from orderline.schemas import BOOLEAN, LONG, TEXT, struct_of
from orderline.sources.lake import Lake
from orderline.sources.partitioned import PartitionedTable
from orderline.streaming.runner import AVAILABLE_NOW, Trigger, start_foreach_batch
from orderline.workspace import cached

VALIDATION_LOG_SCHEMA = struct_of(
    drop_id=LONG, object_key=TEXT, ok=BOOLEAN, message=TEXT, batch_id=LONG
)


def validation_log(lake: Lake) -> PartitionedTable:
    """Return the table of validation results for all monitored drops, partitioned by batch ID."""
    return lake.table("verdicts", VALIDATION_LOG_SCHEMA, "batch_id")


def mark_batch(lake: Lake, markers: DataFrame, batch_id: int) -> None:
    """Upsert the markers that a batch changed. They hold running totals, so this is idempotent."""
    with cached(markers):
        store_markers(lake, markers)


def keep_markers(
    lake: Lake,
    drops_df: DataFrame,
    convention: Convention = LANDING,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain one marker per folder for its latest drop, regardless of arrival order."""
    markers_df = build_folder_markers(judge_drops(drops_df, convention))
    return start_foreach_batch(lake, "markers", markers_df, mark_batch, trigger)


def load_batch(
    lake: Lake, drops_df: DataFrame, batch_id: int, convention: Convention = LANDING
) -> None:
    """Load each valid drop that is newer than the last one loaded for its folder.

    A replayed batch contains no newer drops, so it loads no rows.
    """
    with cached(
        judge_drops(drops_df, convention).withColumn("batch_id", lit(batch_id))
    ) as validation_df:
        validation_log(lake).replace(validation_df, rebalance=False)
        load_valid_drops(lake, drops_df, validation_df)


def keep_loading(
    lake: Lake,
    drops_df: DataFrame,
    convention: Convention = LANDING,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Load uploads as they arrive. Only a valid correction overwrites its feed's data for that day."""
    handler = partial(load_batch, convention=convention)
    return start_foreach_batch(lake, "uploads", drops_df, handler, trigger)


def start_reporting_stream(
    lake: Lake,
    notices_df: DataFrame,
    store: Store,
    convention: Convention = LANDING,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Validate and load the files referenced by notices, and publish the reports after each batch.

    Unlike a file source stream, this also detects empty files and corrections under the same key.
    """

    def handle_batch(lake: Lake, batch_df: DataFrame, batch_id: int) -> None:
        handle_notices(lake, batch_df, store, convention, load=True)
        refresh_reports(lake)

    return start_foreach_batch(lake, "reports", notices_df, handle_batch, trigger)
