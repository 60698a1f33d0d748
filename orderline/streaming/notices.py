"""Streaming jobs that log the object store's upload notices and alert on missing ones.

Notices can arrive arbitrarily late, so a state store could never evict them. Both jobs keep
state in their own tables instead, and read only the days affected by a batch.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    lit,
    posexplode,
    size,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from orderline.functions.dates import month_label
from orderline.operators.joins import join_lookup
from orderline.operators.notices import explode_file_events, with_file_events
from orderline.schedule import WAIT_TIMEOUT, among, get_months, in_date_range
from orderline.schemas import (
    DATE,
    DROP_NOTICES_SCHEMA,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from orderline.sources.lake import Lake
from orderline.sources.partitioned import PartitionedTable, get_partition_values
from orderline.streaming.runner import AVAILABLE_NOW, Trigger, start_foreach_batch
from orderline.workspace import cached

_OBJECT_SCHEMA = struct_of(bucket=TEXT, object_key=TEXT)
_PARTITION_SCHEMA = struct_of(dt=DATE, ym=TEXT)
LOG_ENTRY_SCHEMA = struct_of(
    struct_of(notice_id=LONG, record_no=INT, sent_at=TIMESTAMP),
    _OBJECT_SCHEMA,
    size_bytes=LONG,
)
FILE_EVENT_SCHEMA = struct_of(_OBJECT_SCHEMA, sent_at=TIMESTAMP)
ALERT_SCHEMA = struct_of(struct_of(drop_id=LONG), _OBJECT_SCHEMA, dropped_at=TIMESTAMP)


def notice_log(lake: Lake) -> PartitionedTable:
    """Return the deduplicated log of file events."""
    return lake.table(
        "notice_log", struct_of(LOG_ENTRY_SCHEMA, _PARTITION_SCHEMA), "ym"
    )


def quarantined_notices(lake: Lake) -> PartitionedTable:
    """Return the quarantine table for notices with no file events."""
    return lake.table(
        "useless_notices", struct_of(DROP_NOTICES_SCHEMA, _PARTITION_SCHEMA), "ym"
    )


def alerts(lake: Lake) -> PartitionedTable:
    """Return the table of uploads with no timely notice among those received so far."""
    return lake.table(
        "unannounced_drops", struct_of(ALERT_SCHEMA, _PARTITION_SCHEMA), "ym"
    )


def _with_partition_columns(df: DataFrame, event_time: Column) -> DataFrame:
    return df.withColumn("dt", to_date(event_time)).withColumn("ym", month_label("dt"))


def log_notices(lake: Lake, notices: DataFrame, batch_id: int) -> None:
    """Idempotently append new records to the notice log and the quarantine table.

    A redelivered notice keeps its original timestamp, so deduplication only needs to check that day.
    """
    with cached(
        _with_partition_columns(with_file_events(notices.distinct()), col("sent_at"))
    ) as parsed_df:
        days = get_partition_values(parsed_df)

        def append_new(table: PartitionedTable, df: DataFrame, keys: list[str]) -> None:
            table.append(df.join(table.read_days(days), keys, "left_anti"))

        entries_df = _with_partition_columns(
            explode_file_events(parsed_df), col("sent_at")
        )
        append_new(notice_log(lake), entries_df, ["notice_id", "record_no"])
        append_new(
            quarantined_notices(lake),
            parsed_df.filter(size("files") == 0),
            ["notice_id"],
        )


def keep_notice_log(
    lake: Lake, notices: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Log each notice exactly once under at-least-once delivery, however late duplicates arrive."""
    return start_foreach_batch(lake, "notice_log", notices, log_notices, trigger)


def _time_bucket(time_col: str) -> Column:
    """Return the index of the ``WAIT_TIMEOUT``-sized time bucket that contains the timestamp."""
    seconds = (col(time_col) - lit("0001-01-01").cast("timestamp_ntz")).cast("long")
    return floor(seconds / WAIT_TIMEOUT.total_seconds())


def find_unannounced_drops(drops_df: DataFrame, file_events_df: DataFrame) -> DataFrame:
    """Return drops with no notice sent for their key within ``WAIT_TIMEOUT`` after the upload.

    The timeout window spans two consecutive time buckets, so only the last notice in the first
    bucket and the first notice in the second matter, regardless of how many notices a key has.
    """
    join_keys = [*_OBJECT_SCHEMA.names, "slot"]
    sent_bucket = _time_bucket("sent_at")
    exploded_buckets = posexplode(array(sent_bucket, sent_bucket - 1)).alias(
        "is_next", "slot"
    )
    notice_times_df = (
        file_events_df.select(*FILE_EVENT_SCHEMA.names, exploded_buckets)
        .groupBy(*join_keys)
        .agg(
            F.max(when(col("is_next") == 0, col("sent_at"))).alias("last_here"),
            F.min(when(col("is_next") == 1, col("sent_at"))).alias("first_next"),
        )
    )
    dropped_at = col("dropped_at")
    is_on_time = (col("last_here") >= dropped_at) | (
        col("first_next") <= dropped_at + lit(WAIT_TIMEOUT)
    )
    joined_df = join_lookup(
        drops_df.withColumn("slot", _time_bucket("dropped_at")),
        notice_times_df,
        join_keys,
    )
    return joined_df.filter(~is_on_time.eqNullSafe(True)).select(*drops_df.columns)


def update_alerts(lake: Lake, events_df: DataFrame, batch_id: int) -> None:
    """Raise alerts for a batch's unannounced drops and clear those resolved by its file events.

    File events are stored to match drops that arrive later. A retried batch stores duplicates,
    which does not affect the alerts.
    """
    event_log = lake.table(
        "announcements", struct_of(FILE_EVENT_SCHEMA, _PARTITION_SCHEMA), "ym"
    )
    event_time = coalesce("dropped_at", "sent_at")
    timeout = lit(WAIT_TIMEOUT)
    boundary_dates = array(event_time - timeout, event_time + timeout).cast(
        "array<date>"
    )
    with cached(_with_partition_columns(events_df, event_time)) as batch_df:
        affected_days_df = batch_df.select(explode(boundary_dates).alias("dt"))
        days = get_partition_values(
            affected_days_df.filter(in_date_range(date.min, date.max))
        )
        event_log.append(batch_df.filter(col("drop_id").isNull()))
        drops_df = batch_df.filter(col("drop_id").isNotNull()).drop("sent_at")

        def recompute_alerts(existing_df: DataFrame) -> DataFrame:
            candidates_df = (
                existing_df.filter(among(days)).unionByName(drops_df).distinct()
            )
            unannounced_df = find_unannounced_drops(
                candidates_df, event_log.read_days(days)
            )
            return existing_df.filter(~among(days)).unionByName(unannounced_df)

        alerts(lake).rewrite(get_months(days), recompute_alerts)


def keep_alerts(
    lake: Lake,
    drops_df: DataFrame,
    notices: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Maintain a table of uploads for which no notice was sent within the timeout.

    A stream-stream outer join needs a watermark, discards late data and never emits results for the
    last uploads. The streams are unioned instead, and alerts are retracted when necessary.
    """
    file_events_df = explode_file_events(with_file_events(notices)).select(
        *FILE_EVENT_SCHEMA.names
    )
    events_df = drops_df.select(*ALERT_SCHEMA.names).unionByName(
        file_events_df, allowMissingColumns=True
    )
    return start_foreach_batch(
        lake, "unannounced_drops", events_df, update_alerts, trigger
    )
