"""Streaming jobs that curate raw lines and load staged versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, struct, when, year
from pyspark.sql.streaming import StreamingQuery

from orderline.operators.curation import curate, with_folder_day
from orderline.operators.joins import join_daily_table
from orderline.operators.staging import get_latest_version_times, select_version_rows
from orderline.schedule import among
from orderline.schemas import (
    DATE,
    FACT_SCHEMA,
    INT,
    LONG,
    RAW_DAY_LINES_SCHEMA,
    STAGED_LINES_SCHEMA,
    TIMESTAMP,
    struct_of,
)
from orderline.sources.lake import Lake
from orderline.sources.partitioned import PartitionedTable, rebalanced
from orderline.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    start,
    start_foreach_batch,
)
from orderline.workspace import materialize

CURATED_LINE_SCHEMA = struct_of(FACT_SCHEMA, arrived_at=TIMESTAMP)
LOADED_VERSION_SCHEMA = struct_of(
    dt=DATE, staged_at=TIMESTAMP, batch_id=LONG, year_no=INT
)


def read_curated_lines(lake: Lake) -> DataFrame:
    """Read the lines committed by :func:`keep_curating`."""
    curated_df = lake.spark.read.schema(CURATED_LINE_SCHEMA).parquet(
        lake.path("curated_lines")
    )
    return curated_df.select(*CURATED_LINE_SCHEMA.names)


def read_quarantined_lines(lake: Lake) -> DataFrame:
    """Read the lines that :func:`keep_curating` quarantined for lacking a valid folder date."""
    return lake.spark.read.schema(RAW_DAY_LINES_SCHEMA).parquet(
        lake.path("misfiled_lines")
    )


def keep_curating(
    lake: Lake, raw_lines_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Append each raw line exactly once to its curated date partition or to the quarantine table.

    Spark's file sink logs the files of each committed batch, so readers never see a failed batch.
    """
    lines_df = with_folder_day(raw_lines_df)
    has_date = col("dt").isNotNull()
    curated_df = rebalanced(
        curate(lines_df.filter(has_date), keep=["arrived_at"]), "dt"
    )
    writers = {
        "curated_lines": curated_df.writeStream.partitionBy("dt"),
        "misfiled_lines": lines_df.filter(~has_date).drop("dt").writeStream,
    }
    return [
        start(
            lake,
            name,
            writer.format("parquet").option("path", lake.path(name)),
            trigger,
        )
        for name, writer in writers.items()
    ]


def loaded_versions(lake: Lake) -> PartitionedTable:
    """Return the table of each day's latest staged version, with rows tagged by batch ID."""
    return lake.table("loaded_versions", struct_of(STAGED_LINES_SCHEMA, batch_id=LONG))


def load_versions(lake: Lake, staged: DataFrame, batch_id: int) -> None:
    """Merge a batch by day: overwrite if its version is newer, append if equal, skip if older.

    A small registry tracks each day's version, which avoids scanning stored lines. The batch
    registers itself before writing. If it is already registered, an earlier attempt may have left
    rows behind. Only then is the day read and rewritten without them (the ``sift`` action).
    """
    table = loaded_versions(lake)
    registry = lake.table("held_versions", LOADED_VERSION_SCHEMA, "year_no")
    registry.recover()
    current_df = registry.read().select(
        "dt", struct("staged_at", "batch_id").alias("held")
    )
    action = (
        when(col("held.batch_id") == batch_id, "sift")
        .when(col("staged_at") == col("held.staged_at"), "add")
        .when(
            col("held").isNull() | (col("staged_at") > col("held.staged_at")), "replace"
        )
    )
    metadata_cols = {"batch_id": lit(batch_id).cast("long"), "year_no": year("dt")}
    incoming_df = join_daily_table(
        get_latest_version_times(staged), current_df, "left"
    ).withColumn("action", action)
    accepted_df = materialize(
        incoming_df.filter("action is not null").drop("held").withColumns(metadata_cols)
    )
    days_by_action = dict(
        accepted_df.groupBy("action")
        .agg(collect_list(col("dt").cast("string")))
        .collect()
    )
    registry.upsert(accepted_df, ["dt"])

    def select_batch_rows(action: str) -> DataFrame:
        return select_version_rows(
            staged.filter(among(days_by_action[action])), accepted_df
        ).withColumns(metadata_cols)

    def reapply_batch(existing_df: DataFrame) -> DataFrame:
        previous_df = select_version_rows(
            existing_df.filter(col("batch_id") != batch_id), accepted_df
        )
        return previous_df.unionByName(select_batch_rows("sift").drop("year_no"))

    if "replace" in days_by_action:
        table.replace(select_batch_rows("replace"))
    if "add" in days_by_action:
        table.append(select_batch_rows("add"))
    table.rewrite(days_by_action.get("sift", []), reapply_batch)


def keep_newest_versions(
    lake: Lake, staged: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Start a stream that loads staged rows, retaining only the latest version of each day."""
    return start_foreach_batch(lake, "loaded_versions", staged, load_versions, trigger)
