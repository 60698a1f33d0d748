"""The daily pipeline: ingest, validate, filter out rejected days, curate, load and verify.

Each step accepts any number of days and overwrites only those days. Steps are therefore safe
to retry, and processing the full history takes no more scans than processing a single day.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when, zeroifnull

from orderline.functions import amounts
from orderline.operators.calendar import fill_calendar
from orderline.operators.curation import curate
from orderline.operators.ingest import quarantined_rows, slice_days
from orderline.operators.validation import day_markers
from orderline.plans.loads import load_days
from orderline.plans.retries import DEFAULT_RETRY_POLICY, Retry
from orderline.schedule import Day, among, run_date
from orderline.sources.csv_files import RawFiles
from orderline.sources.lake import Lake
from orderline.sources.partitioned import PartitionSizes, require_partition_sizes
from orderline.sources.tables import create_days_df, save_table

log = logging.getLogger(__name__)


def ingest(
    lake: Lake,
    master: DataFrame,
    first_day: Day | None = None,
    last_day: Day | None = None,
) -> list[str]:
    """Write a raw CSV partition for each day in the range that has rows, and return those days."""
    return lake.raw.replace(slice_days(master, first_day, last_day))


def quarantine(
    lake: Lake, master: DataFrame, first_day: Day | None = None
) -> DataFrame:
    """Overwrite the quarantine table with the master rows that cannot be assigned to a day."""
    return save_table(
        quarantined_rows(master, first_day), lake.path("ingest_quarantine")
    )


def validate_days(lake: Lake, days: Sequence[Day]) -> RawFiles:
    """Validate raw daily partitions, write a marker for each, and return the opened files."""
    raw = lake.raw.open(days)
    lake.day_markers.upsert(
        day_markers(create_days_df(lake.spark, days), raw.files()), ["dt"]
    )
    return raw


def passed_days(lake: Lake, days: Sequence[Day]) -> PartitionSizes:
    """Return the validated row count of each day whose stored marker is ``ok``."""
    passed_df = lake.day_markers.read_days(days).filter("ok")
    return dict(
        sorted(passed_df.select(col("dt").cast("string"), "n_records").collect())
    )


def curate_days(lake: Lake, run_ds: Day | None = None) -> list[str]:
    """Overwrite the curated partition for one day, or for every valid date with raw data."""
    raw = lake.raw.open(None if run_ds is None else [run_ds])
    return lake.curated.replace(curate(raw.lines()))


def _curate_ingested(lake: Lake, raw: RawFiles, rejected: Sequence[str]) -> None:
    """Curate the accepted days without rebalancing, since ingest already sized files by day."""
    lake.curated.replace(curate(raw.lines().filter(~among(rejected))), rebalance=False)


def check_loaded(lake: Lake, validated: PartitionSizes) -> None:
    """Raise if any day's fact partition is empty or its row count differs from ``validated``."""
    require_partition_sizes(lake.fact.daily.read(list(validated)), validated)


def promote_days(
    lake: Lake, days: Sequence[str], retry: Retry = DEFAULT_RETRY_POLICY
) -> PartitionSizes:
    """Promote newly ingested days to the fact table and return each loaded day's row count.

    Days that fail validation are skipped and keep any previously loaded data.
    """
    if not days:
        return {}
    raw = retry.run(validate_days, lake, days)
    validated_counts = retry.run(passed_days, lake, days)
    rejected_days = [day for day in days if day not in validated_counts]
    if rejected_days:
        log.warning("Validation rejected %s", ", ".join(rejected_days))
    retry.run(_curate_ingested, lake, raw, rejected_days)
    retry.run(load_days, lake, list(validated_counts))
    retry.run(check_loaded, lake, validated_counts)
    log.info(
        "Loaded %d rows on %d day(s)",
        sum(validated_counts.values()),
        len(validated_counts),
    )
    return validated_counts


def run_day(
    lake: Lake, master: DataFrame, run_ds: Day, retry: Retry = DEFAULT_RETRY_POLICY
) -> str:
    """Run one day end to end and return ``loaded``, ``rejected`` or ``skipped`` (no rows)."""
    day = run_date(run_ds)
    days = retry.run(ingest, lake, master, day, day)
    if not days:
        return "skipped"
    return "loaded" if promote_days(lake, days, retry) else "rejected"


def report_day_outcomes(
    lake: Lake, days: Sequence[str], first_day: Day, last_day: Day | None = None
) -> DataFrame:
    """Report the outcome of each calendar day in a run, based on the stored tables.

    ``days`` lists the days for which the run found rows.
    """
    loaded_totals_df = (
        lake.fact.daily.read(days)
        .groupBy("dt")
        .agg(count("*").alias("n_rows"), amounts.total("sales").alias("total_sales"))
    )
    daily_df = lake.day_markers.read_days(days).join(loaded_totals_df, "dt", "left")
    status = when(col("ok"), "loaded").when(~col("ok"), "rejected").otherwise("skipped")
    return fill_calendar(daily_df, first_day, last_day).select(
        "dt",
        status.alias("status"),
        zeroifnull("n_rows").alias("n_rows"),
        col("message").alias("marker"),
        "total_sales",
    )
