"""Run the order line jobs. Each command exits with a non-zero status if its job or check fails."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderline.catalog import QUERIES, STREAMS
from orderline.functions.object_keys import LANDING, Convention
from orderline.operators import repairs
from orderline.operators.uploads import Precedence
from orderline.plans import (
    backfill,
    daily,
    history,
    loads,
    maintenance,
    marts,
    upload_loads,
    uploads,
)
from orderline.quality.fact import EmptyDaysError, check_days
from orderline.quality.stage import summarise_files
from orderline.schedule import FIRST_DAY, run_date
from orderline.schemas import DROP_NOTICES_SCHEMA, STAGED_LINES_SCHEMA
from orderline.session import build_session
from orderline.sources import listing
from orderline.sources.csv_files import read_master
from orderline.sources.lake import Lake
from orderline.sources.partitioned import (
    PartitionedTable,
    RowCountMismatchError,
    get_partition_values,
)
from orderline.sources.tables import INPUT_TABLES
from orderline.streaming.runner import (
    AVAILABLE_NOW,
    ParquetStreamSource,
    Trigger,
    await_queries,
)
from orderline.streaming.uploads import (
    keep_loading,
    keep_markers,
    start_reporting_stream,
)

_VALUE_REPAIRS = {"postal-codes": repairs.postal_codes, "date-keys": repairs.date_keys}


def _read_master(lake: Lake, options: Namespace) -> DataFrame:
    return read_master(lake.spark, options.master, multiline=not options.single_line)


def _build_convention(options: Namespace) -> Convention:
    return Convention(file_prefix=options.file_prefix)


def _build_trigger(options: Namespace) -> Trigger:
    return {"processingTime": options.every} if options.every else AVAILABLE_NOW


def _run_day(lake: Lake, options: Namespace) -> str:
    """Ingest, validate, curate, load and check one day."""
    outcome = daily.run_day(lake, _read_master(lake, options), options.day)
    if outcome == "rejected":
        loads.require_not_rejected(lake, [options.day])
    return f"{options.day}: {outcome}"


def _backfill(lake: Lake, options: Namespace) -> DataFrame:
    """Backfill a date range, or resume an interrupted backfill."""
    date_range = options.first_day, options.last_day
    master_df = _read_master(lake, options)
    days = backfill.backfill(
        lake, master_df, *date_range, days_per_part=options.days_per_part
    )
    loads.require_not_rejected(lake, days)
    return daily.report_day_outcomes(lake, days, *date_range).orderBy("dt")


def _ingest(lake: Lake, options: Namespace) -> str:
    """Split the master CSV into raw daily partitions and quarantine rows without a valid date."""
    master_df = _read_master(lake, options)
    n_quarantined = daily.quarantine(lake, master_df).count()
    days = daily.ingest(lake, master_df, options.first_day, options.last_day)
    return f"Ingested {len(days)} day(s), quarantined {n_quarantined} row(s)"


def _validate(lake: Lake, options: Namespace) -> DataFrame:
    """Validate raw daily partitions and write their markers; fail if any is rejected."""
    daily.validate_days(lake, options.days)
    loads.require_not_rejected(lake, options.days)
    return (
        lake.day_markers.read_days(options.days)
        .select("dt", "ok", "message")
        .orderBy("dt")
    )


def _curate(lake: Lake, options: Namespace) -> str:
    """Convert one or all raw daily partitions to typed Parquet."""
    return f"Curated {len(daily.curate_days(lake, options.day))} day(s)"


def _load(lake: Lake, options: Namespace) -> str:
    """Load curated daily partitions into the fact table."""
    return "\n".join(loads.load_days(lake, options.days, append=options.append))


def _check(lake: Lake, options: Namespace) -> DataFrame:
    """Report whether the fact table has rows for each day in a date range."""
    date_range = options.first_day, options.last_day
    return check_days(lake.fact.read(), *date_range, strict=options.strict).orderBy(
        "ok", "dt"
    )


def _publish_reports(lake: Lake, options: Namespace) -> DataFrame:
    """Publish the daily sales, monthly sales, top states and top customers reports."""
    return marts.publish_reports(lake).groupBy("report").count().orderBy("report")


def _process_uploads(lake: Lake, options: Namespace) -> DataFrame | str:
    """Validate, load or salvage the files in a landing folder."""
    convention = _build_convention(options)
    if options.action == "load":
        days = uploads.load_landing_folder(lake, options.landing, convention)
        return f"Loaded {len(days)} day(s)"
    uploads_df = listing.read_uploads(lake.spark, options.landing, only=convention)
    if options.action == "salvage":
        return uploads.salvage_uploads(lake, uploads_df, convention)
    return uploads.validate_uploads(
        lake, uploads_df, convention, Precedence.CURRENT_FOLDER
    )


def _show_folder_status(lake: Lake, options: Namespace) -> DataFrame:
    """Show each upload folder's validation status and loaded row count, failures first."""
    return uploads.folder_status(lake).orderBy("ok", "folder")


def _follow_notifications(lake: Lake, options: Namespace) -> None:
    """Validate and load files as their upload notifications arrive, and refresh the reports."""
    notifications_df = ParquetStreamSource(
        lake.spark, options.notices, DROP_NOTICES_SCHEMA
    ).stream()
    stream_args = _build_convention(options), _build_trigger(options)
    await_queries(
        start_reporting_stream(lake, notifications_df, options.landing, *stream_args)
    )


def _watch_landing_folder(lake: Lake, options: Namespace) -> None:
    """Validate and load files as they arrive in a landing folder."""
    uploads_df = listing.watch_uploads(lake.spark, options.landing)
    stream_args = _build_convention(options), _build_trigger(options)
    await_queries(
        keep_markers(lake, uploads_df, *stream_args)
        + keep_loading(lake, uploads_df, *stream_args)
    )


def _run_stream(lake: Lake, options: Namespace) -> None:
    """Run a streaming job over the Parquet files that arrive in INBOXES/TABLE."""
    job, tables = STREAMS[options.job]
    sources = [
        ParquetStreamSource(lake.spark, f"{options.inboxes}/{t}", INPUT_TABLES[t])
        for t in tables
    ]
    await_queries(
        job(
            lake,
            *[source.stream() for source in sources],
            trigger=_build_trigger(options),
        )
    )


def _load_stage(lake: Lake, options: Namespace) -> str:
    """Load the latest version of each day, or of each order, from a versioned stage."""
    staged_df = PartitionedTable(lake.spark, options.stage, STAGED_LINES_SCHEMA).read()
    if options.by_order:
        return f"Rewrote {len(loads.upsert_orders(lake.fact.daily, staged_df))} day(s)"
    return f"Rewrote {len(history.load_with_history(lake, staged_df))} day(s)"


def _roll_back(lake: Lake, options: Namespace) -> DataFrame:
    """Roll back full-day stage loads that are later than the given timestamp."""
    return history.roll_back(lake, options.time).filter("n_undone > 0").orderBy("dt")


def _call_loader(lake: Lake, options: Namespace) -> str:
    """Overwrite one daily partition with its current data from a versioned stage."""
    staged_df = PartitionedTable(lake.spark, options.stage, STAGED_LINES_SCHEMA).read(
        [options.day]
    )
    result = loads.call_loader(lake.fact.daily, staged_df, str(options.day))
    return f"{result.message}: {result.rows_loaded} row(s) loaded, {result.rows_in_day} in the day"


def _compact(lake: Lake, options: Namespace) -> str:
    """Compact small files in one or all daily partitions of the fact table."""
    days = [str(options.day)] if options.day else None
    compacted_dfs = [
        maintenance.compact(table, days).filter("compacted")
        for table in lake.fact.parts()
    ]
    return f"Compacted {len({day for df in compacted_dfs for day in get_partition_values(df)})} day(s)"


def _repair(lake: Lake, options: Namespace) -> DataFrame | str:
    """Remove duplicate loads, repair postal codes or date keys, or recover an interrupted write."""
    if options.damage == "interrupted":
        for table in lake.fact.parts():
            table.recover()
        upload_loads.recover(lake)
        return "No change to the fact table is pending any more"
    if options.damage == "double-loads":
        return maintenance.repair_double_loads(lake)
    days = maintenance.repair_values(lake.fact, _VALUE_REPAIRS[options.damage]())
    return f"Rewrote {len(days)} day(s)"


def _run_sql(lake: Lake, options: Namespace) -> DataFrame:
    """Run a Spark SQL statement against the fact_order_line table."""
    lake.fact.read().createOrReplaceTempView("fact_order_line")
    return lake.spark.sql(options.statement)


def _list_stage(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the files and bytes in each daily partition of a stage."""
    return summarise_files(listing.list_stage(spark, options.stage)).orderBy("dt")


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame | str:
    """Run a named query over a folder of input tables."""
    result_df = QUERIES[options.name](spark, options.tables)
    if options.out is None:
        return result_df
    result_df.write.parquet(options.out)
    return f"Wrote {options.out}"


_ARGUMENTS = {
    "lake": {"help": "root folder of the stored tables"},
    "master": {"help": "the master CSV: a file, or a folder of parts"},
    "landing": {"help": "folder that holds FEED/dt=YYYY-MM-DD/orders_YYYYMMDD.csv"},
    "stage": {"help": "folder of dt=YYYY-MM-DD folders"},
    "inboxes": {"help": "folder with one subfolder per input table"},
    "notices": {"help": "folder in which Parquet files of the store's notices arrive"},
    "time": {"type": datetime.fromisoformat, "help": "YYYY-MM-DD HH:MM:SS, in UTC"},
    "tables": {"help": "folder of input tables; for the fact table, a lake will do"},
    "day": {"type": run_date, "help": "YYYY-MM-DD"},
    "days": {"type": run_date, "nargs": "+", "help": "YYYY-MM-DD"},
    "statement": {"help": "the text of the statement"},
    "action": {"choices": ["validate", "load", "salvage"]},
    "damage": {"choices": ["double-loads", *_VALUE_REPAIRS, "interrupted"]},
    "job": {"choices": list(STREAMS)},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--day": {"type": run_date, "help": "only this day"},
    "--first-day": {
        "type": run_date,
        "default": FIRST_DAY,
        "help": "default: %(default)s",
    },
    "--last-day": {"type": run_date, "help": "default: the latest day with rows"},
    "--days-per-part": {"type": int, "help": "record progress after this many days"},
    "--single-line": {"action": "store_true", "help": "no field holds a line break"},
    "--append": {
        "action": "store_true",
        "help": "add the rows again instead of replacing them",
    },
    "--strict": {"action": "store_true", "help": "fail on a day without rows"},
    "--by-order": {"action": "store_true", "help": "replace orders instead of days"},
    "--file-prefix": {"default": LANDING.file_prefix, "help": "default: %(default)s"},
    "--every": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--out": {"help": "write the result as Parquet to this new folder"},
}

_MASTER_ARGS = ["lake", "master", "--single-line"]
_DATE_RANGE_ARGS = ["--first-day", "--last-day"]

# Handlers receive a Lake if the command has a "lake" argument, otherwise the SparkSession.
_COMMANDS = {
    "run-day": (_run_day, [*_MASTER_ARGS, "day"]),
    "backfill": (_backfill, [*_MASTER_ARGS, *_DATE_RANGE_ARGS, "--days-per-part"]),
    "ingest": (_ingest, [*_MASTER_ARGS, *_DATE_RANGE_ARGS]),
    "validate": (_validate, ["lake", "days"]),
    "curate": (_curate, ["lake", "--day"]),
    "load": (_load, ["lake", "days", "--append"]),
    "check": (_check, ["lake", *_DATE_RANGE_ARGS, "--strict"]),
    "reports": (_publish_reports, ["lake"]),
    "uploads": (_process_uploads, ["action", "lake", "landing", "--file-prefix"]),
    "watch": (_watch_landing_folder, ["lake", "landing", "--file-prefix", "--every"]),
    "follow": (
        _follow_notifications,
        ["lake", "landing", "notices", "--file-prefix", "--every"],
    ),
    "folders": (_show_folder_status, ["lake"]),
    "stream": (_run_stream, ["job", "lake", "inboxes", "--every"]),
    "load-stage": (_load_stage, ["lake", "stage", "--by-order"]),
    "roll-back": (_roll_back, ["lake", "time"]),
    "load-stage-day": (_call_loader, ["lake", "stage", "day"]),
    "list-stage": (_list_stage, ["stage"]),
    "compact": (_compact, ["lake", "--day"]),
    "repair": (_repair, ["damage", "lake"]),
    "sql": (_run_sql, ["lake", "statement"]),
    "query": (_run_query, ["name", "tables", "--out"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderline", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderline").setLevel(logging.INFO)
    spark = build_session()
    try:
        result = options.run(
            Lake(spark, options.lake) if "lake" in options else spark, options
        )
    except (EmptyDaysError, loads.RejectedDaysError, RowCountMismatchError) as exc:
        raise SystemExit(str(exc)) from exc
    if isinstance(result, DataFrame):
        result.show(options.rows, truncate=80)
    elif result is not None:
        print(result)
