"""Test the CLI end to end against files on disk. The order data is synthetic."""

import pytest

from orderline.cli import main
from orderline.plans.marts import published_reports
from orderline.schemas import (
    DROP_NOTICES_SCHEMA,
    RAW_DAY_LINES_SCHEMA,
    STAGED_LINES_SCHEMA,
)
from orderline.sources.lake import Lake
from orderline.streaming.sales import day_totals
from tests.builders import (
    SHORT_HEADER,
    element,
    fact,
    create_df,
    build_object_key,
    line,
    timestamp_at_minute,
    build_notice,
    build_valid_csv_body,
    write_file,
)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def master_file(tmp_path):
    records = ["A,1/2/2015,C,P,1.25,123", "B,1/4/2015,C,P,2,01234", "C,pending,C,P,4,"]
    write_file(
        tmp_path / "master.csv", "\n".join([f"{SHORT_HEADER},Postal Code", *records])
    )
    return tmp_path / "master.csv"


def test_master_file_to_report_end_to_end(run, spark, lake, master_file, tmp_path):
    assert (
        run("run-day", lake.root, master_file, "2015-01-03") == "2015-01-03: skipped\n"
    )
    assert run("backfill", lake.root, master_file).count("Validated 1 rows") == 2
    with pytest.raises(SystemExit, match="2015-01-03"):
        run("check", lake.root, "--strict")
    assert "top_states" in run("reports", lake.root)
    assert "3.25" in run(
        "sql", lake.root, "SELECT ROUND(SUM(sales), 2) FROM FACT_ORDER_LINE"
    )
    run("query", "monthly_sales", lake.root, "--out", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("2015-01", 3.25)]


def test_individual_steps_and_maintenance_commands(run, lake, master_file):
    assert "2 day(s), quarantined 1" in run(
        "ingest", lake.root, master_file, "--single-line"
    )
    assert "Validated 1 rows" in run("validate", lake.root, "2015-01-02")
    assert "1 day(s)" in run("curate", lake.root, "--day", "2015-01-02")
    assert "2015-01-02" in run("list-stage", lake.curated.path)
    for _ in range(2):
        assert (
            run("load", lake.root, "2015-01-02", "--append")
            == "OK: loaded 2015-01-02\n"
        )
    assert "1 day(s)" in run("compact", lake.root)
    assert "pending" in run("repair", "interrupted", lake.root)
    assert "2015-01-02" in run("repair", "double-loads", lake.root)
    assert "1 day(s)" in run("repair", "postal-codes", lake.root)
    assert [row.postal_code for row in lake.fact.read().collect()] == ["00123"]


def test_rejected_day_and_malformed_date_exit_with_error(run, lake, tmp_path):
    write_file(tmp_path / "master.csv", "Order Date\n1/4/2015\n")
    with pytest.raises(SystemExit, match="Missing columns"):
        run("run-day", lake.root, tmp_path / "master.csv", "2015-01-04")
    run("curate", lake.root)
    with pytest.raises(SystemExit, match="Missing columns"):
        run("load", lake.root, "2015-01-04")
    assert lake.fact.read().isEmpty()
    with pytest.raises(SystemExit, match="2015-01-05: rejected: No data rows found"):
        run("validate", lake.root, "2015-01-05")
    with pytest.raises(SystemExit, match="2"):
        run("load", lake.root, "4 January")


def test_batch_and_streaming_loads_of_landing_directory_match(run, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    write_file(landing_dir / build_object_key(), build_valid_csv_body("A", "B"))
    write_file(landing_dir / build_object_key("broken"), SHORT_HEADER)
    run("watch", lake.root, landing_dir)
    assert sorted(row.ok for row in lake.markers.read().collect()) == [False, True]
    assert "No data rows found" in run("uploads", "validate", lake.root, landing_dir)
    assert "3.0" in run("query", "daily_sales", lake.root)
    assert "0 day(s)" in run("uploads", "load", lake.root, landing_dir)
    batch_lake = Lake(lake.spark, str(tmp_path / "other"))
    assert "1 day(s)" in run("uploads", "load", batch_lake.root, landing_dir)
    for table in (lake.fact, batch_lake.fact):
        assert sorted(row.order_id for row in table.read().collect()) == ["A", "B"]


def test_notifications_propagate_overwritten_and_empty_files_to_reports(
    run, spark, lake, tmp_path
):
    def upload_and_get_total(notice_id, files):
        for key, body in files.items():
            write_file(tmp_path / "landing" / key, body, timestamp_at_minute(0))
        notices = [
            build_notice(
                notice_id, 0, *map(element, [*files, build_object_key("gone")])
            )
        ]
        create_df(spark, DROP_NOTICES_SCHEMA, notices).write.parquet(
            lake.path("notices"), mode="append"
        )
        run("follow", lake.root, tmp_path / "landing", lake.path("notices"))
        return published_reports(lake).read(["monthly"]).first().total_sales

    write_file(
        tmp_path / "landing" / build_object_key("quiet"),
        build_valid_csv_body("unannounced"),
    )
    assert (
        upload_and_get_total(
            1,
            {
                build_object_key("a [b] 5%"): build_valid_csv_body("A"),
                build_object_key("empty"): b"",
            },
        )
        == 1.5
    )
    lake.fact.daily.create(fact(spark, [line(4, sales=10.0)]))
    assert (
        upload_and_get_total(
            2, {build_object_key("a [b] 5%"): build_valid_csv_body("B", "C")}
        )
        == 13
    )
    output = run("folders", lake.root)
    assert all(
        text in output for text in ("No data rows", "no such key", "Validated 2 rows")
    )
    assert "quiet" not in output


def test_stage_load_rollback_and_stream_commands(run, spark, lake):
    stage_table = lake.table("stage", STAGED_LINES_SCHEMA)
    stage_table.create(
        create_df(
            spark,
            STAGED_LINES_SCHEMA,
            [line(file_name="a.parquet", staged_at=timestamp_at_minute(0))],
        )
    )
    assert "1 day(s)" in run("load-stage", lake.root, stage_table.path)
    assert "1 in the day" in run(
        "load-stage-day", lake.root, stage_table.path, "2015-01-04"
    )
    assert "removed" in run("roll-back", lake.root, "2015-01-01 00:00:00")

    incoming_df = create_df(
        spark, RAW_DAY_LINES_SCHEMA, [{"order_date": "1/4/2015", "sales": "2"}]
    )
    incoming_df.write.parquet(lake.path("inboxes/raw_day_lines"))
    run("stream", "day-totals", lake.root, lake.path("inboxes"))
    assert day_totals(lake).read().first().total_sales == 2
