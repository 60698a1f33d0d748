"""Test daily runs and backfills: validation, idempotency, retries and recovery."""

from pathlib import Path

import pytest

from orderline.plans import backfill, daily, marts
from orderline.plans.retries import Retry
from orderline.schedule import InvalidRunDateError
from orderline.sources.partitioned import (
    RowCountMismatchError,
    get_partition_sizes,
    get_partition_values,
)
from tests.builders import (
    SHORT_HEADER,
    changed_partitions,
    list_files_by_partition,
    fact,
    line,
    master,
    build_valid_csv_body,
    write_file,
)

NO_DELAY_RETRY = Retry(delay=0)


def test_run_day_is_idempotent_and_preserves_other_partitions(spark, lake):
    lake.fact.daily.create(fact(spark, [line(3), line(4, order_id="stale")]))
    files_before = list_files_by_partition(lake.fact.daily.path)
    master_df = master(spark, ["1/4/2015", "01/04/2015", "1/5/2015"]).drop("ship_date")
    assert [daily.run_day(lake, master_df, "2015-01-04") for _ in range(2)] == [
        "loaded",
        "loaded",
    ]

    assert changed_partitions(lake.fact.daily.path, files_before) == {"2015-01-04"}
    loaded_rows = lake.fact.read(["2015-01-04"]).collect()
    assert sorted(row.order_id for row in loaded_rows) == ["O-0", "O-1"]
    assert {
        (row.order_date_key, row.ship_date_key, row.postal_code) for row in loaded_rows
    } == {(20150104, None, "01234")}
    assert [row.message for row in lake.day_markers.read().collect()] == [
        "Validated 2 rows"
    ]


def test_empty_or_invalid_day_leaves_fact_and_curated_tables_unchanged(spark, lake):
    lake.fact.daily.create(fact(spark, [line(3), line(4)]))
    files_before = list_files_by_partition(lake.fact.daily.path)
    master_df = master(spark, ["1/4/2015"])
    assert daily.run_day(lake, master_df, "2015-01-03") == "skipped"
    assert daily.run_day(lake, master_df.drop("sales"), "2015-01-04") == "rejected"
    with pytest.raises(InvalidRunDateError):
        daily.run_day(lake, master_df, "2015-01-04/..")

    assert lake.day_markers.read().first().message == "Missing columns: ['sales']"
    assert (
        list_files_by_partition(lake.fact.daily.path) == files_before
        and not lake.curated.holds()
    )


def test_raw_partition_validation_reports_most_severe_file_error(lake):
    # The malformed files are synthetic test data.
    files_by_day = {
        "2015-01-02": [
            build_valid_csv_body("A", '"two\nlines"'),
            build_valid_csv_body("B"),
            SHORT_HEADER,
        ],
        "2015-01-03": [build_valid_csv_body("A"), build_valid_csv_body("B") + b"\xff"],
        "2015-01-04": [build_valid_csv_body("A"), "Order ID,Order Date,Sales\n1,2,3"],
        "2015-01-05": [SHORT_HEADER + "\n\n"],
        "2015-01-06": [""],
    }
    for day, files in files_by_day.items():
        for index, content in enumerate(files):
            write_file(Path(lake.raw.path, f"dt={day}", f"{index}.csv"), content)
    daily.validate_days(lake, list(files_by_day))
    assert [row.message for row in lake.day_markers.read().orderBy("dt").collect()] == [
        "Validated 3 rows",
        "Decode error: expected UTF-8 CSV",
        "Missing columns: ['customer id', 'product id']",
        "No data rows found",
        "No data rows found",
    ]
    assert daily.passed_days(lake, list(files_by_day)) == {"2015-01-02": 3}


@pytest.mark.parametrize(
    "validated", [{"2015-01-04": 2}, {"2015-01-04": 1, "2015-01-05": 1}]
)
def test_post_load_check_detects_missing_rows(spark, lake, validated):
    lake.fact.daily.create(fact(spark, [line(4)]))
    with pytest.raises(RowCountMismatchError):
        daily.check_loaded(lake, validated)


def test_step_is_retried_at_most_twice():
    attempts = []

    def flaky_step(n_failures):
        attempts.append(n_failures)
        if attempts.count(n_failures) <= n_failures:
            raise ConnectionError
        return "done"

    assert NO_DELAY_RETRY.run(flaky_step, 2) == "done"
    with pytest.raises(ConnectionError):
        NO_DELAY_RETRY.run(flaky_step, 3)
    assert attempts == [2, 2, 2, 3, 3, 3]


def test_retry_after_post_write_failure_does_not_duplicate_rows(
    spark, lake, monkeypatch
):
    original_load_days = daily.load_days
    failures = [ConnectionError()]

    def flaky_load(*args):
        original_load_days(*args)
        if failures:
            raise failures.pop()

    monkeypatch.setattr(daily, "load_days", flaky_load)
    assert (
        daily.run_day(lake, master(spark, ["1/4/2015"]), "2015-01-04", NO_DELAY_RETRY)
        == "loaded"
    )
    assert lake.fact.read().count() == 1 and not failures


@pytest.mark.parametrize("state, n_finished", [("loaded", 1), ("recorded", 2)])
def test_interrupted_backfill_resumes_from_checkpoint(spark, lake, state, n_finished):
    dates = ["1/2/2015", "1/3/2015", "1/3/2015", "1/5/2015", "1/1/2015", "soon", None]
    master_df = master(spark, dates)
    for progress in backfill.iter_backfill_steps(lake, master_df, days_per_part=1):
        if (progress.part_no, progress.state) == (2, state):
            break
    finished_days = get_partition_values(backfill.read_finished_days(lake))
    zone_paths = [lake.raw.path, lake.curated.path, lake.fact.daily.path]
    files_before = [list_files_by_partition(path) for path in zone_paths]

    days = backfill.backfill(lake, master_df)
    assert finished_days == days[:n_finished]
    assert (
        list(map(changed_partitions, zone_paths, files_before))
        == [set(days[n_finished:])] * 3
    )
    assert get_partition_sizes(lake.fact.read()) == {
        "2015-01-02": 1,
        "2015-01-03": 2,
        "2015-01-05": 1,
    }
    reasons = [
        row.reason
        for row in spark.read.parquet(lake.path("ingest_quarantine")).collect()
    ]
    assert sorted(reasons) == ["bad_order_date", "before_start", "missing_order_date"]


def test_each_report_is_published_to_its_own_partition(spark, lake):
    lake.fact.daily.create(fact(spark, [line(4)]))
    marts.publish_reports(lake)
    files_by_partition = list_files_by_partition(lake.path("reports"))
    assert set(files_by_partition) == {
        "daily",
        "monthly",
        "top_states",
        "top_customers",
    }


def test_report_refresh_includes_uploads_without_rescanning_daily_rows(spark, lake):
    lake.fact.daily.create(
        fact(spark, [line(4, state="Ohio", customer_id="C"), line(None)])
    )
    marts.refresh_reports(lake)
    for file in Path(lake.fact.daily.path).rglob("part-*"):
        file.write_bytes(
            b"unreadable"
        )  # Deliberately corrupt the file so that a rescan would fail.
    uploaded_df = fact(
        spark, [line(4, state="Ohio", sales=2.5), line(5, customer_id="C", sales=4.0)]
    )
    lake.fact.lane(3).append(uploaded_df.selectExpr("*", "'shop' AS folder"))
    assert sorted(marts.refresh_reports(lake).collect()) == [
        ("daily", 1, "2015-01-04", 3.5),
        ("daily", 2, "2015-01-05", 4.0),
        ("daily", 3, None, 1.0),
        ("monthly", 1, "2015-01", 7.5),
        ("monthly", 2, None, 1.0),
        ("top_customers", 1, "C", 5.0),
        ("top_customers", 2, None, 3.5),
        ("top_states", 1, None, 5.0),
        ("top_states", 2, "Ohio", 3.5),
    ]
