"""Streaming tests covering out-of-order edge-case rows, restarts, and batch reprocessing."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from orderline.catalog import QUERIES
from orderline.schemas import (
    DROP_NOTICES_SCHEMA,
    FACT_SCHEMA,
    RAW_DAY_LINES_SCHEMA,
    RAW_DROPS_SCHEMA,
    STAGED_LINES_SCHEMA,
)
from orderline.streaming import lines, notices, queries, sales, uploads
from orderline.streaming.runner import replay
from tests.builders import (
    list_data_files,
    changed_partitions,
    list_files_by_partition,
    drop,
    element,
    create_df,
    build_object_key,
    line,
    timestamp_at_minute,
    build_notice,
    shuffled_batches,
    build_valid_csv_body,
)
from tests.comparison import assert_matches_spec


def deliver(lake, job, schema, rows):
    """Deliver one micro-batch and run the job until it has been processed."""
    replay(lake, job, [create_df(lake.spark, schema, rows)])


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_results_are_unaffected_by_arrival_order_and_batch_reprocessing(
    spark, odd_dir, monkeypatch, name
):
    deleted_commits = []

    def replay_with_crash(lake, job, *sources):
        def restart_with_second_batch_uncommitted(lake, *streams):
            for commit in Path(lake.root).glob("progress/*/commits/*1*"):
                commit.unlink()
                deleted_commits.append(commit)
            return job(lake, *streams)

        replay(lake, restart_with_second_batch_uncommitted, *sources)

    monkeypatch.setattr(queries, "replay", replay_with_crash)
    monkeypatch.setattr(queries, "batches_by_time", lambda df, _: shuffled_batches(df))
    assert_matches_spec(QUERIES[name](spark, odd_dir), name, odd_dir)
    assert deleted_commits


def test_only_newer_valid_file_replaces_rows_for_same_feed_and_day(lake):
    next_day_key = build_object_key(day="2015-01-05")
    first_batch = [
        drop(1, build_valid_csv_body("wrong")),
        drop(
            2, build_valid_csv_body("other feed"), object_key=build_object_key("other")
        ),
        drop(3, build_valid_csv_body("next day"), object_key=next_day_key),
    ]
    deliver(lake, uploads.keep_loading, RAW_DROPS_SCHEMA, first_batch)
    table = lake.fact.parts()[1]
    files_before = list_files_by_partition(table.path)
    second_batch = [
        drop(4, build_valid_csv_body("corrected"), at=5),
        drop(5, b"", at=5, object_key=next_day_key),
        drop(6, build_valid_csv_body("outdated"), at=-5, object_key=next_day_key),
    ]
    deliver(lake, uploads.keep_loading, RAW_DROPS_SCHEMA, second_batch)

    order_ids = sorted(row.order_id for row in lake.fact.read().collect())
    assert order_ids == ["corrected", "next day", "other feed"]
    assert changed_partitions(table.path, files_before) == {"2015-01-04"}
    assert uploads.validation_log(lake).read().count() == 6

    existing_files = list_data_files(lake.fact.path)
    new_feed_drop = drop(
        7, build_valid_csv_body("A"), object_key=build_object_key("new")
    )
    deliver(lake, uploads.keep_loading, RAW_DROPS_SCHEMA, [new_feed_drop])
    assert (
        existing_files < list_data_files(lake.fact.path)
        and lake.fact.read().count() == 4
    )


def test_marker_update_rewrites_only_its_week_and_insert_rewrites_nothing(lake):
    def build_drops(minute, *object_keys):
        return [
            drop(10 * minute + i, b"", at=minute, object_key=key)
            for i, key in enumerate(object_keys)
        ]

    deliver(
        lake,
        uploads.keep_markers,
        RAW_DROPS_SCHEMA,
        build_drops(0, build_object_key(), build_object_key(day="2015-01-05")),
    )
    files_before = list_data_files(lake.markers.path)
    deliver(
        lake,
        uploads.keep_markers,
        RAW_DROPS_SCHEMA,
        build_drops(1, build_object_key(), build_object_key("new", "2015-01-05")),
    )
    rewritten_files = files_before - list_data_files(lake.markers.path)
    assert {file.parent.name for file in rewritten_files} == {"week=2014-12-29"}
    assert sorted(row.drop_id for row in lake.markers.read().collect()) == [1, 10, 11]


def test_stale_version_is_ignored_and_current_version_is_appended(lake):
    def build_versioned_line(day, minute):
        return line(day, file_name="a.parquet", staged_at=timestamp_at_minute(minute))

    table = lines.loaded_versions(lake)
    deliver(
        lake,
        lines.keep_newest_versions,
        STAGED_LINES_SCHEMA,
        [build_versioned_line(3, 0), build_versioned_line(4, 0)],
    )
    files_before = list_files_by_partition(table.path)
    deliver(
        lake,
        lines.keep_newest_versions,
        STAGED_LINES_SCHEMA,
        [build_versioned_line(3, -1), build_versioned_line(4, 0)],
    )
    assert changed_partitions(table.path, files_before) == {"2015-01-04"}
    assert (
        files_before["2015-01-04"] < list_files_by_partition(table.path)["2015-01-04"]
    )
    assert table.read().count() == 3


def test_undated_lines_and_invalid_notices_are_quarantined(lake):
    rows = [
        {"folder_dt": folder_dt, "arrived_at": timestamp_at_minute(0)}
        for folder_dt in ("2015-01-04", "latest")
    ]
    deliver(lake, lines.keep_curating, RAW_DAY_LINES_SCHEMA, rows)
    assert [row.folder_dt for row in lines.read_quarantined_lines(lake).collect()] == [
        "latest"
    ]

    for _ in range(2):
        deliver(
            lake,
            notices.keep_notice_log,
            DROP_NOTICES_SCHEMA,
            [build_notice(1, 0), build_notice(1, 0)],
        )
    assert notices.quarantined_notices(lake).read().count() == 1


@pytest.mark.parametrize("n_contenders", [10, 1000])
def test_refund_promotes_eleventh_customer_to_leaderboard(
    lake, monkeypatch, n_contenders
):
    monkeypatch.setattr(sales, "N_CONTENDERS", n_contenders)

    def deliver_and_get_leaderboard(rows):
        deliver(lake, sales.keep_customer_board, FACT_SCHEMA, rows)
        return {row.customer_id for row in sales.customer_board(lake).read().collect()}

    before = deliver_and_get_leaderboard(
        [line(customer_id=f"C-{n}", sales=float(n)) for n in range(-3, 12)]
    )
    totals_files = list_data_files(sales.customer_totals(lake).path)
    after = deliver_and_get_leaderboard([line(customer_id="C-11", sales=-11.0)])
    assert (before - after, after - before) == ({"C-11"}, {"C-1"})
    assert totals_files < list_data_files(sales.customer_totals(lake).path)
    assert deliver_and_get_leaderboard(
        [line(customer_id="C--3", sales=9.0)]
    ) - after == {"C--3"}


def collect_alerted_drop_ids(lake, drops, sent_notices):
    sources = [create_df(lake.spark, RAW_DROPS_SCHEMA, drops)], [
        create_df(lake.spark, DROP_NOTICES_SCHEMA, sent_notices)
    ]
    replay(lake, notices.keep_alerts, *sources)
    return sorted(row.drop_id for row in notices.alerts(lake).read().collect())


def test_alert_is_cleared_when_matching_notice_arrives(lake):
    end_of_january = 27 * 24 * 60 - 10
    assert collect_alerted_drop_ids(lake, [drop(1, b"", at=end_of_january)], []) == [1]
    assert (
        collect_alerted_drop_ids(
            lake,
            [],
            [build_notice(1, end_of_january + 30, element(build_object_key()))],
        )
        == []
    )


def test_uploads_with_min_and_max_timestamps_trigger_alerts(lake):
    drops = [
        drop(1, b"", dropped_at=datetime.min),
        drop(2, b"", dropped_at=datetime.max),
    ]
    assert collect_alerted_drop_ids(lake, drops, []) == [1, 2]
