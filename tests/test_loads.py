"""Tests for the loader and fact table maintenance: which partitions and files each job modifies."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderline.analytics.dimensions import products
from orderline.operators import repairs
from orderline.plans import history, loads, maintenance, marts
from orderline.plans.queries import fact_compaction, postal_code_repair
from orderline.plans.retries import Retry
from orderline.quality.fact import EmptyDaysError, check_day, check_days
from orderline.schedule import InvalidRunDateError
from orderline.schemas import STAGE_FILES_SCHEMA, STAGED_LINES_SCHEMA
from orderline.sources.lake import Lake
from orderline.sources.partitioned import get_partition_sizes
from orderline.sources.tables import read_table
from orderline.sql_specs import load_sql_spec
from tests.builders import (
    changed_partitions,
    list_files_by_partition,
    fact,
    create_df,
    january_date,
    line,
    timestamp_at_minute,
    shuffled_batches,
    write_tables,
)
from tests.comparison import assert_matches_spec, assert_same_rows, fetch_sql_rows


def create_staged_df(spark, rows):
    defaults = {"file_name": "a.parquet", "staged_at": timestamp_at_minute(0)}
    return create_df(spark, STAGED_LINES_SCHEMA, [{**defaults, **row} for row in rows])


def test_reload_overwrites_partition_unless_append_is_set(spark, lake):
    lake.curated.create(fact(spark, [line(4), line(4), line(5)]))
    for append, n_rows in [(False, 2), (True, 4), (False, 2)]:
        assert loads.load_days(lake, ["2015-01-04"], append=append) == [
            "OK: loaded 2015-01-04"
        ]
        assert get_partition_sizes(lake.fact.read()) == {"2015-01-04": n_rows}
    with pytest.raises(InvalidRunDateError):
        loads.load_days(lake, ["*"])


def test_parquet_load_matches_columns_by_name_and_aborts_on_type_mismatch(lake):
    partition_dir = Path(lake.curated.path, "dt=2015-01-04")
    partition_dir.mkdir(parents=True)
    drifted_table = pa.table({"SALES": [2.5], "extra": [1], "Order_Id": ["A"]})
    pq.write_table(drifted_table, partition_dir / "a.parquet")
    loads.load_days(lake, ["2015-01-04"])
    pq.write_table(pa.table({"sales": ["text"]}), partition_dir / "b.parquet")
    with pytest.raises(Exception, match="PARQUET_COLUMN_DATA_TYPE_MISMATCH"):
        loads.load_days(lake, ["2015-01-04"])
    assert lake.fact.read().select("order_id", "sales", "city").collect() == [
        ("A", 2.5, None)
    ]


def test_aborted_partitions_are_reported_and_skipped_entirely(spark, lake):
    files = [(1, 3, [["1"], ["2"]]), (2, 4, [["1"]]), (3, 4, [["2"], ["two"], []])]
    defaults = {"file_name": "a.parquet", "column_names": ["Sales"]}
    rows = [
        {"file_id": i, "dt": january_date(day), "records": r, **defaults}
        for i, day, r in files
    ]
    aborted_df = loads.load_by_name(lake, create_df(spark, STAGE_FILES_SCHEMA, rows))
    assert aborted_df.collect() == [(january_date(4), 2, (3, 2, "sales", "two"))]
    assert get_partition_sizes(lake.fact.read()) == {"2015-01-03": 2}


def test_loader_returns_status_and_row_counts_per_call(spark, lake):
    lake.fact.daily.create(fact(spark, [line(3), line(4)]))
    staged_df = create_staged_df(
        spark, [line(4), line(4), line(4, staged_at=timestamp_at_minute(-5)), line(5)]
    )
    run_dates = ["2015-01-04", "2015-01-03", "../2015-01-05"]
    assert [
        tuple(loads.call_loader(lake.fact.daily, staged_df, run_date))
        for run_date in run_dates
    ] == [
        ("2015-01-04", "OK: loaded 2015-01-04", 2, 2),
        ("2015-01-03", "OK: loaded 2015-01-03", 0, 1),
        ("../2015-01-05", "Rejected: invalid run date", 0, None),
    ]
    assert get_partition_sizes(lake.fact.read()) == {"2015-01-03": 1, "2015-01-04": 2}


def test_upsert_removes_moved_order_from_old_partitions(spark, lake):
    rows = [line(2, order_id="stays"), line(3), line(None), line(4, order_id=None)]
    lake.fact.daily.create(fact(spark, rows))
    untouched_files = list_files_by_partition(lake.fact.daily.path)["2015-01-02"]
    staged_df = create_staged_df(
        spark, [line(4), line(4), line(9, staged_at=timestamp_at_minute(-1))]
    )
    assert loads.upsert_orders(lake.fact.daily, staged_df) == [
        "2015-01-03",
        "2015-01-04",
        None,
    ]
    assert loads.upsert_orders(lake.fact.daily, staged_df) == ["2015-01-04"]
    assert get_partition_sizes(lake.fact.read()) == {"2015-01-02": 1, "2015-01-04": 3}
    assert (
        list_files_by_partition(lake.fact.daily.path)["2015-01-02"] == untouched_files
    )


def test_duplicate_load_repair_is_idempotent_and_logged(spark, lake):
    batch = [line(4), line(4), line(4, order_id="B")]
    lake.fact.daily.create(
        fact(spark, [*batch * 3, line(3), line(3), line(3, order_id="B")])
    )
    files_before = list_files_by_partition(lake.fact.daily.path)
    maintenance.repair_double_loads(lake)
    assert maintenance.repair_double_loads(lake).count() == 0
    assert changed_partitions(lake.fact.daily.path, files_before) == {"2015-01-04"}
    assert get_partition_sizes(lake.fact.read()) == {"2015-01-03": 3, "2015-01-04": 3}
    assert spark.read.parquet(lake.path("load_repairs")).collect() == [
        (january_date(4), 3, 6)
    ]


def test_value_repairs_rewrite_only_affected_partitions_without_data_loss(spark, lake):
    columns = ["postal_code", "order_date_key", "ship_date_key"]
    valid_values = ("01234", 20150101, None)
    expected_repairs = {
        ("1234.0", 150103, 150109): ("01234", 20150103, 20150109),
        ("n/a", None, 20160231): ("n/a", 20150104, 20160231),
    }
    rows = [line(4, **dict(zip(columns, values))) for values in expected_repairs]
    lake.fact.daily.create(
        fact(spark, [*rows, line(3, **dict(zip(columns, valid_values)))])
    )
    repair_exprs = {**repairs.postal_codes(), **repairs.date_keys()}
    assert maintenance.repair_values(lake.fact, repair_exprs) == ["2015-01-04"]
    assert maintenance.repair_values(lake.fact, repair_exprs) == []
    assert_same_rows(
        lake.fact.read().select(columns).collect(),
        [valid_values, *expected_repairs.values()],
    )


def test_compaction_merges_only_fragmented_partitions_and_preserves_rows(spark, lake):
    lake.fact.daily.append(fact(spark, [line(3), line(4), line(None)]))
    initial_files = list_files_by_partition(lake.fact.daily.path)
    lake.fact.daily.append(fact(spark, [line(4), line(None, sales=float("nan"))]))
    assert (
        initial_files["2015-01-04"]
        < list_files_by_partition(lake.fact.daily.path)["2015-01-04"]
    )

    rows = lake.fact.read().collect()
    assert maintenance.compact(lake.fact.daily).filter("compacted").count() == 2
    files = list_files_by_partition(lake.fact.daily.path)
    assert files["2015-01-03"] == initial_files["2015-01-03"]
    assert [len(names) for names in files.values()] == [1, 1, 1]
    assert_same_rows(lake.fact.read().collect(), rows)


def test_compaction_report_has_row_count_and_sales_per_partition(spark, odd_dir):
    report = fact_compaction(spark, odd_dir).collect()
    totals_sql = f"SELECT dt, count(*), round(sum(amount), 2)::DOUBLE FROM ({load_sql_spec('fact_rows')})"
    assert_same_rows(
        [row[:3] for row in report],
        fetch_sql_rows(odd_dir, f"{totals_sql} GROUP BY dt"),
    )
    assert max(row.files_before for row in report) > 1
    assert {row.files_after for row in report} == {1}


def test_product_merge_is_idempotent_and_independent_of_batching(spark, lake, odd_dir):
    batches = shuffled_batches(read_table(spark, odd_dir, "master_lines"))
    for batch_id in (0, 1, 1, 2):
        marts.merge_products(lake, batches[batch_id], batch_id)
    assert_matches_spec(
        products(marts.product_table(lake).read()), "product_dimension", odd_dir
    )


def test_strict_check_raises_on_empty_day(spark):
    fact_df = fact(spark, [line(2), line(4)])
    assert check_day(fact_df, "2015-01-04", strict=True).collect() == [
        (january_date(4), 1, 1)
    ]
    assert check_day(fact_df, "2015-01-09").collect() == [(january_date(9), 0, 0)]
    with pytest.raises(EmptyDaysError, match="2015-01-03"):
        check_days(fact_df, strict=True)


def test_postal_code_query_persists_repaired_table(spark, lake, tmp_path, monkeypatch):
    codes = {
        "1234.0": "01234",
        " 501 ": "00501",
        "n/a": "n/a",
        "12345-6789": "12345-6789",
    }
    tables_dir = write_tables(
        tmp_path, {"fact_order_line": [line(postal_code=c) for c in codes]}
    )
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    postal_code_repair(spark, tables_dir)
    assert sorted(row.postal_code for row in lake.fact.read().collect()) == sorted(
        codes.values()
    )


def orders_by_day(lake):
    return sorted((row.dt.day, row.order_id) for row in lake.fact.read().collect())


@pytest.mark.parametrize("stops_before", ["started", "done", "undone"])
def test_rollback_restores_partitions_despite_job_failure(
    spark, lake, monkeypatch, stops_before
):
    lake.fact.daily.create(
        fact(spark, [line(day, order_id="first") for day in (2, 3, 4)])
    )
    versions = [(2, 1), (3, 1), (3, 6), (3, 7), (4, 6), (5, 6)]
    staged_df = create_staged_df(
        spark,
        [
            line(day, order_id=f"v{n}", staged_at=timestamp_at_minute(n))
            for day, n in versions
        ],
    )
    original_mark = history._mark
    failures = [ConnectionError()]

    def flaky_mark(lake, entries, state):
        if state == stops_before and failures:
            raise failures.pop()
        original_mark(lake, entries, state)

    monkeypatch.setattr(history, "_mark", flaky_mark)
    Retry(delay=0).run(history.load_with_history, lake, staged_df)
    assert orders_by_day(lake) == [(2, "v1"), (3, "v7"), (4, "v6"), (5, "v6")]
    files_before = list_files_by_partition(lake.fact.daily.path)
    Retry(delay=0).run(history.roll_back, lake, timestamp_at_minute(1))
    assert orders_by_day(lake) == [(2, "v1"), (3, "v1"), (4, "first")] and not failures
    assert "2015-01-02" not in changed_partitions(lake.fact.daily.path, files_before)

    restored_files = list_files_by_partition(lake.fact.daily.path)
    assert {
        row.outcome for row in history.roll_back(lake, timestamp_at_minute(1)).collect()
    } == {"untouched"}
    assert history.load_with_history(lake, staged_df) == []
    assert list_files_by_partition(lake.fact.daily.path) == restored_files
