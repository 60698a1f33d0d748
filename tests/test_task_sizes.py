"""Tests that steps holding full rows in memory scale by task count rather than task size."""

from collections import Counter

import pytest
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from orderline import session
from orderline.plans import loads, queries
from orderline.quality.fact import infer_load_counts
from orderline.session import scoped_settings
from orderline.sources import partitioned
from orderline.sources.tables import read_table
from tests.builders import fact, line, timestamp_at_minute, write_tables

N_FILES = 6
N_LINES = 6000
TASK_ROWS = 1500


@pytest.fixture
def lines(spark, tmp_path, monkeypatch):
    """Yield lines read one file per task, as if on one core. ``city`` holds the Spark partition ID."""
    lines_dir = tmp_path / "lines"
    replicated_df = spark.range(0, N_FILES, 1, N_FILES).crossJoin(
        broadcast(fact(spark, [line(4)]))
    )
    replicated_df.drop("id").write.parquet(str(lines_dir))
    max_file_bytes = max(file.stat().st_size for file in lines_dir.glob("part-*"))
    monkeypatch.setattr(session, "SCAN_BYTES", max_file_bytes, raising=False)
    with scoped_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        partition_id = spark_partition_id().cast("string")
        yield spark.read.parquet(str(lines_dir)).withColumn("city", partition_id)


def test_loads_are_counted_in_tasks_of_bounded_size(spark, lines):
    conf_before = spark.conf.getAll
    assert infer_load_counts(lines).first().n_distinct == N_FILES
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    "job",
    [
        queries.double_load_repair,
        queries.load_append,
        queries.load_call_results,
        queries.load_replace,
        queries.postal_code_repair,
    ],
)
def test_daily_partitions_are_written_from_tasks_of_bounded_size(
    spark, lines, empty_dir, monkeypatch, job
):
    task_counts = []
    original_rebalanced = partitioned.rebalanced

    def rebalanced_spy(df, column):
        task_counts.append(df.rdd.getNumPartitions())
        return original_rebalanced(df, column)

    monkeypatch.setattr(partitioned, "rebalanced", rebalanced_spy)
    monkeypatch.setattr(queries, "read_fact", lambda *_: lines)
    job(spark, empty_dir)
    assert task_counts[0] == N_FILES


@pytest.fixture
def largest_tasks(spark, monkeypatch):
    """Record the maximum rows per input task for each date-partitioned write, with reduced limits."""
    max_row_counts = []
    original_rebalanced = partitioned.rebalanced

    def rebalanced_spy(df, column):
        partition_ids = df.select(spark_partition_id()).toArrow()[0].to_pylist()
        max_row_counts.append(max(Counter(partition_ids).values(), default=0))
        return original_rebalanced(df, column)

    monkeypatch.setattr(partitioned, "rebalanced", rebalanced_spy)
    monkeypatch.setattr(partitioned, "LARGE_SPLIT_ROWS", TASK_ROWS, raising=False)
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        yield max_row_counts


def build_order_lines(n_lines=N_LINES, **overrides):
    return [line(4, order_id=f"O-{i}", **overrides) for i in range(n_lines)]


def build_staged_lines(n_lines=N_LINES):
    return build_order_lines(
        n_lines, file_name="a.parquet", staged_at=timestamp_at_minute(0), city="staged"
    )


def build_calls(n_calls):
    return [
        {"call_id": i, "run_ds": "2015-01-04", "called_at": timestamp_at_minute(1)}
        for i in range(n_calls)
    ]


def count_by_order_and_city(rows):
    return Counter((row["order_id"], row["city"]) for row in rows)


@pytest.mark.parametrize(
    ("n_lines", "n_shuffles"), [(TASK_ROWS, 1), (TASK_ROWS + 1, 2)]
)
def test_only_large_splits_trigger_second_shuffle(
    spark, monkeypatch, capsys, n_lines, n_shuffles
):
    monkeypatch.setattr(partitioned, "LARGE_SPLIT_ROWS", TASK_ROWS)
    df = spark.range(0, 2 * n_lines, 1, 2).select(
        expr("date_from_unix_date(int(id)) AS dt")
    )
    partitioned.rebalanced(partitioned.ensure_small_splits(df)).explain()
    assert capsys.readouterr().out.count("Exchange") == n_shuffles


@pytest.mark.parametrize(
    ("n_stored", "n_staged", "n_calls"),
    [(N_LINES, 1, 1), (1, N_LINES, 1), (1, 100, 60)],
)
def test_append_limits_task_size_for_large_row_groups_and_many_calls(
    spark, tmp_path, largest_tasks, n_stored, n_staged, n_calls
):
    stored_rows = build_order_lines(n_stored, city="stored")
    staged_rows = build_staged_lines(n_staged)
    tables = {
        "fact_order_line": stored_rows,
        "staged_lines": staged_rows,
        "load_calls": build_calls(n_calls),
    }
    loaded_df = queries.load_append(spark, write_tables(tmp_path, tables))
    assert count_by_order_and_city(loaded_df.collect()) == count_by_order_and_city(
        stored_rows + staged_rows * n_calls
    )
    assert max(largest_tasks) <= TASK_ROWS


def test_load_calls_limit_task_size_for_large_row_group(spark, tmp_path, largest_tasks):
    tables = {"staged_lines": build_staged_lines(), "load_calls": build_calls(2)}
    results = queries.load_call_results(spark, write_tables(tmp_path, tables)).collect()
    assert [(row.rows_loaded, row.rows_in_day) for row in results] == [
        (N_LINES, N_LINES)
    ] * 2
    assert 0 < max(largest_tasks) <= TASK_ROWS


def test_load_with_rollback_support_limits_task_size(spark, tmp_path, largest_tasks):
    newer_rows = build_order_lines(
        file_name="b.parquet", staged_at=timestamp_at_minute(1), sales=2.0
    )
    tables = {"staged_lines": build_staged_lines() + newer_rows}
    day_summary = queries.load_rollback(spark, write_tables(tmp_path, tables)).first()
    assert (day_summary.rows_after, day_summary.sales_after) == (N_LINES, 2 * N_LINES)
    assert max(largest_tasks) <= TASK_ROWS


def test_partition_overwrite_limits_task_size_for_large_row_group(
    spark, lake, tmp_path, largest_tasks
):
    tables = {
        "fact_order_line": build_order_lines(city="stored"),
        "staged_lines": build_staged_lines(),
    }
    data_dir = write_tables(tmp_path, tables)
    loads.replace_staged_days(
        lake.fact.daily, read_table(spark, data_dir, "staged_lines")
    )
    for loaded_df in (lake.fact.read(), queries.load_replace(spark, data_dir)):
        assert count_by_order_and_city(loaded_df.collect()) == count_by_order_and_city(
            build_staged_lines()
        )
    assert max(largest_tasks) <= TASK_ROWS


def test_postal_code_repair_limits_task_size_for_large_row_group(
    spark, tmp_path, largest_tasks
):
    data_dir = write_tables(
        tmp_path, {"fact_order_line": build_order_lines(postal_code="1234.0")}
    )
    report = queries.postal_code_repair(spark, data_dir).collect()
    assert report == [("1234.0", "01234", "repaired", N_LINES)]
    assert 0 < max(largest_tasks) <= TASK_ROWS


def test_rewrite_limits_task_size_for_single_partition_transform_output(
    spark, lake, largest_tasks
):
    lake.fact.daily.create(fact(spark, [line(4)]))
    updated_rows = build_order_lines(city="changed")
    lake.fact.daily.rewrite(
        ["2015-01-04"], lambda _: fact(spark, updated_rows).coalesce(1)
    )
    assert count_by_order_and_city(
        lake.fact.read().collect()
    ) == count_by_order_and_city(updated_rows)
    assert max(largest_tasks) <= TASK_ROWS
