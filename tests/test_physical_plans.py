"""Tests for the physical plan properties that keep jobs fast on large tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from orderline.analytics.customers import get_top_customers_by_state
from orderline.analytics.sales import top_by_sales
from orderline.operators.ingest import quarantined_rows, slice_days
from orderline.operators.joins import join_lookup
from orderline.operators.staging import get_current_versions
from orderline.operators.validation import judge_drops
from orderline.quality.stage import reconcile
from orderline.quality.uploads import ragged_records
from orderline.schedule import in_date_range
from orderline.session import SKEW_SETTINGS, scoped_settings
from orderline.sources.csv_files import read_master
from orderline.sources.tables import read_fact, read_table
from tests.builders import fact, line, build_valid_csv_body, write_file


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan_text, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


def test_top_n_prunes_columns_and_avoids_full_sort(spark, odd_dir, plan):
    plan_text = plan(top_by_sales(read_fact(spark, odd_dir), "state"))
    assert "ReadSchema: struct<state:string,sales:double>" in plan_text
    assert "TakeOrderedAndProject" in plan_text and "partial_sum" in plan_text
    assert (
        count_plan_nodes(plan_text, "Exchange"),
        count_plan_nodes(plan_text, "Sort"),
    ) == (1, 0)


def test_top_n_per_group_applies_limit_before_shuffle(spark, odd_dir, plan):
    plan_text = plan(get_top_customers_by_state(read_fact(spark, odd_dir)))
    assert count_plan_nodes(plan_text, "WindowGroupLimit") == 2


def test_date_filters_prune_fact_partitions(spark, lake, odd_dir, plan):
    lake.fact.daily.create(fact(spark, [line(3), line(4)]))
    staged_df = read_table(spark, odd_dir, "staged_lines")
    filtered_df = lake.fact.read().filter(in_date_range("2015-01-04", None))
    for df in (filtered_df, reconcile(staged_df, lake.fact.read())):
        assert re.search(r"PartitionFilters: .*2015-01-04", plan(df))


@pytest.mark.parametrize("job", [judge_drops, ragged_records])
def test_upload_checks_avoid_shuffles_and_python_udfs(spark, odd_dir, plan, job):
    plan_text = plan(job(read_table(spark, odd_dir, "raw_drops")))
    assert count_plan_nodes(plan_text, "Exchange") == 0 and "Python" not in plan_text
    assert "EqualTo(bucket,landing)" in plan_text


def test_raw_files_are_scanned_once_without_sort_or_shuffle(lake, plan):
    write_file(Path(lake.raw.path, "dt=2015-01-04/a.csv"), build_valid_csv_body("A"))
    raw = lake.raw.open()
    for plan_text in map(plan, (raw.files(), raw.lines())):
        assert [
            count_plan_nodes(plan_text, name) for name in ("Scan", "Sort", "Exchange")
        ] == [1, 0, 0]


@pytest.mark.parametrize("job", [slice_days, quarantined_rows])
def test_master_records_are_filtered_by_date_before_field_parsing(
    spark, tmp_path, plan, job
):
    write_file(
        tmp_path / "master.csv", 'Order ID,Order Date\n"A,1","1/4/2015"\nB,pending\n'
    )
    df = job(read_master(spark, str(tmp_path / "master.csv")))
    nodes = re.split(r"^\(\d+\) ", plan(df), flags=re.MULTILINE)
    filter_indices = [i for i, node in enumerate(nodes) if node.startswith("Filter")]
    first_split_index = next(i for i, node in enumerate(nodes) if "fields#" in node)
    assert max(filter_indices) < first_split_index and len(df.collect()) == 1


def test_get_current_versions_does_not_shuffle_staged_lines(spark, odd_dir, plan):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(
            get_current_versions(read_table(spark, odd_dir, "staged_lines"))
        )
    assert (
        count_plan_nodes(plan_text, "BroadcastHashJoin"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 1)


def test_lookup_against_aggregate_uses_skew_join(spark, plan):
    skewed_key = when(col("id") % 10 == 0, col("id")).alias("name")
    df = spark.range(0, 50_000, 1, 8).select("id", skewed_key)
    low_threshold_settings = {
        **SKEW_SETTINGS,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with scoped_settings(spark, low_threshold_settings):
        joined_df = join_lookup(df, df.groupBy("name").count(), ["name"])
        assert sum(row["count"] == 45_000 for row in joined_df.collect()) == 45_000
        assert "skew=true" in plan(joined_df)
