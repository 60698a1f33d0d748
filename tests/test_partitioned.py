"""Tests for date-partitioned tables: which partitions a write modifies, and failure recovery."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, spark_partition_id, when

from orderline.session import scoped_settings
from orderline.sources import partitioned
from orderline.sources.partitioned import (
    RowCountMismatchError,
    get_partition_sizes,
    repartition_by_size,
)
from tests.builders import (
    changed_partitions,
    list_files_by_partition,
    fact,
    line,
    write_file,
)


@pytest.fixture
def table(spark, lake):
    lake.fact.daily.create(fact(spark, [line(3), line(4), line(4), line(None)]))
    return lake.fact.daily


def create_date_skewed_df(spark):
    """Create 30,000 distinct order lines, all but 30 of them on the same date."""
    day = when(col("id") % 1000 == 0, "2015-01-03").otherwise("2015-01-04").cast("date")
    df = spark.range(0, 30_000, 1, 6).select(
        day.alias("dt"), F.hex("id").alias("order_id")
    )
    return df.unionByName(fact(spark, []), allowMissingColumns=True)


def test_replace_overwrites_only_partitions_in_input(spark, table):
    files_before = list_files_by_partition(table.path)
    assert table.replace(fact(spark, [line(4), line(5)])) == [
        "2015-01-04",
        "2015-01-05",
    ]
    assert table.replace(fact(spark, [])) == []
    assert changed_partitions(table.path, files_before) == {"2015-01-04", "2015-01-05"}
    assert set(get_partition_sizes(table.read()).values()) == {1}


def test_create_drops_existing_table_and_read_skips_non_data_files(spark, table):
    table.create(fact(spark, [line(5)]))
    write_file(Path(table.path, "dt=2015-01-05/half.parquet.tmp"), "not Parquet")
    assert get_partition_sizes(table.read()) == {"2015-01-05": 1}
    assert table.read(["2015-01-04"]).count() == table.read([]).count() == 0


def test_failed_write_leaves_partitions_unchanged(spark, table):
    files_before = list_files_by_partition(table.path)
    failing_expr = when(col("order_id") == "FF", raise_error("disk full")).otherwise(
        1.0
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            create_date_skewed_df(spark).withColumn("sales", failing_expr),
            rebalance=False,
        )
    assert list_files_by_partition(table.path) == files_before


def test_rewrite_with_row_count_mismatch_is_not_published(table):
    files_before = list_files_by_partition(table.path)
    with pytest.raises(RowCountMismatchError):
        table.rewrite(["2015-01-04"], lambda df: df.distinct(), {"2015-01-04": 2})
    table.recover()
    assert list_files_by_partition(table.path) == files_before


def test_recover_completes_rewrite_interrupted_while_replacing_files(
    table, monkeypatch
):
    def delete_old_files_and_fail(*_, **__):
        for file in Path(table.path, "dt=2015-01-04").iterdir():
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(partitioned, "write_partitions", delete_old_files_and_fail)
        table.rewrite(["2015-01-04", None], lambda df: df.dropna(subset="dt"))
    table.recover()
    assert get_partition_sizes(table.read()) == {"2015-01-03": 1, "2015-01-04": 2}

    recovered_files = list_files_by_partition(table.path)
    table.recover()
    assert list_files_by_partition(table.path) == recovered_files


def test_recover_completes_replace_interrupted_between_delete_and_rename(table):
    staging_dir = Path(table.path, ".spark-staging-of-a-dead-job")
    write_file(staging_dir / "_SUCCESS", "")
    Path(table.path, "dt=2015-01-04").rename(staging_dir / "dt=2015-01-04")
    for _ in range(2):
        table.recover()
        assert get_partition_sizes(table.read()) == {
            "2015-01-03": 1,
            "2015-01-04": 2,
            None: 1,
        }


def test_rebalance_splits_only_skewed_partition_in_multi_year_data(spark):
    day = expr("date_from_unix_date(int(if(id % 5 = 0, id / 5 % 1999, 7)))")
    df = spark.range(0, 60_000, 1, 6).select(day.alias("dt"), F.hex("id"))
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        rows = partitioned.rebalanced(df).select("*", spark_partition_id()).collect()
    task_counts = Counter(day for day, _ in {(row[0], row[2]) for row in rows})
    assert len(task_counts) == 1999 and [
        day.day for day, n_tasks in task_counts.items() if n_tasks > 1
    ] == [8]


def test_only_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        lake.fact.daily.create(create_date_skewed_df(spark))
    files = list_files_by_partition(lake.fact.daily.path)
    assert len(files["2015-01-03"]) == 1 and len(files["2015-01-04"]) > 1
    assert lake.fact.read().count() == 30_000


def test_repartition_by_size_splits_only_skewed_partition(spark, lake, monkeypatch):
    monkeypatch.setattr(partitioned, "SMALL_FILE_ROWS", 1000)
    sizes = {"2015-01-03": 30, "2015-01-04": 29_970}
    lake.fact.daily.replace(
        repartition_by_size(create_date_skewed_df(spark), sizes), rebalance=False
    )
    files = list_files_by_partition(lake.fact.daily.path)
    assert len(files["2015-01-03"]) == 1 and len(files["2015-01-04"]) > 1
    assert get_partition_sizes(lake.fact.read()) == sizes


def test_read_rejects_path_traversal_in_partition_value(lake):
    with pytest.raises(ValueError, match="Not a partition value"):
        lake.fact.read(["../curated/*"])
