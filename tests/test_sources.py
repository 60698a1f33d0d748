"""Tests for CSV, landing directory and stage I/O. Malformed files are synthetic."""

import csv
import io
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException

from orderline.quality.stage import summarise_files
from orderline.session import scoped_settings
from orderline.sources import listing
from orderline.sources.batches import batches_by_time
from orderline.sources.csv_files import read_master, write_csv
from orderline.sources.listing import list_stage, read_uploads
from tests.builders import (
    build_csv_text,
    list_files_by_partition,
    fact,
    create_df,
    january_date,
    build_object_key,
    line,
    timestamp_at_minute,
    write_file,
)
from tests.comparison import assert_same_rows


def test_text_round_trips_through_master_csv_and_raw_zone(spark, lake):
    chars = ["a", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "\0", "😀", "\ufeff"]
    values = [
        "".join(combo)
        for length in (1, 2, 3)
        for combo in product(chars, repeat=length)
    ]
    rows = [(value, value, value) for value in [*values, "null", "x" * 100_000, None]]
    columns = ["order_id", "city", "sales"]
    schema = ", ".join(f"{name} string" for name in columns)
    write_csv(create_df(spark, schema, rows), lake.path("master"))
    master_df = read_master(spark, lake.path("master"))
    assert_same_rows(master_df.collect(), rows)

    partitions = lake.raw.replace(master_df.selectExpr("*", "DATE '2015-01-04' AS dt"))
    assert_same_rows(
        lake.raw.open(partitions).lines(columns).drop("dt").collect(), rows
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_read_master_preserves_unknown_columns_and_leading_zeros(
    spark, tmp_path, multiline
):
    write_file(
        tmp_path / "master.csv",
        '\ufeffRow No., ORDER ID ,Postal Code\r\n1,"a,""b",012\r\n',
    )
    master_df = read_master(spark, str(tmp_path / "master.csv"), multiline=multiline)
    assert master_df.first().asDict() == {
        "Row No.": "1",
        "order_id": 'a,"b',
        "postal_code": "012",
    }


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_master_handles_records_spanning_input_splits(
    spark, tmp_path, monkeypatch, line_end
):
    rng = Random(1)
    values = [
        "plain",
        None,
        "a,b",
        '"',
        "\n",
        "two\nlines",
        '"\n""\n,"',
        "x\r\n\r\ny",
        "\\",
    ]
    rows = [(str(i), *rng.choices(values, k=2)) for i in range(300)]
    rows.insert(150, ("over several blocks", "a,b,c\n" * 500, "end"))
    unescaped_quote_row = f'7,12" ruler,x{line_end}{line_end}'
    header = build_csv_text(
        [("Order ID", "No. of\npieces", "Sales")], lineterminator=line_end
    )
    text = (
        line_end
        + header
        + unescaped_quote_row
        + build_csv_text(rows, lineterminator=line_end)
    )
    write_file(tmp_path / "master.csv", text)

    monkeypatch.setattr("orderline.sources.csv_records.WHOLE_FILE_BYTES", 1000)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        master_df = read_master(spark, str(tmp_path / "master.csv"))
    assert master_df.columns == ["order_id", "No. of\npieces", "sales"]
    assert_same_rows(master_df.collect(), [*rows, ("7", '12" ruler', "x")])


@pytest.mark.parametrize("whole_file_bytes", [0, 700, 1 << 20])
def test_mixed_line_endings_parse_like_python_csv(
    spark, lake, monkeypatch, whole_file_bytes
):
    rng = Random(2)
    partition_dir = Path(lake.raw.path, "dt=2015-01-04")
    values = ["plain", "", "a,b", '"', "\r", "two\nlines", "x\r\n", "Order ID"]
    expected = []
    for i, line_endings in enumerate([["\n"], ["\r\n"], ["\n", "\r\n", "\n\r\n"]] * 2):
        records = [rng.choices(values, k=2) for _ in range(2 + 20 * i)]
        lines = [
            build_csv_text([record])[:-2]
            for record in [["Order ID", "Sales"]] * 2 + records
        ]
        text = "".join(line + rng.choice(line_endings) for line in lines)
        write_file(partition_dir / f"{i}.csv", "\ufeff" * (i % 2) + text)
        parsed_records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [[value or None for value in record] for record in parsed_records][
            1:
        ]

    monkeypatch.setattr(
        "orderline.sources.csv_records.WHOLE_FILE_BYTES", whole_file_bytes
    )
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_same_rows(read_master(spark, str(partition_dir)).collect(), expected)
        raw = lake.raw.open()
        assert_same_rows(
            raw.lines(["order_id", "sales"]).drop("dt").collect(), expected
        )
        assert sum(file.n_records for file in raw.files().collect()) == len(expected)


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_rejects_cr_line_endings_and_mismatched_headers(
    spark, lake, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(
        "orderline.sources.csv_records.WHOLE_FILE_BYTES", whole_file_bytes
    )
    csv_path = Path(lake.raw.path, "dt=2015-01-04/a.csv")
    write_file(csv_path, "Order ID,Sales\rA,1\rB,2\r")
    with pytest.raises(ValueError, match="CR alone"):
        read_master(spark, str(csv_path), multiline=False)
    with pytest.raises(Exception, match="CR alone"):
        lake.raw.open().lines().collect()

    write_file(csv_path, "Order ID,Sales\nA,1\n")
    assert read_master(spark, str(csv_path), multiline=False).collect() == [("A", "1")]
    write_file(csv_path.with_name("b.csv"), "Sales,Order ID\n2,B\n")
    with pytest.raises(Exception, match="same header"):
        read_master(spark, str(csv_path.parent), multiline=False).collect()


def test_write_csv_does_not_overwrite_existing_directory(spark, tmp_path):
    write_file(tmp_path / "precious", "x")
    with pytest.raises(AnalysisException):
        write_csv(create_df(spark, "sales string", [("1",)]), str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_each_raw_file_is_parsed_with_its_own_header(lake):
    raw_dir = Path(lake.raw.path)
    write_file(
        raw_dir / "dt=2015-01-03/a.csv",
        "Order ID,Ship Date,Sales\nA,1/5/2015,1\nshort\n",
    )
    write_file(
        raw_dir / "dt=2015-01-04/a.csv",
        '\ufeff SALES ,Note,"Order ID",Sales\r\n2,x,B,9,9\r\n',
    )
    write_file(raw_dir / "dt=2015-01-04/b.csv", "\nShip Date,Order ID\n\n1/6/2015,C\n")
    write_file(raw_dir / "dt=2015-01-04/empty.csv", "")
    write_file(raw_dir / "dt=2015-01-04/notes.txt", "Order ID\nno data file\n")
    write_file(raw_dir / "dt=9999-99-99/a.csv", "Order ID\nno day\n")
    assert_same_rows(
        lake.raw.open().lines(["order_id", "ship_date", "sales"]).collect(),
        [
            (january_date(3), "A", "1/5/2015", "1"),
            (january_date(3), "short", None, None),
            (january_date(4), "B", None, "2"),
            (january_date(4), "C", "1/6/2015", None),
        ],
    )


def test_raw_zone_sanitises_unsafe_partition_values(spark, lake):
    rows = [("../up", "1"), ("x" * 300, "2"), ("", "3"), ("latest", "4")]
    lake.raw.replace(create_df(spark, "dt string, sales string", rows))
    assert set(list_files_by_partition(lake.raw.path)) == {"unnamed", "latest"}


def test_read_uploads_handles_empty_files_and_special_characters_in_paths(
    spark, tmp_path
):
    files = {
        build_object_key(): b"text",
        build_object_key("a b+c%20"): b"more",
        build_object_key("empty one"): b"",
    }
    for name, body in files.items():
        write_file(tmp_path / "in box" / name, body)
    uploads = read_uploads(spark, str(tmp_path / "in box")).collect()
    assert sorted((row.object_key, row.body) for row in uploads) == sorted(
        files.items()
    )
    assert len({row.drop_id for row in uploads}) == 3 and all(
        row.dropped_at for row in uploads
    )


@pytest.mark.parametrize("store", ["file", "viewfs"])
def test_read_uploads_limits_files_listed_per_scan(spark, tmp_path, monkeypatch, store):
    visible = {
        build_object_key("a,{b}", january_date(day)): b"x" * (day - 1)
        for day in range(1, 5)
    }
    visible |= {
        build_object_key("c"): b"c",
        build_object_key("_d=1"): b"d",
        "e/f/g/h/deep.txt": b"",
        "stray.txt": b"s",
    }
    hidden = [
        build_object_key(".e"),
        build_object_key("_f"),
        build_object_key("c") + "._COPYING_",
        "c/_SUCCESS",
    ]
    for name, body in (visible | dict.fromkeys(hidden, b"h")).items():
        write_file(tmp_path / name, body, timestamp_at_minute(1))
    mount_key = f"fs.viewfs.mounttable.{store}.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.parent.as_uri())
    root = str(tmp_path) if store == "file" else f"viewfs://{store}/in/{tmp_path.name}"
    file_counts = [0]
    original_load = listing.storage.load

    def counting_load(*args):
        scan_df = original_load(*args)
        file_counts.append(len(scan_df.inputFiles()))
        return scan_df

    monkeypatch.setattr(listing.storage, "load", counting_load)
    monkeypatch.setattr(listing, "FILES_PER_BATCH", 3)
    uploads = (
        read_uploads(spark, root).select("object_key", "body", "dropped_at").collect()
    )
    assert sorted(uploads) == sorted(
        (name, body, timestamp_at_minute(1)) for name, body in visible.items()
    )
    assert max(file_counts) <= 3


def test_read_uploads_and_fetch_uploads_return_same_rows(spark, tmp_path):
    write_file(tmp_path / build_object_key(), b"text")
    fetched_df = listing.fetch_uploads(
        str(tmp_path), create_df(spark, "object_key string", [(build_object_key(),)])
    )
    assert read_uploads(spark, str(tmp_path)).collect() == fetched_df.collect() != []


def test_stage_listing_counts_empty_hidden_and_temp_files(spark, tmp_path):
    sizes = {
        "a.parquet": 7,
        "c.parquet.tmp": 5,
        "_SUCCESS": 0,
        ".a.crc": 2,
        "b.parquet": 0,
    }
    for i, (name, size) in enumerate(sizes.items()):
        write_file(
            tmp_path / "dt=2015-01-04" / name, "x" * size, timestamp_at_minute(i)
        )
    (summary,) = summarise_files(list_stage(spark, str(tmp_path))).collect()
    assert tuple(summary) == (january_date(4), 5, 2, 2, 7, timestamp_at_minute(4))


def test_batches_contain_each_row_once_in_chronological_order(spark):
    days = [None, *range(1, 31)]
    batches = batches_by_time(fact(spark, map(line, days)), "dt")
    batch_days = [
        sorted(row.dt.day if row.dt else 0 for row in batch.collect())
        for batch in batches
    ]
    assert sum(batch_days, []) == list(range(31)) and all(batch_days)
