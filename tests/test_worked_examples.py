"""Report and audit tests on small datasets with manually calculated expected results."""

import pytest

from orderline.catalog import QUERIES
from orderline.sources.lake import Lake
from tests.builders import (
    SHORT_HEADER,
    drop,
    january_date,
    build_object_key,
    line,
    timestamp_at_minute,
    build_valid_csv_body,
    write_tables,
)
from tests.comparison import assert_same_rows

MINUTES_PER_DAY = 24 * 60


def build_staged_line(minute, file_name, sales):
    return line(
        4, staged_at=timestamp_at_minute(minute), file_name=file_name, sales=sales
    )


def build_customer(customer_id, name, postal_code, sales):
    return dict(
        customer_id=customer_id,
        customer_name=name,
        postal_code=postal_code,
        sales=sales,
    )


def build_arrival(minute, sales):
    return {
        "folder_dt": "2015-01-04",
        "arrived_at": timestamp_at_minute(minute),
        "sales": sales,
    }


SALES = [
    line(4, state="Ohio", customer_id="A", sales=10.005),
    line(4, state="Ohio", customer_id="B", sales=-2.5),
    line(5, state=None, customer_id="A", sales=float("nan")),
    line(
        dt=january_date(5).replace(year=2016),
        state="Utah",
        customer_id="B",
        sales=15.02,
    ),
]

# Maps each query name to (input table, input rows, expected rows).
EXAMPLES = {
    "monthly_sales": (
        "fact_order_line",
        SALES,
        [("2015-01", 7.51), ("2016-01", 15.02)],
    ),
    "top_states": (
        "fact_order_line",
        SALES,
        [("Utah", 15.02), ("Ohio", 7.51), (None, None)],
    ),
    "top_customers": ("fact_order_line", SALES, [("B", 12.52), ("A", 10.01)]),
    "monthly_refunds": (
        "fact_order_line",
        SALES,
        [("2015-01", 1, 10.01, 2.5, 2.5 / 10.01), ("2016-01", 0, 15.02, 0.0, 0.0)],
    ),
    "feed_scorecard": (
        "raw_drops",
        [
            drop(1, build_valid_csv_body("A"), at=30),
            drop(
                2,
                build_valid_csv_body("B"),
                at=MINUTES_PER_DAY + 32,
                object_key=build_object_key(day="2015-01-05"),
            ),
            drop(
                3,
                b"",
                at=3 * MINUTES_PER_DAY,
                object_key=build_object_key(day="2015-01-07"),
            ),
        ],
        [("shop", "2015-01", 1, 1, 1, 1, 0.25, 120)],
    ),
    "late_line_profile": (
        "raw_day_lines",
        [
            build_arrival(-60, "1"),
            build_arrival(30, "2"),
            build_arrival(31, "x"),
            build_arrival(2 * MINUTES_PER_DAY + 31, "8"),
        ],
        [
            ("2015-01", 0, 2, 3.0, 0.5),
            ("2015-01", 1, 1, None, 0.75),
            ("2015-01", 3, 1, 8.0, 1.0),
        ],
    ),
    "stage_version_history": (
        "staged_lines",
        [
            build_staged_line(0, "a.parquet", 1.0),
            build_staged_line(0, "b.parquet", 2.0),
            build_staged_line(1, "a.parquet", 4.0),
            build_staged_line(1, "b.parquet.tmp", 8.0),
        ],
        [
            (january_date(4), timestamp_at_minute(0), 2, 2, 3.0, "superseded"),
            (january_date(4), timestamp_at_minute(1), 1, 1, 4.0, "current"),
            (january_date(4), timestamp_at_minute(1), 1, 1, 8.0, "unfinished"),
        ],
    ),
    "date_key_audit": (
        "fact_order_line",
        [
            line(order_date_key=20150104, ship_date_key=150109),
            line(order_date_key=0, ship_date_key=20160231),
            line(None),
        ],
        [
            ("2015-01", "order_date_key", "kept", 1),
            ("2015-01", "order_date_key", "from_load_day", 1),
            ("2015-01", "ship_date_key", "century_added", 1),
            ("2015-01", "ship_date_key", "invalid", 1),
            (None, "order_date_key", "missing", 1),
            (None, "ship_date_key", "missing", 1),
        ],
    ),
    "top_linked_customers": (
        "master_lines",
        [
            build_customer("C-1", "Kim Example", "01234", "1"),
            build_customer("C-2", "kim example ", "01234", "2"),
            build_customer("C-2", "Kim Example", "99999", "4"),
            build_customer("C-3", "Kim Example", "99999", "8"),
            build_customer("C-4", "Kim Example", "55555", "9"),
        ],
        [("C-1", 3, 15.0), ("C-4", 1, 9.0)],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    table, rows, expected = EXAMPLES[name]
    result_df = QUERIES[name](spark, write_tables(tmp_path, {table: rows}))
    assert_same_rows(result_df.collect(), expected)


def test_review_table_contains_fields_of_ragged_records(
    spark, lake, tmp_path, monkeypatch
):
    body = f'{SHORT_HEADER}\nA,"x,y"\nB,1/4/2015,C,P,1\nC,,,,,extra\n'.encode()
    monkeypatch.setattr(Lake, "scratch", lambda _: lake)
    QUERIES["drop_ragged_records"](
        spark, write_tables(tmp_path, {"raw_drops": [drop(7, body)]})
    )
    assert sorted(spark.read.parquet(lake.path("ragged_records")).collect()) == [
        (7, 1, 2, 5, ["A", "x,y"]),
        (7, 3, 6, 5, ["C", "", "", "", "", "extra"]),
    ]
