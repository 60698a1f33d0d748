"""Tests for catalog queries: empty input and result ordering on edge-case data."""

import pytest

from orderline.catalog import QUERIES
from orderline.sql_specs import has_sql_spec

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_spec(name)]

# Streaming queries have their own, stricter tests against the edge-case data.
BATCH_QUERIES_WITH_SQL = [
    name for name in QUERIES_WITH_SQL if not name.startswith("stream_")
]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", ["daily_sales", "monthly_sales"])
def test_trends_are_sorted_by_date_with_nulls_last(spark, odd_dir, name):
    *dates, last = [row[0] for row in QUERIES[name](spark, odd_dir).collect()]
    assert last is None and dates == sorted(dates)
