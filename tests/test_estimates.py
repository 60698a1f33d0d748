"""Compare sketch-based approximate aggregations with exact results."""

import math

import pytest

from orderline.analytics import queries
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["odd rows", "samples"])
def tables(request, odd_dir, samples):
    return odd_dir if request.param == "odd rows" else str(samples / "sf0.1")


def test_distinct_customer_counts_are_within_five_percent(spark, tables):
    exact = fetch_sql_rows(
        tables,
        """SELECT ['state_month', 'state', 'month', 'total'][grouping(state, ym) + 1], state, ym,
                  count(*), count(DISTINCT customer_id)
           FROM (SELECT *, strftime(dt, '%Y-%m') AS ym FROM fact_order_line)
           WHERE customer_id IS NOT NULL AND dt IS NOT NULL
           GROUP BY CUBE (state, ym)""",
    )
    approx = {
        row[:4]: row[4]
        for row in queries.approx_active_customers(spark, tables).collect()
    }
    assert approx.keys() == {row[:4] for row in exact}
    assert all(abs(approx[row[:4]] - row[4]) <= max(0.05 * row[4], 2) for row in exact)


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    sql = """SELECT state, list(sales ORDER BY sales) FROM fact_order_line
             WHERE isfinite(sales) GROUP BY state"""
    exact = dict(fetch_sql_rows(tables, sql))
    approx = queries.approx_sales_quantiles(spark, tables).collect()
    assert {row.state: row.n_lines for row in approx} == {
        s: len(v) for s, v in exact.items()
    }
    for state, n, *estimates in approx:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * n)
            max_rank = math.ceil((quantile + 0.005) * n)
            assert (
                exact[state][max(min_rank, 1) - 1]
                <= estimate
                <= exact[state][min(max_rank, n) - 1]
            )


def test_frequent_products_have_full_recall_and_bounded_count_error(spark, tables):
    exact = fetch_sql_rows(
        tables,
        """SELECT year(dt) AS year_no, product_id, count(*) AS n, sum(n) OVER (PARTITION BY year_no)
           FROM fact_order_line
           WHERE product_id IS NOT NULL AND dt IS NOT NULL
           GROUP BY year_no, product_id""",
    )
    approx = {
        row[:2]: row
        for row in queries.approx_frequent_products(spark, tables).collect()
    }
    assert approx.keys() >= {row[:2] for row in exact if row[2] >= 0.005 * row[3]}
    assert approx.keys() <= {row[:2] for row in exact if row[2] >= 0.004 * row[3]}
    for year, product, n_lines, year_lines in exact:
        if row := approx.get((year, product)):
            assert row.year_lines == year_lines
            assert abs(row.n_lines - n_lines) <= 0.001 * year_lines
