"""Tests for each model: deterministic columns on edge cases, holdout accuracy and data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import filterfalse, islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from orderline.functions.dates import date_key, key_date
from orderline.models.forecast import forecast_state_sales
from orderline.models.recommendations import recommend_products
from orderline.models.repeat_purchase import predict_repeat_purchases
from orderline.models.segments import segment_customers
from orderline.models.ship_days import predict_ship_days
from orderline.sources.tables import read_fact
from orderline.sql_specs import load_sql_spec
from tests.builders import fact, january_date, line
from tests.comparison import assert_same_rows, fetch_sql_rows

FACT_ROWS_SQL = f"({load_sql_spec('fact_rows')})"
FEATURES = ["recency_z", "orders_z", "sales_z"]


def as_pandas(rows):
    return pd.DataFrame([row.asDict() for row in rows])


def last_day(tables_dir):
    return fetch_sql_rows(tables_dir, "SELECT max(dt) FROM fact_order_line")[0][0]


def overwrite_column_after(df, cutoff, column, value):
    return df.withColumn(column, when(col("dt") > cutoff, value).otherwise(col(column)))


@pytest.fixture
def tables(samples):
    return str(samples / "sf0.01")


def test_forecast_includes_actual_and_seasonal_naive_sales(spark, odd_dir):
    daily_totals = fetch_sql_rows(
        odd_dir,
        f"""SELECT state, dt, round(coalesce(sum(amount), 0), 2)::DOUBLE FROM {FACT_ROWS_SQL}
            WHERE state IS NOT NULL AND dt IS NOT NULL GROUP BY ALL""",
    )
    sales = {(state, day): total for state, day, total in daily_totals}
    days = [last_day(odd_dir) - timedelta(days=n) for n in reversed(range(35))]
    expected = [
        (state, day, sales.get((state, day), 0.0), sales.get((state, days[n % 7]), 0.0))
        for state in {state for state, day in sales if day < days[7]}
        for n, day in enumerate(days[7:])
    ]
    result = forecast_state_sales(read_fact(spark, odd_dir)).collect()
    assert_same_rows([row[:4] for row in result], expected)
    assert all(0 <= row.forecast_sales < np.inf for row in result)


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, samples):
    tables_dir = str(samples / "sf0.1")
    fact_df = read_fact(spark, tables_dir)
    result = as_pandas(forecast_state_sales(fact_df).collect())
    errors = (
        result[["forecast_sales", "naive_sales"]]
        .sub(result.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_sales <= 0.9 * errors.naive_sales

    perturbed_df = overwrite_column_after(
        fact_df, last_day(tables_dir) - timedelta(days=28), "sales", 1e6
    )
    columns = ["state", "dt", "forecast_sales"]
    rerun = forecast_state_sales(perturbed_df).select(columns).collect()
    assert_same_rows(rerun, result[columns].itertuples(index=False))


def test_forecast_handles_yearly_seasonality_and_intermittent_sales(spark):
    def seasonal_sales(offset):
        return 100 * np.exp(np.sin(2 * np.pi * offset / 365.25))

    days = {offset: january_date(1) + timedelta(days=offset) for offset in range(758)}
    rows = [
        line(dt=day, state="daily", sales=seasonal_sales(offset))
        for offset, day in days.items()
    ]
    rows += [
        line(dt=days[offset], state="seldom", sales=5.0) for offset in range(0, 700, 5)
    ]
    result = as_pandas(forecast_state_sales(fact(spark, rows)).collect()).set_index(
        "state"
    )
    np.testing.assert_allclose(
        result.forecast_sales["daily"], result.actual_sales["daily"], rtol=0.1
    )
    assert (result.forecast_sales["seldom"] > 0).all()


def test_segment_features_are_standardised(spark, odd_dir):
    profiles = pd.DataFrame(
        fetch_sql_rows(odd_dir, load_sql_spec("customer_rfm"))
    ).set_index(0)
    raw = np.c_[profiles[1], np.log1p(profiles[2]), np.log1p(profiles[3].clip(lower=0))]
    result = as_pandas(segment_customers(read_fact(spark, odd_dir)).collect())
    assert len(result) == len(profiles)
    features = result.set_index("customer_id").loc[profiles.index, FEATURES]
    np.testing.assert_allclose(features, (raw - raw.mean(0)) / raw.std(0), atol=1e-9)


def test_identical_customers_share_one_segment(spark):
    rows = [line(customer_id=f"C-{i}", sales=0.7) for i in range(23)]
    assert {row[1:] for row in segment_customers(fact(spark, rows)).collect()} == {
        (0, 0, 0, 1)
    }


def test_segments_have_lower_inertia_than_single_feature_quintiles(spark, tables):
    result = as_pandas(segment_customers(read_fact(spark, tables)).collect())
    centroids = result.groupby("segment_no")[FEATURES].mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    distances = (
        (result[FEATURES].to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == result.segment_no).mean() >= 0.95

    def inertia(points, labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    quintiles = np.arange(len(result)) * 5 // len(result)
    orderings = [
        result.sort_values([name, "customer_id"])[FEATURES] for name in FEATURES
    ]
    assert inertia(result[FEATURES], result.segment_no) < min(
        inertia(points, quintiles) for points in orderings
    )


def test_repeat_purchase_predictions_include_recency_and_actual_outcome(spark, odd_dir):
    cutoff = f"DATE '{last_day(odd_dir)}' - 90"
    expected = fetch_sql_rows(
        odd_dir,
        f"""SELECT customer_id, {cutoff} - max(dt) FILTER (dt <= {cutoff}), max(dt) > {cutoff}
            FROM fact_order_line WHERE customer_id IS NOT NULL
            GROUP BY customer_id HAVING min(dt) <= {cutoff}""",
    )
    result = predict_repeat_purchases(read_fact(spark, odd_dir)).collect()
    assert_same_rows([row[:3] for row in result], expected)
    assert all(0 <= row.probability <= 1 for row in result)


@pytest.mark.parametrize("size, n_days", [("sf0.01", 9999), ("sf0.1", 170)])
def test_repeat_purchase_model_meets_auc_and_brier_thresholds_without_leakage(
    spark, samples, size, n_days
):
    tables_dir = str(samples / size)
    fact_df = read_fact(spark, tables_dir).where(
        col("dt") > last_day(tables_dir) - timedelta(days=n_days)
    )
    result = as_pandas(predict_repeat_purchases(fact_df).collect())
    labels = result.bought_again

    def roc_auc(scores):
        return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert roc_auc(result.probability) >= roc_auc(-result.recency_days) - 0.02
    assert ((result.probability - labels) ** 2).mean() < labels.var(ddof=0)

    perturbed_df = overwrite_column_after(
        fact_df, last_day(tables_dir) - timedelta(days=90), "customer_id", "new"
    )
    columns = ["customer_id", "probability"]
    rerun = predict_repeat_purchases(perturbed_df).select(columns).collect()
    assert_same_rows(rerun, result[columns].itertuples(index=False))


def split_shipped_lines(tables_dir):
    """Split shipped order lines into training and holdout sets."""
    rows = fetch_sql_rows(
        tables_dir,
        f"""SELECT order_id, product_id, ship_mode, state, order_date_key, ship_day - order_day,
                   order_day > max(order_day) OVER () - 90
            FROM {FACT_ROWS_SQL} WHERE ship_day >= order_day""",
    )
    return [
        [row[:-1] for row in rows if row[-1] == is_holdout]
        for is_holdout in (False, True)
    ]


def test_ship_days_are_predicted_for_every_holdout_line(spark, odd_dir):
    result = predict_ship_days(read_fact(spark, odd_dir)).collect()
    assert_same_rows([row[:-1] for row in result], split_shipped_lines(odd_dir)[1])
    assert all(0 <= row.predicted_days < np.inf for row in result)


def test_ship_days_model_beats_ship_mode_mean_without_leakage(spark, tables):
    fact_df = read_fact(spark, tables)
    result = as_pandas(predict_ship_days(fact_df).collect())
    days_by_mode = defaultdict(list)
    for _, _, mode, _, _, days in split_shipped_lines(tables)[0]:
        days_by_mode[mode].append(days)
    means = {mode: np.mean(days) for mode, days in days_by_mode.items()}
    global_mean = np.concatenate(list(days_by_mode.values())).mean()
    baseline_errors = (
        result.actual_days - [means.get(mode, global_mean) for mode in result.ship_mode]
    ).abs()
    assert (
        result.actual_days - result.predicted_days
    ).abs().mean() <= 0.9 * baseline_errors.mean()

    ship_date = key_date("ship_date_key")
    order_date = key_date("order_date_key")
    is_holdout = (date_key(order_date) >= int(result.order_date_key.min())) & (
        ship_date >= order_date
    )
    perturbed_key = when(is_holdout, 20200101).otherwise(col("ship_date_key"))
    rerun_df = predict_ship_days(
        fact_df.withColumn("ship_date_key", perturbed_key)
    ).drop("actual_days")
    assert_same_rows(
        rerun_df.collect(), result.drop(columns="actual_days").itertuples(index=False)
    )


def split_purchases(tables_dir):
    """Return the products each customer purchased in the training and holdout periods."""
    rows = fetch_sql_rows(
        tables_dir,
        """SELECT DISTINCT customer_id, product_id, dt > max(dt) OVER () - 90 FROM fact_order_line
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND dt IS NOT NULL""",
    )
    splits = defaultdict(set), defaultdict(set)
    for customer, product, is_holdout in rows:
        splits[is_holdout][customer].add(product)
    return splits


def assert_recommendations_are_new_and_complete(recommendations, train, holdout):
    candidates = set().union(*train.values())
    recs_by_customer = defaultdict(list)
    for customer, rank, product, bought_later in sorted(recommendations):
        recs_by_customer[customer].append(product)
        assert rank == len(recs_by_customer[customer]) and bought_later == (
            product in holdout[customer]
        )
    assert recs_by_customer.keys() <= train.keys()
    for customer, purchased in train.items():
        recommended = set(recs_by_customer[customer])
        assert recommended <= candidates - purchased
        assert (
            len(recs_by_customer[customer])
            == len(recommended)
            == min(10, len(candidates - purchased))
        )


def test_recommends_all_unpurchased_products_when_few_remain(spark, odd_dir):
    recommendations = recommend_products(read_fact(spark, odd_dir)).collect()
    assert_recommendations_are_new_and_complete(
        recommendations, *split_purchases(odd_dir)
    )


@pytest.mark.parametrize("size, n_products", [("sf0.01", 200), ("sf0.1", 2000)])
def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, samples, size, n_products
):
    tables_dir = str(samples / size)
    fact_df, (train, holdout) = read_fact(spark, tables_dir), split_purchases(
        tables_dir
    )
    recommendations = recommend_products(fact_df).collect()
    assert_recommendations_are_new_and_complete(recommendations, train, holdout)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    assert len(buyer_counts) > n_products
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            holdout[customer]
            & {*islice(filterfalse(purchased.__contains__, best_sellers), 10)}
        )
        for customer, purchased in train.items()
    )
    assert sum(row.bought_later for row in recommendations) > baseline_hits

    perturbed_df = overwrite_column_after(
        fact_df, last_day(tables_dir) - timedelta(days=90), "product_id", "new"
    )
    rerun = recommend_products(perturbed_df).drop("bought_later").collect()
    assert_same_rows(rerun, [row[:3] for row in recommendations])
