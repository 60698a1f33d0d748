"""Predict the days until an order line ships, using features known at order time.

The prediction is the ship mode's median plus additive effects for weekday, state and month within
that mode. Effects are fitted sequentially on a histogram of the order lines. Residuals are clipped
to limit the influence of rare, very late shipments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    least,
    lit,
    lower,
    month,
    percentile,
    rint,
    trim,
    weekday,
    zeroifnull,
)

from orderline.analytics.orders import aggregate_shipments, with_order_and_ship_dates
from orderline.functions.dates import date_key
from orderline.models.holdout import get_cutoff_date
from orderline.workspace import materialize

HELD_OUT_DAYS = 90
FACTORS = ("weekday", "region", "month")
MAX_ERROR_DAYS = 3

# Shrink each effect towards zero by adding this many pseudo-observations with zero residual.
SMOOTHING_WEIGHT = 10


def _normalize_category(column: str) -> Column:
    return coalesce(lower(trim(column)), lit(""))


def _with_factors(lines: DataFrame) -> DataFrame:
    """Add order-time features and ``actual_days``, keeping lines where it is non-negative."""
    columns = {
        "actual_days": datediff("shipped", "ordered"),
        "mode": _normalize_category("ship_mode"),
        "region": _normalize_category("state"),
        "weekday": weekday("ordered"),
        "month": month("ordered"),
    }
    return lines.withColumns(columns).filter(col("actual_days") >= 0)


def _add_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    """Add the matching effect to each row's ``estimate``. Unseen keys contribute zero."""
    join_keys = [name for name in effects.columns if name != "effect"]
    updated_estimate = col("estimate") + zeroifnull("effect")
    return (
        df.join(effects, join_keys, "left")
        .withColumn("estimate", updated_estimate)
        .drop("effect")
    )


def predict_ship_days(fact: DataFrame) -> DataFrame:
    """Predict days to ship for the table's last 90 days of order lines, training on the rest."""
    histogram = materialize(
        _with_factors(aggregate_shipments(fact, "ship_mode", "state")).drop("sales")
    )
    cutoff = get_cutoff_date(histogram, "ordered", HELD_OUT_DAYS)
    training = histogram.filter(col("ordered") <= cutoff)
    holdout = _with_factors(
        with_order_and_ship_dates(fact.filter(col("order_date_key") > date_key(cutoff)))
    )

    median_days = percentile("actual_days", 0.5, col("n_lines"))
    global_median = lit(training.agg(zeroifnull(median_days)).first()[0])
    residual = col("actual_days") - col("estimate")
    clipped = greatest(least(residual, lit(MAX_ERROR_DAYS)), lit(-MAX_ERROR_DAYS))
    mean_residual = F.sum(clipped * col("n_lines")) / (
        F.sum("n_lines") + SMOOTHING_WEIGHT
    )
    effect_specs = [(["mode"], median_days - global_median)] + [
        (["mode", name], mean_residual) for name in FACTORS
    ]

    training, holdout = (
        df.withColumn("estimate", global_median) for df in (training, holdout)
    )
    for keys, effect in effect_specs:
        effects = materialize(training.groupBy(*keys).agg(effect.alias("effect")))
        training, holdout = _add_effect(training, effects), _add_effect(
            holdout, effects
        )

    passthrough_columns = [
        "order_id",
        "product_id",
        "ship_mode",
        "state",
        "order_date_key",
        "actual_days",
    ]
    rounded_days = greatest(rint("estimate"), lit(0.0))
    return holdout.select(
        *passthrough_columns, F.abs(rounded_days).alias("predicted_days")
    )
