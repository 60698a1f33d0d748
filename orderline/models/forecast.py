"""Four-week forecast of daily sales by state.

State-level daily sales are noisy, so the forecast is top-down: total sales are modelled from trend
and weekly and yearly seasonality, then multiplied by each state's typical share. Both estimates use
the full history, give recent days more weight, and are robust to outliers such as promotions and
duplicate loads.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    lit,
    sequence,
    sqrt,
    zeroifnull,
)

from orderline.functions import amounts
from orderline.models.holdout import get_cutoff_date
from orderline.workspace import materialize

HORIZON_DAYS = 28

# Half-lives, in days, of the sample weights for the total sales curve, its level, and state shares.
CURVE_HALF_LIFE = 365
LEVEL_HALF_LIFE = 14
SHARE_HALF_LIFE = 120

_YEAR_DAYS, _N_WAVES = 365.25, 4
_RIDGE_PENALTY = 5.0


def _build_calendar_features(day_offsets: np.ndarray) -> np.ndarray:
    """Build the design matrix: one-hot weekdays, a linear trend and yearly Fourier terms."""
    years = day_offsets[:, None] / _YEAR_DAYS
    angles = 2 * np.pi * years * np.arange(1, _N_WAVES + 1)
    return np.hstack(
        [np.eye(7)[day_offsets % 7], years, np.sin(angles), np.cos(angles)]
    )


def _forecast_total_sales(totals: dict[int, float], horizon: int) -> list[float]:
    """Forecast total sales for days 1 to ``horizon`` after the cutoff.

    ``totals`` holds the days with positive sales, keyed by offset from the cutoff (0, -1, -2...).
    Log sales are fitted by least absolute deviations, and the curve is then shifted by its
    recency-weighted median residual.
    """
    if not totals:
        return [0.0] * horizon
    day_offsets = np.array(sorted(totals))
    log_sales = np.log([totals[day] for day in day_offsets])
    features = _build_calendar_features(day_offsets)
    ages = day_offsets[-1] - day_offsets
    baseline = np.median(log_sales)
    residuals = log_sales - baseline
    for _ in range(20):
        weighted = (
            features.T
            * 0.5 ** (ages / CURVE_HALF_LIFE)
            / np.abs(residuals).clip(min=0.02)
        )
        ridge = _RIDGE_PENALTY * np.eye(len(weighted))
        coefs = np.linalg.solve(
            weighted @ features + ridge, weighted @ (log_sales - baseline)
        )
        residuals = log_sales - baseline - features @ coefs
    level = np.quantile(
        residuals, 0.5, weights=0.5 ** (ages / LEVEL_HALF_LIFE), method="inverted_cdf"
    )
    log_forecast = (
        baseline + level + _build_calendar_features(np.arange(1, horizon + 1)) @ coefs
    )
    return np.exp(log_forecast.clip(log_sales.min(), log_sales.max())).tolist()


def forecast_state_sales(fact: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the last ``horizon`` days, alongside actuals and a weekly seasonal naive baseline."""
    daily_sales = materialize(
        fact.dropna(subset=["state", "dt"])
        .groupBy("state", "dt")
        .agg(amounts.total_or_zero("sales").alias("sales"))
    )
    cutoff = get_cutoff_date(daily_sales, "dt", horizon)
    day_no = col("day_no")
    daily_sales = daily_sales.select(
        "state", datediff("dt", cutoff).alias("day_no"), "sales"
    )

    history = daily_sales.filter(day_no <= 0).withColumn(
        "sales", greatest("sales", lit(0.0))
    )
    daily_totals = history.groupBy("day_no").agg(
        amounts.finite_or_null(amounts.total("sales")).alias("total")
    )
    positive_totals = daily_totals.filter(col("total") > 0)
    totals = dict(positive_totals.collect())

    # Averaging square roots is a compromise between the mean share, which is inflated by single
    # large orders, and the median, which is 0 for states with sparse sales.
    latest_day = max(totals, default=0)
    weight, *weights = (
        0.5 ** ((latest_day - day) / SHARE_HALF_LIFE) for day in [day_no, *totals]
    )
    weighted_sqrt_sum = F.sum(weight * sqrt(col("sales") / col("total")))
    state_shares = (
        history.join(broadcast(positive_totals), "day_no", "left")
        .groupBy("state")
        .agg(
            F.round((weighted_sqrt_sum / max(math.fsum(weights), 1)) ** 2, 10).alias(
                "share"
            )
        )
    )

    total_forecast = get(lit(_forecast_total_sales(totals, horizon)), day_no - 1)
    forecast = amounts.finite_or_null(total_forecast * col("share"))
    return (
        state_shares.withColumn("day_no", explode(sequence(lit(1), lit(horizon))))
        .withColumn("last_alike", (day_no - 1) % 7 - 6)
        .join(
            daily_sales.toDF("state", "day_no", "actual"), ["state", "day_no"], "left"
        )
        .join(
            daily_sales.toDF("state", "last_alike", "naive"),
            ["state", "last_alike"],
            "left",
        )
        .select(
            "state",
            date_add(cutoff, day_no).alias("dt"),
            zeroifnull("actual").alias("actual_sales"),
            zeroifnull("naive").alias("naive_sales"),
            amounts.rounded(greatest(forecast, lit(0.0))).alias("forecast_sales"),
        )
    )
