"""Logistic regression model for the probability of a repeat purchase within 90 days.

Training examples are customer snapshots whose 90-day label window ends by the cutoff: one on the
latest such date, and one a year before the cutoff to capture seasonality. A shorter history is
split proportionally into feature and label windows, with time rescaled to match the horizon.
"""

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from orderline.models.holdout import get_cutoff_date
from orderline.workspace import materialize

HORIZON_DAYS = 90
TRAINING_DAYS_BACK = (HORIZON_DAYS, 364)


def _build_feature_snapshot(visits: DataFrame, days_back: int) -> DataFrame:
    """Compute each customer's features and label as of ``days_back`` days before the cutoff."""
    age = col("age") - days_back
    if 0 < days_back < HORIZON_DAYS:
        age = age * HORIZON_DAYS / days_back
    days_since_visit = when(age >= 0, age)
    recency = col("recency_days")
    visits_per_day = col("n_visits") / (col("tenure_days") - recency + HORIZON_DAYS)
    features = array(
        log1p(recency),
        sqrt(recency),
        log(visits_per_day),
        log1p(recency * visits_per_day),
        log1p("n_recent_visits"),
    )
    return (
        visits.groupBy("customer_id")
        .agg(
            F.min(days_since_visit).alias("recency_days"),
            F.max(days_since_visit).alias("tenure_days"),
            count(days_since_visit).alias("n_visits"),
            count_if(days_since_visit < HORIZON_DAYS).alias("n_recent_visits"),
            bool_or(age.between(-HORIZON_DAYS, -1)).alias("bought_again"),
        )
        .filter(col("n_visits") > 0)
        .select("customer_id", recency, "bought_again", features.alias("features"))
    )


def predict_repeat_purchases(fact: DataFrame) -> DataFrame:
    """Predict repeat purchases as of 90 days before the latest date, alongside actual outcomes."""
    visits = materialize(fact.select("customer_id", "dt").dropna().distinct())
    visits = visits.withColumn(
        "age", datediff(get_cutoff_date(visits, "dt", HORIZON_DAYS), "dt")
    )
    n_days = 1 + max(visits.agg(F.max("age")).first()[0] or 0, 0)
    scaled_horizon = max(1, n_days * HORIZON_DAYS // (n_days + HORIZON_DAYS))
    snapshot_offsets = (
        TRAINING_DAYS_BACK if n_days >= 3 * HORIZON_DAYS else [scaled_horizon]
    )
    snapshots = [
        _build_feature_snapshot(visits, days_back) for days_back in snapshot_offsets
    ]
    examples = materialize(
        reduce(DataFrame.unionByName, snapshots).select(
            array_to_vector("features").alias("features"),
            col("bought_again").cast("double").alias("label"),
        )
    )
    n_examples, n_positives = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()

    customers = _build_feature_snapshot(visits, 0)
    if 0 < n_positives < n_examples:
        model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(examples)
        weights = model.coefficients.tolist()
        terms = [col("features")[i] * weight for i, weight in enumerate(weights)]
        probability = F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed positive rate.
        probability = lit((n_positives + 1) / (n_examples + 2))
    return customers.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )
