"""Repeat-purchase propensity model."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import seconds_between, timestamp_literal
from ordermill.operators.frames import materialize

_RECENT_DAYS = (30, 90, 180)
_FEATURES = [
    "log_recency",
    "log_tenure",
    "log_orders",
    "silence",
    *[f"log_orders_{days}d" for days in _RECENT_DAYS],
]


def repeat_purchase_scores(
    orders: DataFrame, customers: DataFrame, cutoff: datetime, days: int = 90
) -> DataFrame:
    """Predict the probability of an order within ``days`` after ``cutoff`` for each customer with a prior order.

    A logistic regression is trained on a snapshot taken ``days`` earlier, so all training labels are known at the
    cutoff. ``bought_again`` is the ground-truth label, included for model evaluation.
    """
    horizon = timedelta(days=days)
    snapshots = orders.groupBy("customer_id").agg(
        _snapshot(cutoff - horizon, horizon).alias("earlier"),
        _snapshot(cutoff, horizon).alias("current"),
    )
    snapshots = materialize(
        snapshots.join(customers, "customer_id", "left_semi"), "purchase-features"
    )
    training_df, scoring_df = (
        snapshots.select("customer_id", f"{snapshot_col}.*").filter(
            F.col("past_orders") > 0
        )
        for snapshot_col in ("earlier", "current")
    )
    probability = _fit_probability(training_df).alias("probability")
    return scoring_df.select(
        "customer_id", "past_orders", "last_sold_at", "bought_again", probability
    )


def _snapshot(cutoff: datetime, horizon: timedelta) -> Column:
    """Aggregate a customer's orders into a struct of point-in-time features and the repeat-purchase label."""

    def count_orders_between(start: datetime, end: datetime) -> Column:
        return F.count_if(
            (F.col("sold_at") >= timestamp_literal(start))
            & (F.col("sold_at") < timestamp_literal(end))
        )

    def days_before_cutoff(timestamp: Column) -> Column:
        return (
            seconds_between(timestamp, timestamp_literal(cutoff)).cast("double")
            / timedelta(days=1).total_seconds()
        )

    past_sold_at = F.when(
        F.col("sold_at") < timestamp_literal(cutoff), F.col("sold_at")
    )
    recency = days_before_cutoff(F.max(past_sold_at))
    tenure = days_before_cutoff(F.min(past_sold_at))
    # Orders expected since the last purchase at the customer's historical rate; high values indicate churn.
    missed_orders = (F.count(past_sold_at) - 1) * recency / (tenure - recency + 30)
    recent_counts = [
        count_orders_between(cutoff - timedelta(days=days), cutoff)
        for days in _RECENT_DAYS
    ]
    features = [
        F.log1p(value)
        for value in (
            recency,
            tenure,
            F.count(past_sold_at),
            missed_orders,
            *recent_counts,
        )
    ]
    return F.struct(
        F.count(past_sold_at).alias("past_orders"),
        F.max(past_sold_at).alias("last_sold_at"),
        (count_orders_between(cutoff, cutoff + horizon) > 0).alias("bought_again"),
        *[feature.alias(name) for name, feature in zip(_FEATURES, features)],
    )


def _fit_probability(training_df: DataFrame) -> Column:
    """Fit the model and return its probability expression, or the smoothed base rate if there is only one class."""
    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    examples = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        training_df
    )
    examples = examples.select(
        "features", F.col("bought_again").cast("double").alias("label")
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        examples
    )
    log_odds = (
        sum(
            F.col(name) * float(weight)
            for name, weight in zip(_FEATURES, model.coefficients)
        )
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))
