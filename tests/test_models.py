"""Test that each model outperforms a simple baseline on held-out data, without data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermill import Dataset
from ordermill.functions.times import timestamp_literal
from ordermill.models.anomalies import order_anomaly_scores
from ordermill.models.categories import impute_categories
from ordermill.models.forecast import forecast_demand
from ordermill.models.recommendations import recommend_products
from ordermill.models.repeat_purchase import repeat_purchase_scores
from ordermill.models.segments import customer_segments
from ordermill.plans.insights import FORECAST_START, LEARNING_CUTOFF
from ordermill.schemas import CUSTOMERS, INVENTORY, ORDERS
from tests.awkward_tables import write_edge_case_tables
from tests.builders import NOW, SOLD, to_multiset, make_df, order
from tests.compare import fetch

FORECAST_MIDNIGHT = datetime.combine(FORECAST_START, time.min)


@pytest.fixture
def small(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def large(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.1"))


def sold_before(orders_df, cutoff):
    return orders_df.where(F.col("sold_at") < timestamp_literal(cutoff))


def test_forecast_is_no_worse_than_four_week_mean_baseline(large):
    sql = "SELECT coalesce(category, 'unknown'), sold_at::DATE FROM prod_orders LEFT JOIN inventory USING (product_id)"
    counts = Counter(fetch(large.folder, sql))
    rows = forecast_demand(
        *large.read("prod_orders", "inventory"), FORECAST_START
    ).collect()
    categories = {category for category, day in counts if day < FORECAST_START}
    horizon = [FORECAST_START + timedelta(days=offset) for offset in range(28)]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (c, day, counts[c, day]) for c in categories for day in horizon
    )

    def compute_weekday_mean(row) -> float:
        first_week_date = horizon[horizon.index(row.order_date) % 7]
        return (
            sum(
                counts[row.category, first_week_date - timedelta(weeks=lag)]
                for lag in (1, 2, 3, 4)
            )
            / 4
        )

    forecast_error = sum(abs(row.forecast_orders - row.actual_orders) for row in rows)
    assert forecast_error <= sum(
        abs(compute_weekday_mean(row) - row.actual_orders) for row in rows
    )
    assert all(row.forecast_orders >= 0 for row in rows)


def test_forecast_ignores_sales_after_cutoff(small):
    orders_df, inventory_df = small.read("prod_orders", "inventory")
    full_history_forecast, pre_cutoff_forecast = (
        {
            row[:2]: row.forecast_orders
            for row in forecast_demand(df, inventory_df, FORECAST_START).collect()
        }
        for df in (orders_df, sold_before(orders_df, FORECAST_MIDNIGHT))
    )
    assert full_history_forecast == pytest.approx(pre_cutoff_forecast)


@pytest.mark.parametrize("days_ago", [1, 3000])
def test_forecast_is_finite_for_single_sale(spark, days_ago):
    orders_df = make_df(
        spark, ORDERS, [order(1, sold_at=FORECAST_MIDNIGHT - timedelta(days=days_ago))]
    )
    rows = forecast_demand(
        orders_df, make_df(spark, INVENTORY, []), FORECAST_START
    ).collect()
    assert len(rows) == 28 and all(0 <= row.forecast_orders <= 1 for row in rows)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_repeat_purchase_scores_outperform_recency_and_constant_baselines(
    spark, data_root, scale
):
    tables = Dataset(spark, str(data_root / scale)).read("prod_orders", "customers")
    rows = repeat_purchase_scores(*tables, LEARNING_CUTOFF).collect()
    sql = """SELECT customer_id, count(*) FILTER (is_past) AS past, max(sold_at) FILTER (is_past),
            bool_or(NOT is_past AND sold_at < '2025-08-30')
        FROM (SELECT *, sold_at < '2025-06-01' AS is_past FROM prod_orders) JOIN customers USING (customer_id)
        GROUP BY 1 HAVING past > 0"""
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        fetch(str(data_root / scale), sql)
    )
    scores_pdf = pd.DataFrame(row.asDict() for row in rows)
    labels = scores_pdf.bought_again
    assert roc_auc(scores_pdf.probability, labels) > roc_auc(
        scores_pdf.last_sold_at, labels
    )
    assert ((scores_pdf.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_repeat_purchase_scores_ignore_sales_after_cutoff(small):
    orders_df, customers_df = small.read("prod_orders", "customers")
    full_history_scores, pre_cutoff_scores = (
        {
            row.customer_id: row.probability
            for row in repeat_purchase_scores(
                df, customers_df, LEARNING_CUTOFF
            ).collect()
        }
        for df in (orders_df, sold_before(orders_df, LEARNING_CUTOFF))
    )
    assert full_history_scores == pytest.approx(pre_cutoff_scores)


def test_identical_training_features_predict_base_rate(spark):
    first_sold_at, repeat_sold_at = (
        LEARNING_CUTOFF - timedelta(days=days) for days in (200, 10)
    )
    orders = [order(key, customer=key, sold_at=first_sold_at) for key in (1, 2)] + [
        order(3, customer=2, sold_at=repeat_sold_at)
    ]
    scores_df = repeat_purchase_scores(
        make_df(spark, ORDERS, orders),
        spark.range(3).toDF("customer_id"),
        LEARNING_CUTOFF,
    )
    assert [row.probability for row in scores_df.collect()] == pytest.approx(
        [0.5, 0.5], abs=0.01
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_match_nearest_centroid(spark, data_root, scale):
    rows = customer_segments(
        *Dataset(spark, str(data_root / scale)).read("prod_orders", "customers"), NOW
    ).collect()
    sql = """
        SELECT customer_id, greatest(DATE '2025-09-01' - max(sold_at)::DATE, 0), count(*), sum(quantity * unit_price)
        FROM prod_orders JOIN customers USING (customer_id) GROUP BY 1"""
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        fetch(str(data_root / scale), sql)
    )

    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(min=0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_identical_customers_share_a_segment(spark):
    orders_df = make_df(spark, ORDERS, [order(key, customer=key) for key in range(3)])
    assert (
        len(
            to_multiset(
                customer_segments(orders_df, spark.range(3).toDF("customer_id"), NOW),
                "segment",
            )
        )
        == 1
    )


def test_category_imputation_is_accurate_without_label_leakage(large):
    inventory_df = large["inventory"]
    predictions_df = impute_categories(inventory_df)
    held_out = predictions_df.where("role = 'test'").collect()
    assert len(held_out) >= 500 and all(row.product_id % 5 == 0 for row in held_out)
    assert np.mean([row.category == row.predicted_category for row in held_out]) >= 0.85

    masked_df = inventory_df.withColumn(
        "category",
        F.when(F.col("product_id") % 5 == 0, "?").otherwise(F.col("category")),
    )
    columns = ("product_id", "predicted_category")
    assert to_multiset(impute_categories(masked_df), *columns) == to_multiset(
        predictions_df, *columns
    )


@pytest.mark.parametrize(("labelled_id", "prediction"), [(5, None), (6, "Home")])
def test_category_imputation_with_zero_or_one_training_example(
    spark, labelled_id, prediction
):
    rows = [
        (key, "", category, Decimal(-1), None, None, None)
        for key, category in ((labelled_id, "Home"), (7, None))
    ]
    assert to_multiset(
        impute_categories(make_df(spark, INVENTORY, rows)), "predicted_category"
    ) == to_multiset([(prediction,)] * 2)


def purchases(folder: str, comparison_op: str) -> dict[int, set]:
    sql = """SELECT customer_id, product_id
        FROM prod_orders JOIN customers USING (customer_id) JOIN inventory USING (product_id)"""
    products_by_customer = defaultdict(set)
    for customer, product in fetch(
        folder, f"{sql} WHERE sold_at {comparison_op} '{LEARNING_CUTOFF}'"
    ):
        products_by_customer[customer].add(product)
    return products_by_customer


@pytest.mark.parametrize("export", ["sample", "awkward"])
def test_recommendations_match_brute_force_scoring(spark, data_root, tmp_path, export):
    write_edge_case_tables(tmp_path)
    dataset = Dataset(
        spark, str(data_root / "sf0.01" if export == "sample" else tmp_path)
    )
    train_purchases = purchases(dataset.folder, "<")
    category_by_product = dict(
        fetch(
            dataset.folder,
            "SELECT product_id, coalesce(category, 'unknown') FROM inventory",
        )
    )
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    category_counts = Counter(
        category_by_product[product] for product in buyer_counts.elements()
    )

    recommendations = defaultdict(list)
    for row in (
        recommend_products(*dataset.star(), LEARNING_CUTOFF)
        .orderBy("position")
        .collect()
    ):
        recommendations[row.customer_id].append(row)
    assert set(recommendations) <= set(train_purchases)
    prior = 3 / buyer_counts.total()
    for customer, products in train_purchases.items():
        affinity = Counter(category_by_product[product] for product in products)
        scores = {
            product: count
            * (
                affinity[category_by_product[product]]
                / category_counts[category_by_product[product]]
                + prior
            )
            for product, count in buyer_counts.items()
            if product not in products
        }
        rows = recommendations[customer]
        assert [row.position for row in rows] == list(
            range(1, len({row.product_id for row in rows}) + 1)
        )
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.product_id] for row in rows]
        )
        assert [row.score for row in rows] == pytest.approx(
            sorted(scores.values(), reverse=True)[:10]
        )


def test_recommendations_outperform_popularity_baseline(large):
    train_purchases = purchases(large.folder, "<")
    held_out_purchases = purchases(large.folder, ">=")
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        not held_out_purchases[customer].isdisjoint(
            [p for p in best_sellers[: len(products) + 10] if p not in products][:10]
        )
        for customer, products in train_purchases.items()
    )
    recommendations = recommend_products(*large.star(), LEARNING_CUTOFF).collect()
    assert (
        len(
            {
                row.customer_id
                for row in recommendations
                if row.product_id in held_out_purchases[row.customer_id]
            }
        )
        > 1.2 * baseline_hits
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    signed_up_at = SOLD - timedelta(days=30)
    accounts = [
        (key, "", "", None, None, created_at, None)
        for key, created_at in ((1, signed_up_at), (2, NOW))
    ]
    customers_df = make_df(spark, CUSTOMERS, accounts)
    inventory_df = make_df(
        spark, INVENTORY, [(1000, "Mug", None, Decimal(10), 1, signed_up_at, None)]
    )
    anomalies = {
        "price_against_list": {"price": "1000.00"},
        "quantity_size": {"quantity": 150},
        "account_at_sale": {"customer": 2},
        "hour_of_sale": {"sold_at": SOLD.replace(hour=3)},
        "ingestion_delay": {"ingested_at": SOLD - timedelta(hours=2)},
    }
    defaults = {"ingested_at": SOLD + timedelta(hours=10)}
    orders = [order(key, quantity=1 + key % 2, **defaults) for key in range(100, 400)]
    orders += [
        order(key, **{**defaults, **overrides})
        for key, overrides in enumerate(anomalies.values())
    ]
    scores_df = order_anomaly_scores(
        make_df(spark, ORDERS, orders), customers_df, inventory_df
    )
    assert scores_df.count() == len(orders)
    assert to_multiset(
        scores_df.where("anomaly_score > 1"), "order_id", "main_reason"
    ) == to_multiset(enumerate(anomalies))
