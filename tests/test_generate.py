"""Tests that synthetic data has the specified ranges and distributions and is deterministic for a given seed."""

from __future__ import annotations

import math
import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from statistics import correlation, fmean

import pytest
from pyspark.sql import functions as F

from ordermill.jobs.exports import audit_seed, export_seed
from ordermill.operators import generate
from ordermill.plans import loads, stand_ins
from tests.builders import NOW, to_multiset, make_df

SIZE = 20_000


def assert_shares(values, expected_shares: dict) -> None:
    counts = Counter(values)
    actual_shares = {value: count / counts.total() for value, count in counts.items()}
    assert actual_shares == pytest.approx(
        expected_shares, abs=2 / math.sqrt(counts.total())
    )


def test_customers(spark):
    customers = generate.generate_customers(spark, SIZE).collect()
    assert [row.customer_id for row in customers] == list(range(1, SIZE + 1))
    assert all(
        re.fullmatch(r"[a-z.0-9]+@example\.(com|net|org)", row.email)
        for row in customers
    )
    assert (
        len({row.name for row in customers}) > SIZE / 2
        and len({row.city for row in customers}) > 300
    )
    assert_shares((row.channel for row in customers), {"online": 0.65, "store": 0.35})


def test_inventory(spark):
    products = generate.generate_inventory(spark, SIZE).collect()
    assert [row.product_id for row in products] == list(range(1000, 1000 + SIZE))
    assert {(row.category, row.product_name) for row in products} == {
        (category, f"{adjective} {noun}")
        for category, (_, nouns) in generate.CATALOG.items()
        for noun in nouns
        for adjective in generate.ADJECTIVES
    }
    assert_shares(
        (row.category for row in products), dict.fromkeys(generate.CATALOG, 0.2)
    )
    assert_shares(
        (min(row.stock_quantity, 1) for row in products), {0: 0.094, 1: 0.906}
    )
    price_factors = [
        row.unit_price / generate.CATALOG[row.category][0] for row in products
    ]
    assert (min(price_factors), max(price_factors)) == (Decimal("0.4"), Decimal("1.8"))
    assert fmean(price_factors) == pytest.approx(1.0006, abs=0.01)


@pytest.mark.parametrize("ids", [[7, 8, 9], [-(2**63), 5, 2**63 - 1]])
def test_orders_sample_dimension_keys_uniformly(spark, ids):
    prices = {key: Decimal(index) for index, key in enumerate(ids)}
    inventory = make_df(
        spark, "product_id long, unit_price decimal(10,2)", prices.items()
    )
    customers = inventory.select(F.col("product_id").alias("customer_id"))
    end = NOW + timedelta(seconds=1)
    orders = generate.generate_orders(
        spark, SIZE, customers, inventory, start=NOW, end=end
    ).collect()
    assert sorted(row.id for row in orders) == list(range(1, SIZE + 1))
    assert all(row.unit_price == prices[row.product_id] for row in orders)
    assert_shares(
        ((row.customer_id, row.product_id) for row in orders),
        {(a, b): 1 / 9 for a in ids for b in ids},
    )
    assert_shares(
        (row.quantity for row in orders), {1: 0.6, 2: 0.2, 3: 0.12, 4: 0.06, 5: 0.02}
    )
    assert_shares((row.sold_at for row in orders), {NOW: 0.5, end: 0.5})


def test_orders_without_dimensions_use_fallback_ranges(spark):
    orders = generate.generate_orders(
        spark, SIZE, customers=make_df(spark, "customer_id long", [])
    ).collect()
    assert {row.customer_id for row in orders} == set(range(1, 1001))
    assert {row.product_id for row in orders} == set(range(1000, 1250))
    assert_shares(
        (int(row.unit_price - 5) // 124 for row in orders),
        dict.fromkeys(range(4), 0.25),
    )
    quarter = (generate.SALES_END - generate.SALES_START) / 4
    assert_shares(
        ((row.sold_at - generate.SALES_START) // quarter for row in orders),
        dict.fromkeys(range(4), 0.25),
    )
    assert (
        abs(
            correlation(
                [row.customer_id for row in orders], [row.product_id for row in orders]
            )
        )
        < 0.03
    )


@pytest.mark.parametrize(
    "make",
    [
        generate.generate_customers,
        generate.generate_inventory,
        generate.generate_orders,
    ],
)
def test_output_depends_on_seed_but_not_parallelism(spark, make):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    assert (
        to_multiset(make(spark, 200))
        == to_multiset(make(other_session, 200))
        != to_multiset(make(spark, 200, seed=43))
    )


def test_fallback_prices_are_in_range_and_deterministic(spark, data_root):
    priced_df = loads.price_lookup(spark, str(data_root / "sf0.01"))
    rows = priced_df.collect()
    fallback_prices = [row.unit_price for row in rows if row.price_source == "fallback"]
    assert len(set(fallback_prices)) > 10 and all(
        5 <= price <= 500 for price in fallback_prices
    )
    assert all(
        row.unit_price == row.list_price
        for row in rows
        if row.price_source == "inventory"
    )
    assert to_multiset(priced_df) == to_multiset(rows)


def test_seed_export_matches_source_dataset_size(spark, data_root):
    audit = stand_ins.seed_export(spark, str(data_root / "sf0.01"))
    assert to_multiset(audit) == to_multiset(
        [
            (
                "customers",
                "customer_id,name,email,city,channel",
                2000,
                2000,
                1,
                2000,
                0,
            ),
            (
                "inventory",
                "product_id,product_name,category,unit_price,stock_quantity",
                400,
                400,
                1000,
                1399,
                0,
            ),
            (
                "orders",
                "id,product_id,customer_id,quantity,unit_price,sold_at",
                10_000,
                10_000,
                1,
                10_000,
                0,
            ),
        ]
    )


def test_audit_detects_invalid_value_in_each_order_field(spark, tmp_path):
    export_seed(spark, str(tmp_path), customers=5, products=5, orders=50)
    csv_path = next(tmp_path.glob("orders/*.csv"))
    header, record = csv_path.read_text().splitlines()[:2]
    fields = record.split(",")
    # Deliberately corrupt one field in each copy of the record.
    bad_values = ["", "99", "99", "6", "0.01", "2023-01-01T00:00:00.000000Z"]
    bad_records = [
        ",".join([*fields[:index], value, *fields[index + 1 :]])
        for index, value in enumerate(bad_values)
    ]
    csv_path.with_name("part-extra.csv").write_text("\n".join([header, *bad_records]))
    audit = audit_seed(spark, str(tmp_path)).filter("entity = 'orders'")
    assert to_multiset(audit, "records", "distinct_ids", "bad_records") == to_multiset(
        [(56, 50, 6)]
    )
