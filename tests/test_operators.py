"""Test the generic operators against pure Python reference implementations on skewed data."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill import Dataset
from ordermill.operators import sales
from ordermill.operators.constraints import apply_defaults
from ordermill.operators.frames import repartition_if_small
from ordermill.operators.history import build_order_versions
from ordermill.operators.identity import connected_components, identity_groups
from ordermill.operators.joins import find_hot_keys, skew_aware_join
from ordermill.operators.keys import first_per_key, last_per_key
from ordermill.operators.merge import prune_by_key_ranges, filter_new_rows, upsert
from ordermill.operators.ordering import number_rows, running_total
from ordermill.operators.profiles import profile_payload_fields
from ordermill.schemas import CUSTOMERS, EVENTS, INVENTORY, ORDERS
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    NOW,
    time_at,
    to_multiset,
    make_event,
    make_df,
    order,
    make_payload,
)

KEY_VALUE_SCHEMA = "key long, value long"


def largest_task_share(df) -> float:
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    partition_sizes = to_multiset(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_first_and_last_per_key_sort_nulls_last_and_break_ties_by_value(spark):
    df = make_df(
        spark,
        "key long, turn long, value string",
        [(1, None, "a"), (1, 5, "c"), (1, 5, "b"), (2, 1, None)],
    )
    assert to_multiset(
        first_per_key(df, ["key"], ["turn"], size=F.count("*"))
    ) == to_multiset([(1, 5, "b", 3), (2, 1, None, 1)])
    assert to_multiset(last_per_key(df, ["key"], ["turn"])) == to_multiset(
        [(1, None, "a"), (2, 1, None)]
    )


def test_upsert_writes_nulls_preserves_duplicates_and_is_idempotent(spark):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, 10), (1, 11), (2, 20), (None, 0)])
    source_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, None), (3, 30)])
    upserted_df = upsert(target_df, source_df, "key")
    assert to_multiset(upserted_df) == to_multiset(
        [(1, None), (1, None), (2, 20), (None, 0), (3, 30)]
    )
    assert to_multiset(upsert(upserted_df, source_df, "key")) == to_multiset(
        upserted_df
    )
    assert to_multiset(filter_new_rows(target_df, source_df, "key")) == to_multiset(
        [(3, 30)]
    )


def test_low_outlier_key_does_not_widen_scan_range(without_broadcasts):
    source_df = make_df(without_broadcasts, "id long", [(1,), (9000,), (9002,)])
    assert to_multiset(
        prune_by_key_ranges(without_broadcasts.range(10_000), source_df, "id")
    ) == to_multiset([(1,), (9000,), (9001,), (9002,)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(without_broadcasts, how):
    keys = [1] * 300 + [-1] * 200 + [None] * 100 + list(range(400))
    skewed_df = make_df(
        without_broadcasts,
        KEY_VALUE_SCHEMA,
        [(key, index % 50) for index, key in enumerate(keys)],
    )
    lookup_df = make_df(
        without_broadcasts,
        "key long, label string",
        [(key, f"no. {key}") for key in range(1, 500, 2)],
    )
    assert to_multiset(
        skew_aware_join(skewed_df, lookup_df, "key", how)
    ) == to_multiset(skewed_df.join(lookup_df, "key", how))


def test_skew_aware_join_distributes_hot_key_across_partitions(without_broadcasts):
    skewed_df = without_broadcasts.range(20_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id"))
    )
    lookup_df = without_broadcasts.range(20_000).toDF("key")
    assert largest_task_share(skewed_df.join(lookup_df, "key")) > 0.5
    assert largest_task_share(skew_aware_join(skewed_df, lookup_df, "key")) < 0.25


def test_find_hot_keys_excludes_keys_below_min_rows(spark):
    assert find_hot_keys(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, 0)] * 40 + [(2, 0)] * 5),
        "key",
        min_rows=32,
    ) == [1]


def test_detects_hot_key_in_join_output(without_broadcasts, data_root):
    orders_df, inventory_df = Dataset(
        without_broadcasts, str(data_root / "sf0.1")
    ).read("prod_orders", "inventory")
    without_broadcasts.conf.set("spark.sql.shuffle.partitions", "40")
    upserted_df = upsert(
        orders_df,
        orders_df.filter("order_id % 20 = 0").dropDuplicates(["order_id"]),
        "order_id",
    )
    assert 1000 in find_hot_keys(upserted_df, "product_id")
    assert (
        largest_task_share(
            skew_aware_join(
                upserted_df, inventory_df.select("product_id"), "product_id"
            )
        )
        < 0.06
    )


def test_repartitions_only_inputs_that_underutilize_cores(spark):
    tiny_df, small_df, large_df = (
        spark.range(num_rows, numPartitions=1) for num_rows in (100, 300_000, 10**9)
    )
    assert (
        repartition_if_small(tiny_df) is tiny_df
        and repartition_if_small(large_df) is large_df
    )
    assert repartition_if_small(small_df).rdd.getNumPartitions() == min(
        16, spark.sparkContext.defaultParallelism
    )


def test_row_numbers_are_consecutive_across_range_partitions_and_ties(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    values = Random(1).choices(range(1000), k=2000) + [500] * 2000
    numbered_df = number_rows(
        make_df(session, "value long", [(value,) for value in values]),
        [F.desc("value")],
    )
    assert to_multiset(numbered_df) == to_multiset(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_running_total_accumulates_across_buckets(spark):
    rng = Random(2)
    rows = [(rng.choice([1, 1, 2]), rng.randrange(-50, 50)) for _ in range(200)]
    value_col = F.col("value")
    totals_df = running_total(
        make_df(spark, KEY_VALUE_SCHEMA, rows),
        "total",
        value_col,
        ["value"],
        F.floor(value_col / 7),
        ["key"],
    )
    assert to_multiset(totals_df) == to_multiset(
        (key, value, sum(v for k, v in rows if k == key and v <= value))
        for key, value in rows
    )


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    df = make_df(spark, "product_id long, updated_at timestamp_ntz", [(1, None)])
    assert to_multiset(apply_defaults(df, INVENTORY, NOW)) == to_multiset(
        [(1, None, None, None, 0, NOW, None)]
    )


def test_latest_orders_skips_all_newer_orphan_orders(spark):
    orders = [order(1, sold_at=time_at(0)), order(2, sold_at=time_at(1))] + [
        order(9, customer=404, sold_at=NOW)
    ] * 500
    customers_df = make_df(
        spark, CUSTOMERS, [(1, "Ann", "ann@example.com", None, None, None, None)]
    )
    inventory_df = make_df(
        spark, INVENTORY, [(1000, "Mug", None, Decimal(5), 1, None, None)]
    )
    latest_df = sales.latest_orders_with_names(
        make_df(spark, ORDERS, orders), customers_df, inventory_df, limit=2
    )
    assert to_multiset(latest_df, "position", "order_id") == to_multiset(
        [(1, 2), (2, 1)]
    )


def test_builds_order_versions_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    quantities = [1, 1, 2] * 40 + [3] * 300 + [1] * 100
    hot_key_events = [
        make_event(offset, make_payload(1, quantity=quantity), time_at(offset // 50))
        for offset, quantity in enumerate(quantities)
    ]
    other_events = [
        make_event(0, make_payload(key), time_at(0), partition=1) for key in (0, 2)
    ]
    versions_df = build_order_versions(
        make_df(
            session, EVENTS, hot_key_events + [hot_key_events[-1]] * 300 + other_events
        ).repartition(4)
    )

    runs = [
        (quantity, [offset for offset, _ in run])
        for quantity, run in groupby(enumerate(quantities), itemgetter(1))
    ]
    runs[-1][1].extend([len(hot_key_events) - 1] * 300)
    start_times = [time_at(offsets[0] // 50) for _, offsets in runs] + [None]
    expected = [
        (1, n + 1, quantity, *start_times[n : n + 2], len(offsets))
        for n, (quantity, offsets) in enumerate(runs)
    ]
    expected += [(key, 1, 1, time_at(0), None, 1) for key in (0, 2)]
    assert to_multiset(
        versions_df,
        "order_id",
        "version_no",
        "quantity",
        "valid_from",
        "valid_to",
        "event_count",
    ) == to_multiset(expected)


def test_profiles_deeply_nested_payload_fields(spark):
    depth = 110
    profile_df = profile_payload_fields(
        make_df(spark, EVENTS, [make_event(1, '{"a":' * depth + "1" + "}" * depth)])
    )
    expected = [
        (".".join("a" * level), "number" if level == depth else "object")
        for level in range(1, depth + 1)
    ]
    assert to_multiset(profile_df, "path", "json_type") == to_multiset(expected)


def reference_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(node + 1, node) for node in range(-100, 200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2999, node) for node in range(2000, 2100)] + [
        rng.sample(range(3000, 3200), 2) for _ in range(120)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_df(
            spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
        )
    )
    assert to_multiset(components_df) == to_multiset(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("export", ["sample", "awkward"])
def test_identity_groups_match_pairwise_comparison(spark, data_root, tmp_path, export):
    write_edge_case_tables(tmp_path)
    dataset = Dataset(
        spark, str(data_root / "sf0.001" if export == "sample" else tmp_path)
    )
    accounts = dataset["customers"].collect()

    def are_linked(a, b) -> bool:
        same_email = (
            "@" in a.email
            and a.email.strip(" ").encode().lower()
            == b.email.strip(" ").encode().lower()
        )
        return same_email or (
            a.city is not None and (a.name, a.city) == (b.name, b.city)
        )

    edges = [
        (a.customer_id, b.customer_id)
        for a in accounts
        for b in accounts
        if are_linked(a, b)
    ]
    group_by_customer = reference_connected_components(
        [account.customer_id for account in accounts], edges
    )
    group_sizes = Counter(group_by_customer.values())
    order_totals = defaultdict(list)
    for sale in dataset["prod_orders"].collect():
        order_totals[group_by_customer.get(sale.customer_id)].append(
            sale.quantity * sale.unit_price
        )
    expected = [
        (key, root, group_sizes[root], len(order_totals[root]), sum(order_totals[root]))
        for key, root in group_by_customer.items()
    ]
    assert to_multiset(
        identity_groups(dataset["customers"], dataset["prod_orders"])
    ) == to_multiset(expected)
