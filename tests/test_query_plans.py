"""Test the physical plan properties that determine whether a query scales on a large cluster."""

from __future__ import annotations

import re

import pytest

from ordermill import Dataset
from ordermill.operators import events, extracts, quality, sales
from ordermill.operators.csv_records import parse_lines
from ordermill.operators.keys import first_per_key
from ordermill.operators.merge import filter_new_rows, upsert
from ordermill.schemas import ORDER_RECORD
from tests.builders import NOW
from tests.compare import get_physical_plan


@pytest.fixture
def data(spark, data_root) -> Dataset:
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return Dataset(session, str(data_root / "sf0.01"))


def get_plan_before_shuffle(df) -> str:
    return get_physical_plan(df).rpartition("Exchange hashpartitioning")[2]


def test_top_products_prunes_columns_and_avoids_global_sort(data):
    plan = get_physical_plan(sales.top_products(*data.read("prod_orders", "inventory")))
    assert "struct<product_id:bigint,quantity:bigint,unit_price:decimal(10,2)>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_time_filters_are_pushed_down(data):
    for df in (
        sales.recent_orders(*data.star(), NOW),
        sales.daily_orders(data["prod_orders"], NOW),
    ):
        assert re.search(
            r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(sold_at", get_physical_plan(df)
        )


def test_filters_do_not_duplicate_parse_expressions(data):
    raw_events_df = data["orders_events"]
    for df in (
        events.get_valid_orders(events.screen_events(raw_events_df)),
        events.raw_rows(events.validate_messages(data["topic_messages"]), NOW),
        quality.find_issue_events(raw_events_df),
    ):
        assert get_physical_plan(df).count(
            "parseJson"
        ) == 1 and "Python" not in get_physical_plan(df)
    parsed_df = parse_lines(data.delivered_lines("orders").read(), ORDER_RECORD)
    assert (
        get_physical_plan(parsed_df.filter("reason IS NULL AND id > 0")).count(
            "regexp_extract_all"
        )
        == 1
    )
    assert (
        get_physical_plan(extracts.clean_extract(data["orders_extract"])).count(
            "regexp_extract"
        )
        == 1
    )


def test_hot_keys_are_reduced_before_shuffle(data):
    assert "partial_min" in get_plan_before_shuffle(
        first_per_key(data["prod_orders"], ["order_id"], ["ingested_at"])
    )
    ranked_df = sales.top_products_per_category(*data.read("prod_orders", "inventory"))
    assert re.search("WindowGroupLimit.*Partial", get_physical_plan(ranked_df))


def test_small_merge_does_not_shuffle_target(data):
    data.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10KB")
    orders_df = data["prod_orders"]
    changes_df = data.spark.createDataFrame(orders_df.limit(3).toArrow())
    pre_shuffle_plan = get_plan_before_shuffle(
        filter_new_rows(orders_df, changes_df, "order_id")
    )
    assert (
        "BroadcastHashJoin" in pre_shuffle_plan
        and "struct<order_id:bigint>" in pre_shuffle_plan
    )
    assert "SortMergeJoin" not in get_physical_plan(
        upsert(orders_df, changes_df, "order_id")
    )


def test_large_merge_deduplicates_target_keys_before_shuffle(without_broadcasts, data):
    orders_df, changes_df = Dataset(without_broadcasts, data.folder).read(
        "prod_orders", "orders_analytics"
    )
    assert re.search(
        r"(?s)HashAggregate.*prod_orders",
        get_plan_before_shuffle(filter_new_rows(orders_df, changes_df, "order_id")),
    )


def test_queries_respect_session_broadcast_threshold(without_broadcasts, data):
    star_tables = Dataset(without_broadcasts, data.folder).star()
    for query in (
        sales.wide_orders,
        sales.category_channel_revenue,
        quality.orphan_orders,
    ):
        assert "Broadcast" not in get_physical_plan(query(*star_tables))
