"""Tests that approximate aggregations match exact results within their stated error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from ordermill.plans import insights, quality
from ordermill.plans.common_sql import LINE_TOTAL
from tests.awkward_tables import write_edge_case_tables
from tests.compare import fetch


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, tmp_path) -> str:
    write_edge_case_tables(tmp_path)
    return str(data_root / "sf0.1" if request.param == "sample" else tmp_path)


def assert_quantiles(values: list, estimates: dict) -> None:
    assert list(estimates.values()) == sorted(estimates.values())
    for quantile, estimate in estimates.items():
        assert min(values) <= estimate <= max(values)
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.002) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.002) * len(values) - 1
        )


def test_rolling_uniques(spark, folder):
    sql = """SELECT order_date, range_days, count(*), count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM (SELECT DISTINCT sold_at::DATE AS order_date, unnest([1, 7, 30]) AS range_days FROM prod_orders)
        JOIN prod_orders ON sold_at::DATE BETWEEN order_date - range_days + 1 AND order_date GROUP BY ALL"""
    exact = {row[:2]: row[2:] for row in fetch(folder, sql)}
    estimated = insights.approx_rolling_uniques(spark, folder).collect()
    assert sorted(row[:2] for row in estimated) == sorted(exact)
    for row in estimated:
        assert row.order_count == exact[row[:2]][0]
        assert row[3:] == pytest.approx(exact[row[:2]][1:], rel=0.05, abs=2)


def test_latency_percentiles(spark, folder):
    sql = """
        SELECT published_at::DATE, topic_partition, date_diff('microsecond', published_at, min(created_at)) AS delay
        FROM topic_messages JOIN orders_events ON source_partition = topic_partition AND source_offset = topic_offset
        GROUP BY topic_partition, topic_offset, published_at HAVING delay IS NOT NULL"""
    latencies = defaultdict(list)
    for day, partition, latency in fetch(folder, sql):
        latencies[day, partition].append(latency)
    estimated = insights.approx_latency_percentiles(spark, folder).collect()
    assert sorted(row[:2] for row in estimated) == sorted(latencies)
    for row in estimated:
        assert (row.messages, row.max_micros) == (
            len(latencies[row[:2]]),
            max(latencies[row[:2]]),
        )
        assert_quantiles(
            latencies[row[:2]],
            {0.5: row.p50_micros, 0.95: row.p95_micros, 0.99: row.p99_micros},
        )


def test_order_value_quantiles(spark, folder):
    sql = f"""SELECT coalesce(category, 'unknown'), list({LINE_TOTAL})
        FROM prod_orders LEFT JOIN (SELECT product_id, category FROM inventory) USING (product_id) GROUP BY 1"""
    totals = dict(fetch(folder, sql))
    estimated = insights.approx_order_value_quantiles(spark, folder).collect()
    assert sorted(row.category for row in estimated) == sorted(totals)
    for row in estimated:
        values = totals[row.category]
        assert (row.order_count, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        assert_quantiles(
            values, {0.25: row.p25, 0.5: row.p50, 0.75: row.p75, 0.99: row.p99}
        )


def test_hot_keys(spark, folder):
    hot_keys = insights.approx_hot_keys(spark, folder).collect()
    for column, table in (
        ("msg_key", "topic_messages"),
        ("product_id", "prod_orders"),
        ("customer_id", "prod_orders"),
    ):
        counts = Counter(
            dict(
                fetch(
                    folder,
                    f"SELECT {column}::TEXT, count({column}) FROM {table} GROUP BY 1",
                )
            )
        )
        total = counts.total()
        rows = [row for row in hot_keys if row.key_name == column]
        assert {row.key_value for row in rows} >= {
            value for value, count in counts.items() if count >= total / 100
        }
        for row in rows:
            assert row.total_rows == total and counts[row.key_value] >= total / 200
            assert row.estimated_rows == pytest.approx(
                counts[row.key_value], abs=total / 200
            )


def test_table_sizes_match_files_on_disk(spark, data_root):
    for row in quality.table_sizes(spark, str(data_root / "sf0.1")).collect():
        file = data_root / "sf0.1" / f"{row.table_name}.parquet"
        assert (row.file_count, row.size_bytes) == (1, file.stat().st_size)
