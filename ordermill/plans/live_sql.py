"""DuckDB SQL reference queries for ``ordermill.plans.live``."""

from ordermill.plans.common_sql import (
    ARRIVAL_ORDER_DESC,
    FLAGGED_EVENTS,
    REVENUE,
    USABLE_EVENTS,
)

STREAM_KPIS = f"""
SELECT count(*) AS total_orders, coalesce({REVENUE}, 0) AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products,
    max(sold_at) AS last_sold_at
FROM prod_orders"""

STREAM_DAILY_REVENUE = f"""WITH {USABLE_EVENTS}
SELECT sold_at::DATE AS order_date, count(*) AS order_count, {REVENUE} AS daily_revenue
FROM (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1)
GROUP BY order_date"""

STREAM_TOP_PRODUCTS = f"""
SELECT order_date, row_number() OVER (PARTITION BY order_date ORDER BY revenue DESC, product_id) AS position,
    product_id, product_name, revenue, order_count
FROM (
    SELECT sold_at::DATE AS order_date, product_id, {REVENUE} AS revenue, count(*) AS order_count
    FROM prod_orders GROUP BY ALL
) JOIN inventory USING (product_id)
QUALIFY position <= 5"""

STREAM_QUALITY_ALERTS = f"""WITH {FLAGGED_EVENTS}
SELECT time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(earlier) AS window_start, count(*) AS event_count,
    count(*) FILTER (null_order_id) AS null_order_id, count(*) FILTER (null_product_id) AS null_product_id,
    count(*) FILTER (negative_price) AS negative_price,
    if(bool_or(null_order_id OR null_product_id OR negative_price), 'FAIL', 'PASS') AS status
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM flagged WHERE created_at IS NOT NULL)
GROUP BY window_start"""

STREAM_RESEND_BURSTS = """WITH gaps AS (
    SELECT msg_key, published_at,
        published_at > lag(published_at) OVER (PARTITION BY msg_key ORDER BY published_at) + INTERVAL 60 SECOND AS opens
    FROM topic_messages WHERE msg_key IS NOT NULL
)
SELECT msg_key, min(published_at) AS burst_start, max(published_at) AS burst_end, count(*) AS messages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY msg_key ORDER BY published_at) AS burst_no FROM gaps)
GROUP BY msg_key, burst_no HAVING count(*) > 1"""

STREAM_LANDING_ALERTS = """
SELECT topic_partition, topic_offset, msg_key, published_at, published_at + INTERVAL 5 MINUTE AS deadline
FROM topic_messages
WHERE NOT EXISTS (
    SELECT 1 FROM orders_events
    WHERE source_partition = topic_partition AND source_offset = topic_offset
        AND created_at BETWEEN published_at - INTERVAL 5 MINUTE AND published_at + INTERVAL 5 MINUTE
)"""
