"""DuckDB SQL equivalents of the plans in ``ordermill.plans.quality``."""

from ordermill.plans.common_sql import (
    FLAGGED_EVENTS,
    LINE_TOTAL,
    NOW,
    ORDER_VALUES,
    PARSED_EVENTS,
    REVENUE,
)

QUALITY_ISSUE_EVENTS = f"""WITH {FLAGGED_EVENTS}
SELECT issue_type, event_id, event_type, created_at, source_partition, source_offset, payload
FROM (
    SELECT 'NULL order_id' AS issue_type, * FROM flagged WHERE null_order_id
    UNION ALL SELECT 'NULL product_id', * FROM flagged WHERE null_product_id
    UNION ALL SELECT 'Negative unit_price', * FROM flagged WHERE negative_price
)"""

QUALITY_ISSUES = f"""WITH {FLAGGED_EVENTS}
SELECT 'NULL order_id' AS issue_type, count(*) AS issue_count FROM flagged WHERE null_order_id
UNION ALL SELECT 'NULL product_id', count(*) FROM flagged WHERE null_product_id
UNION ALL SELECT 'Negative unit_price', count(*) FROM flagged WHERE negative_price"""

DUPLICATE_LISTING = f"""
SELECT 'raw' AS layer, event_id AS record_id, count(*) AS duplicate_count, count(DISTINCT payload) AS versions
FROM orders_events GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'prod', order_id::TEXT, count(*), count(DISTINCT ({ORDER_VALUES}))
FROM prod_orders GROUP BY order_id HAVING count(*) > 1"""

CHECK_COUNTS = """
SELECT *, raw_count - prod_count AS difference, if(raw_count >= prod_count, 'PASS', 'FAIL') AS status
FROM (SELECT (SELECT count(*) FROM orders_events) AS raw_count, (SELECT count(*) FROM prod_orders) AS prod_count)"""

CHECK_DUPLICATES = f"""
SELECT count(*) FILTER (layer = 'raw') AS raw_duplicates, count(*) FILTER (layer = 'prod') AS prod_duplicates,
    if(count(*) = 0, 'PASS', 'FAIL') AS status
FROM ({DUPLICATE_LISTING})"""

CHECK_QUALITY = f"""
SELECT count(*) AS total_issues, if(count(*) = 0, 'PASS', 'FAIL') AS status FROM ({QUALITY_ISSUE_EVENTS})"""

CHECK_ACTIVITY = f"""
SELECT count(*) AS events_last_hour, if(count(*) > 0, 'PASS', 'WARN') AS status
FROM orders_events WHERE created_at >= {NOW} - INTERVAL 1 HOUR"""

CHECK_TASK = """
SELECT run.state, run.scheduled_time AS last_scheduled, run.completed_time AS last_completed, run.error_message,
    CASE WHEN run IS NULL THEN 'ERROR' WHEN run.state = 'SUCCEEDED' THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
    SELECT last(task_runs ORDER BY scheduled_time, completed_time NULLS LAST, state, error_message NULLS LAST) AS run
    FROM task_runs WHERE task_name = 'INGEST_ORDERS_TASK'
)"""

WAREHOUSE_SUMMARY = f"""
SELECT (SELECT count(*) FROM orders_events) AS raw_events, count(*) AS prod_orders,
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products,
    coalesce({REVENUE}, 0) AS total_revenue
FROM prod_orders"""

VALIDATION_REPORT = f"""
SELECT raw_count, prod_count, difference, counts.status AS counts_status, raw_duplicates, prod_duplicates,
    duplicates.status AS duplicates_status, total_issues, quality.status AS quality_status, events_last_hour,
    activity.status AS activity_status, state AS task_state, task.status AS task_status, unique_customers,
    unique_products, total_revenue,
    if(list_has_any([counts.status, duplicates.status, quality.status, task.status], ['FAIL', 'ERROR']), 'FAIL', 'PASS')
        AS status
FROM ({CHECK_COUNTS}) counts POSITIONAL JOIN ({CHECK_DUPLICATES}) duplicates POSITIONAL JOIN ({CHECK_QUALITY}) quality
    POSITIONAL JOIN ({CHECK_ACTIVITY}) activity POSITIONAL JOIN ({CHECK_TASK}) task
    POSITIONAL JOIN ({WAREHOUSE_SUMMARY}) figures"""

CHECK_BACKLOG = f"""
SELECT raw_count, prod_count, greatest(difference, 0) AS waiting,
    if(difference > 0 OR (raw_count = 0 AND prod_count > 0), 'WARN', 'PASS') AS status,
    (SELECT max(created_at) FROM orders_events) AS last_raw_event,
    (SELECT max(ingested_at) FROM prod_orders) AS last_processed_order
FROM ({CHECK_COUNTS})"""

CHECK_PROD_QUALITY = " UNION ALL ".join(f"""SELECT '{name}' AS table_name,
        count(*) FILTER (order_id IS NULL OR product_id IS NULL OR customer_id IS NULL) AS null_keys,
        count(*) FILTER (unit_price < 0) AS negative_prices, count(*) FILTER (quantity <= 0) AS invalid_quantities,
        (sign(null_keys) + sign(negative_prices) + sign(invalid_quantities))::BIGINT AS total_issues,
        if(total_issues = 0, 'PASS', 'FAIL') AS status
    FROM {name}""" for name in ("prod_orders", "orders_analytics"))

ORPHAN_ORDERS = f"""
SELECT order_id, 'product' AS missing, product_id AS missing_id, sold_at, {LINE_TOTAL} AS total_amount
FROM prod_orders WHERE product_id NOT IN (SELECT product_id FROM inventory)
UNION ALL
SELECT order_id, 'customer', customer_id, sold_at, {LINE_TOTAL}
FROM prod_orders WHERE customer_id NOT IN (SELECT customer_id FROM customers)"""

PRICE_ANOMALIES = """WITH usual AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS usual_price
    FROM prod_orders WHERE unit_price > 0 GROUP BY product_id HAVING count(*) >= 5
)
SELECT order_id, product_id, sold_at, unit_price, usual_price, if(unit_price > usual_price, 'high', 'low') AS direction
FROM prod_orders JOIN usual USING (product_id) WHERE unit_price > 3 * usual_price OR 3 * unit_price < usual_price"""

LAYER_COUNTS = f"""
SELECT *, date_diff('microsecond', latest_record, {NOW}) / 1e6 AS age_seconds
FROM (
    SELECT 'Raw Events' AS table_name, count(*) AS record_count, min(created_at) AS earliest_record,
        max(created_at) AS latest_record
    FROM orders_events
    UNION ALL SELECT 'Production Orders', count(*), min(ingested_at), max(ingested_at) FROM prod_orders
)"""

# Excludes file_count and size_bytes, which cannot be derived from the table rows.
TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in (
        "orders_events",
        "prod_orders",
        "customers",
        "inventory",
        "orders_analytics",
    )
)

TABLE_PREVIEWS = """
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY sold_at DESC, record_id) AS position, record_id,
    label, sold_at, count(*) OVER (PARTITION BY table_name) AS row_count
FROM (
    SELECT 'customers' AS table_name, customer_id AS record_id, name AS label, NULL AS sold_at FROM customers
    UNION ALL SELECT 'inventory', product_id, product_name, NULL FROM inventory
    UNION ALL SELECT 'prod_orders', order_id, NULL, sold_at FROM prod_orders
)
QUALIFY position <= 10"""

PAYLOAD_SCHEMA_PROFILE = f"""WITH RECURSIVE {PARSED_EVENTS}, members AS (
    SELECT NULL::TEXT AS path, doc AS content, created_at FROM parsed
    UNION ALL
    SELECT concat_ws('.', members.path, child.key), child.value, created_at
    FROM members, json_each(members.content) child WHERE json_type(members.content) = 'OBJECT'
)
SELECT path,
    CASE WHEN json_type(content) = 'VARCHAR' THEN 'string'
         WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(json_type(content)) END AS json_type,
    count(*) AS occurrences, min(created_at) AS first_seen, max(created_at) AS last_seen
FROM members WHERE path IS NOT NULL GROUP BY ALL"""
