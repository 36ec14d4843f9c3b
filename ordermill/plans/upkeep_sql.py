"""DuckDB SQL equivalents of the queries in ``ordermill.plans.upkeep``."""

from ordermill.plans.common_sql import NOW, REVENUE, USABLE_CTE, document
from ordermill.plans.ingestion_sql import NEW_ORDERS, SCREENED_MESSAGES

# These omit data_file and batch_no, which depend on how the rows are stored and batched.
LAID_OUT_ORDERS = "SELECT * FROM prod_orders"
MESSAGE_OUTCOMES = f"""WITH {SCREENED_MESSAGES}
SELECT topic_partition, topic_offset, if(reason IS NULL, 'landed', 'rejected') AS outcome FROM messages"""

STREAM_CHANGES = """
SELECT *, 'INSERT' AS change_action FROM orders_events
WHERE (created_at <= (
    SELECT max(scheduled_time) FROM task_runs WHERE task_name = 'INGEST_ORDERS_TASK' AND state = 'SUCCEEDED'
)) IS NOT TRUE"""

ARCHIVE_RAW_EVENTS = """
SELECT *, if(
    created_at < TIMESTAMP '2025-08-25'
        AND event_id NOT IN (SELECT event_id FROM orders_stream WHERE change_action = 'INSERT'),
    'archive', 'live'
) AS stored_in
FROM orders_events"""


def _audit_sql(stage: str, raw: str, orders: str) -> str:
    """Build the audit query for one recovery stage. ``raw`` is the predicate that selects the stage's raw events."""
    return f"""SELECT '{stage}' AS stage, (SELECT count(*) FROM raw WHERE {raw}) AS raw_rows, count(*) AS order_rows,
        coalesce({REVENUE}, 0) AS revenue,
        (SELECT count(*) FROM topic_messages WHERE NOT EXISTS (
            FROM raw WHERE {raw} AND source_partition = topic_partition AND source_offset = topic_offset
        )) AS unlanded_messages,
        (SELECT count(DISTINCT order_id) FROM usable ANTI JOIN {orders} USING (order_id) WHERE {raw}) AS missing_orders,
        count(*) FILTER (
            customer_id NOT IN (SELECT customer_id FROM customers)
            OR product_id NOT IN (SELECT product_id FROM inventory)
        ) AS orphan_rows
    FROM {orders}"""


RECOVER_AND_AUDIT = f"""WITH {SCREENED_MESSAGES}, raw AS MATERIALIZED (
    SELECT payload, created_at, source_partition, source_offset, false AS was_lost FROM orders_events
    UNION ALL
    SELECT messages.payload, {NOW}, topic_partition, topic_offset, true FROM messages
    ANTI JOIN orders_events ON source_partition = topic_partition AND source_offset = topic_offset
    WHERE reason IS NULL
), parsed AS MATERIALIZED (SELECT *, {document("payload")} AS doc FROM raw), {USABLE_CTE},
merged AS MATERIALIZED (SELECT * FROM prod_orders UNION ALL ({NEW_ORDERS}))
{_audit_sql("before", "NOT was_lost", "prod_orders")}
UNION ALL {_audit_sql("landed", "true", "prod_orders")}
UNION ALL {_audit_sql("merged", "true", "merged")}"""
