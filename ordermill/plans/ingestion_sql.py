"""DuckDB SQL reference queries for ``ordermill.plans.ingestion``."""

from collections.abc import Callable

from ordermill.plans.common_sql import (
    ARRIVAL_ORDER,
    ARRIVAL_ORDER_DESC,
    IS_COMPLETE,
    NOW,
    ORDER_VALUES,
    PARSED_EVENTS,
    REVENUE,
    USABLE_CTE,
    USABLE_EVENTS,
    amount,
    csv_fields,
    document,
    iso_time,
    extract_order,
    extract_string,
    whole,
)

_ORDER_LINES = f"""split AS (
    SELECT file_name, line_no, CASE WHEN len(f) = 6 THEN [nullif(trim(field, ' '), '') FOR field IN f] END AS f
    FROM ({csv_fields("orders")})
), typed AS (
    SELECT *, {whole("f[1]")} AS order_id, {whole("f[2]")} AS product_id, {whole("f[3]")} AS customer_id,
        {whole("f[4]")} AS quantity, {amount("f[5]")} AS unit_price, {iso_time("f[6]")} AS sold_at
    FROM split
), order_lines AS (
    SELECT *, f IS NULL OR list_count(f) <> list_count(
        [order_id::TEXT, product_id::TEXT, customer_id::TEXT, quantity::TEXT, unit_price::TEXT, sold_at::TEXT]
    ) AS is_malformed
    FROM typed
)"""

SCREENED_MESSAGES = f"""texts AS MATERIALIZED (SELECT *, try(decode(msg_value)) AS payload FROM topic_messages),
documents AS MATERIALIZED (SELECT *, {document("payload")} AS doc FROM texts),
messages AS (
    SELECT *, coalesce(doc ->> '$.event_type', 'unknown') AS event_type, CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN payload IS NULL THEN 'not_utf8'
        WHEN doc IS NULL THEN 'not_json'
        WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
        WHEN json_type(doc, '$.event_type') <> 'VARCHAR' OR length(doc ->> '$.event_type') > 50 THEN 'bad_event_type'
    END AS reason
    FROM documents
)"""

NEW_ORDERS = f"""SELECT order_id, {ORDER_VALUES}, {NOW} AS ingested_at
FROM usable WHERE order_id NOT IN (SELECT order_id FROM prod_orders)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL_ORDER}) = 1"""

CSV_SCAN = f"""WITH {_ORDER_LINES}
SELECT file_name, line_no, order_id AS id, {ORDER_VALUES}, is_malformed FROM order_lines"""


def _rejected_lines_sql(
    entity: str,
    field_counts: str,
    parse_errors: dict[str, str],
    violations: dict[str, str],
) -> str:
    def build_reason_sql(error_type: str, conditions: dict[str, str]) -> str:
        failed_fields = ", ".join(
            f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
        )
        return f"'{error_type}:' || nullif(concat_ws(',', {failed_fields}), '')"

    return f"""SELECT entity, file_name, line_no, line_text,
        coalesce(if(len(f) IN ({field_counts}), NULL, 'field_count'), {build_reason_sql("unreadable", parse_errors)},
            {build_reason_sql("constraint", violations)}) AS reason
    FROM ({csv_fields(entity)}) WHERE reason IS NOT NULL"""


def _is_unparseable(index: int, parser: Callable[[str], str] = whole) -> str:
    text = f"trim(f[{index}], ' ')"
    return f"{text} <> '' AND ({parser(text)}) IS NULL"


def _is_blank(index: int) -> str:
    return f"coalesce(trim(f[{index}], ' '), '') = ''"


_ORDER_FIELDS = dict(
    id=whole,
    product_id=whole,
    customer_id=whole,
    quantity=whole,
    unit_price=amount,
    sold_at=iso_time,
)

REJECTED_CSV_LINES = " UNION ALL ".join(
    [
        _rejected_lines_sql(
            "customers",
            "5",
            {"customer_id": _is_unparseable(1)},
            {
                "customer_id": _is_blank(1),
                "name": "f[2] IS NULL OR length(f[2]) > 255",
                "email": "f[3] IS NULL OR length(f[3]) > 255",
                "city": "length(f[4]) > 255",
                "channel": "length(f[5]) > 50",
            },
        ),
        _rejected_lines_sql(
            "inventory",
            "4, 5",
            {
                "product_id": _is_unparseable(1),
                "unit_price": _is_unparseable(4, amount),
                "stock_quantity": f"f[5] IS NOT NULL AND ({whole('f[5]')}) IS NULL",
            },
            {
                "product_id": _is_blank(1),
                "product_name": "f[2] IS NULL OR length(f[2]) > 255",
                "category": "length(f[3]) > 100",
                "unit_price": _is_blank(4),
            },
        ),
        _rejected_lines_sql(
            "orders",
            "6",
            {
                name: _is_unparseable(index, parser)
                for index, (name, parser) in enumerate(_ORDER_FIELDS.items(), 1)
            },
            {name: _is_blank(index) for index, name in enumerate(_ORDER_FIELDS, 1)},
        ),
    ]
)

# Omits topic_partition, which depends on Spark's hash function.
REPLAYED_MESSAGES = f"""WITH {_ORDER_LINES}
SELECT order_id::TEXT AS msg_key, 'order_created' AS event_type, order_id, {ORDER_VALUES}
FROM order_lines WHERE NOT is_malformed"""

EVENT_ENCODE = f"""
SELECT order_id::TEXT AS msg_key,
    concat(
        '{{"event_type":"order_created","timestamp":"2025-09-01T12:00:00.000000+00:00","order":{{"id":', order_id,
        ',"product_id":', product_id, ',"customer_id":', customer_id, ',"quantity":', quantity,
        ',"unit_price":', unit_price, ',"sold_at":"', strftime(sold_at, '%Y-%m-%dT%H:%M:%S.%fZ'), '"}}}}'
    ) AS msg_value,
    order_id, {ORDER_VALUES}
FROM prod_orders"""

VALIDATE_ENVELOPE = f"""WITH {SCREENED_MESSAGES}
SELECT topic_partition, topic_offset,
    json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
    json_type(doc, '$.event_type') IS NOT DISTINCT FROM 'VARCHAR' AS type_ok,
    json_type(doc, '$.timestamp') IS NOT DISTINCT FROM 'VARCHAR' AS timestamp_ok,
    json_type(doc, '$.order') IS NOT DISTINCT FROM 'OBJECT' AS order_ok,
    type_ok AND timestamp_ok AND order_ok AS is_valid
FROM messages"""

STREAM_INGEST = f"""WITH {SCREENED_MESSAGES}
SELECT topic_partition AS source_partition, topic_offset AS source_offset,
    md5(topic_partition || ':' || topic_offset)::UUID::TEXT AS event_id, event_type, payload,
    {extract_string("doc", "$.order.sold_at")} AS sold_at_text
FROM messages WHERE reason IS NULL"""

STREAM_REJECTS = f"""WITH {SCREENED_MESSAGES}
SELECT topic_partition, topic_offset, msg_key, published_at, reason, coalesce(octet_length(msg_value), 0) AS value_bytes
FROM messages WHERE reason IS NOT NULL"""

STREAM_METRICS = f"""WITH {SCREENED_MESSAGES}
SELECT topic_partition, count(*) AS received, count(*) - count(reason) AS processed, count(reason) AS failed,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM messages GROUP BY topic_partition"""

STREAM_RESUME = f"""WITH {SCREENED_MESSAGES}, positions AS (
    SELECT * FROM consumer_commits WHERE group_id = 'archive'
    QUALIFY row_number() OVER (PARTITION BY topic_partition ORDER BY committed_at DESC, committed_offset DESC) = 1
)
SELECT topic_partition, topic_offset, msg_key, if(reason IS NULL, 'landed', 'rejected') AS outcome,
    if(reason IS NULL, event_type, NULL) AS event_type
FROM messages JOIN positions USING (topic_partition) WHERE topic_offset >= committed_offset"""

_EXTRACTED_EVENTS = f"""WITH {PARSED_EVENTS}, records AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.order') = 'OBJECT' THEN 'envelope'
             WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.order') IS NULL THEN 'flat'
             ELSE 'other' END AS layout,
        CASE layout WHEN 'envelope' THEN doc -> '$.order' WHEN 'flat' THEN doc END AS record
    FROM parsed
)
SELECT *, {extract_order("record", "$")},
    concat_ws(',', if(order_id IS NULL, 'id', NULL), if(product_id IS NULL, 'product_id', NULL),
        if(customer_id IS NULL, 'customer_id', NULL), if(quantity IS NULL, 'quantity', NULL),
        if(unit_price IS NULL, 'unit_price', NULL), if(sold_at IS NULL, 'sold_at', NULL)) AS bad_fields
FROM records"""

PAYLOAD_EXTRACT = f"SELECT event_id, layout, order_id, {ORDER_VALUES}, bad_fields FROM ({_EXTRACTED_EVENTS})"

UNUSABLE_EVENTS = f"""
SELECT event_id, event_type, payload, created_at, source_partition, source_offset,
    CASE layout WHEN 'other' THEN 'no_order' WHEN 'flat' THEN 'no_envelope' ELSE 'bad_fields:' || bad_fields END
        AS reason
FROM ({_EXTRACTED_EVENTS}) WHERE layout <> 'envelope' OR bad_fields <> ''"""

STREAM_MERGE = (
    f"WITH {USABLE_EVENTS} SELECT * FROM prod_orders UNION ALL BY NAME ({NEW_ORDERS})"
)

MERGE_CHANGE_FEED = f"""WITH parsed AS MATERIALIZED (
    SELECT *, {document("payload")} AS doc FROM orders_stream WHERE change_action = 'INSERT'
), {USABLE_CTE}
{NEW_ORDERS}"""

STREAM_UPSERT = f"""WITH {USABLE_EVENTS}, latest AS (
    SELECT order_id, {ORDER_VALUES}, created_at AS ingested_at FROM usable
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL_ORDER_DESC}) = 1
)
SELECT latest.* FROM latest LEFT JOIN prod_orders USING (order_id)
UNION ALL BY NAME SELECT * FROM prod_orders ANTI JOIN latest USING (order_id)"""

STREAM_END_TO_END = f"""WITH {_ORDER_LINES}
SELECT order_id, {ORDER_VALUES} FROM order_lines WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name, line_no) = 1"""

TOPIC_TO_DASHBOARD = f"""WITH {SCREENED_MESSAGES}, parsed AS (SELECT * FROM messages WHERE reason IS NULL), {USABLE_CTE},
inserted AS (
    SELECT order_id, {ORDER_VALUES} FROM usable WHERE order_id NOT IN (SELECT order_id FROM prod_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY topic_offset, topic_partition) = 1
), merged AS (SELECT * FROM inserted UNION ALL BY NAME SELECT * FROM prod_orders)
SELECT (SELECT count(*) FROM messages) AS received, (SELECT count(*) FROM parsed) AS landed,
    (SELECT count(*) FROM usable) AS usable, (SELECT count(*) FROM inserted) AS inserted,
    count(*) AS total_orders, coalesce({REVENUE}, 0) AS total_revenue,
    count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products,
    (SELECT count(*) FROM (SELECT 1 FROM merged GROUP BY order_id HAVING count(*) > 1)) AS duplicate_orders
FROM merged"""
