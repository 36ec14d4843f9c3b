"""DuckDB SQL equivalents of the plans in ``ordermill.plans.loads``."""

from ordermill.plans.common_sql import (
    ARRIVAL_ORDER,
    IS_COMPLETE,
    LINE_TOTAL,
    NOW,
    ORDER_VALUES,
    PARSED_EVENTS,
    REVENUE,
    amount,
    csv_fields,
    iso_time,
    extract_order,
    whole,
)

_ANALYTICS_COLUMNS = (
    "order_id, customer_id, product_id, quantity, unit_price, order_total, sold_at"
)
_TYPED_EXTRACT = f"""typed AS (
    SELECT * REPLACE (coalesce(order_total, TRY_CAST({LINE_TOTAL} AS DECIMAL(12,2))) AS order_total)
    FROM (
        SELECT batch_no, row_id, id AS order_id, customer_id, product_id, {whole("quantity")} AS quantity,
            {amount("unit_price")} AS unit_price, {amount("order_total", 12)} AS order_total,
            {iso_time("trim(sold_at, ' ')")} AS sold_at
        FROM orders_extract
    )
)"""
_IS_LAST_EXTRACTED = (
    "row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC, row_id DESC) = 1"
)

CLEAN_ORDERS = f"""WITH {_TYPED_EXTRACT}
SELECT {_ANALYTICS_COLUMNS} FROM typed WHERE order_id IS NOT NULL AND quantity > 0 QUALIFY {_IS_LAST_EXTRACTED}"""

# Excludes unit_price, which is randomly generated for unknown products.
LIST_PRICES = """
SELECT row_id, id AS order_id, product_id, inventory.unit_price AS list_price,
    if(list_price IS NULL, 'fallback', 'inventory') AS price_source
FROM orders_extract LEFT JOIN inventory USING (product_id)"""

BATCH_LOAD = f"""WITH {_TYPED_EXTRACT}, latest AS (
    SELECT {_ANALYTICS_COLUMNS} FROM typed WHERE order_id IS NOT NULL QUALIFY {_IS_LAST_EXTRACTED}
)
SELECT latest.* FROM latest LEFT JOIN orders_analytics USING (order_id)
UNION ALL BY NAME SELECT * FROM orders_analytics ANTI JOIN latest USING (order_id)"""

APPEND_SALES_FACT = f"WITH {_TYPED_EXTRACT} SELECT {_ANALYTICS_COLUMNS}, {NOW} AS _ingested_at FROM typed"

LOAD_CUSTOMERS_CSV = f"""WITH latest AS (
    SELECT {whole("f[1]")} AS customer_id, f FROM ({csv_fields("customers")})
    WHERE len(f) = 5 AND customer_id IS NOT NULL AND length(f[2]) <= 255 AND length(f[3]) <= 255
        AND coalesce(length(f[4]), 0) <= 255 AND coalesce(length(f[5]), 0) <= 50
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT latest.customer_id, f[2] AS name, f[3] AS email, f[4] AS city, f[5] AS channel,
    if(known.customer_id IS NULL, {NOW}, created_at) AS created_at, {NOW} AS updated_at
FROM latest LEFT JOIN customers known ON known.customer_id = latest.customer_id
UNION ALL BY NAME SELECT * FROM customers ANTI JOIN latest USING (customer_id)"""

LOAD_INVENTORY_CSV = f"""WITH latest AS (
    SELECT {whole("f[1]")} AS product_id, {amount("f[4]")} AS price, {whole("f[5]")} AS stock, f
    FROM ({csv_fields("inventory")})
    WHERE len(f) IN (4, 5) AND product_id IS NOT NULL AND length(f[2]) <= 255 AND coalesce(length(f[3]), 0) <= 100
        AND price IS NOT NULL AND (f[5] IS NULL OR stock IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT latest.product_id, f[2] AS product_name, f[3] AS category, price AS unit_price,
    CASE WHEN len(f) = 5 THEN stock WHEN known.product_id IS NULL THEN 0 ELSE stock_quantity END AS stock_quantity,
    if(known.product_id IS NULL, {NOW}, created_at) AS created_at, {NOW} AS updated_at
FROM latest LEFT JOIN inventory known ON known.product_id = latest.product_id
UNION ALL BY NAME SELECT * FROM inventory ANTI JOIN latest USING (product_id)"""

CHECK_CONSTRAINTS = f"""
SELECT {_ANALYTICS_COLUMNS},
    concat_ws(',', if(order_id IS NULL, 'order_id', NULL), if(product_id IS NULL, 'product_id', NULL),
        if(customer_id IS NULL, 'customer_id', NULL), if(quantity IS NULL, 'quantity', NULL),
        if(unit_price IS NULL, 'unit_price', NULL), if(sold_at IS NULL, 'sold_at', NULL),
        if(count(order_id) OVER (PARTITION BY order_id) > 1, 'duplicate_key', NULL)) AS violations
FROM orders_analytics QUALIFY violations <> ''"""

WAREHOUSE_SETUP = """
SELECT 'raw' AS layer, 'orders_events' AS table_name,
    'event_id,event_type,payload,created_at,source_partition,source_offset' AS column_names, count(*) AS row_count
FROM orders_events
UNION ALL SELECT 'prod', 'customers', 'customer_id,name,email,city,channel,created_at,updated_at', count(*)
FROM customers
UNION ALL SELECT 'prod', 'inventory',
    'product_id,product_name,category,unit_price,stock_quantity,created_at,updated_at', count(*)
FROM inventory
UNION ALL SELECT 'prod', 'orders', 'order_id,product_id,customer_id,quantity,unit_price,sold_at,ingested_at', count(*)
FROM prod_orders
UNION ALL SELECT 'prod', 'sales',
    'order_id,customer_id,product_id,quantity,unit_price,order_total,sold_at,_ingested_at', 0"""

CSV_EXPORT = """
SELECT order_id AS id, product_id, customer_id, quantity, unit_price,
    strftime(sold_at, '%Y-%m-%dT%H:%M:%S.%fZ') AS sold_at
FROM prod_orders"""

REPAIR_DUPLICATE_ORDERS = """
SELECT *, count(*) OVER (PARTITION BY order_id) - 1 AS removed_rows FROM prod_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY ingested_at NULLS LAST, sold_at, product_id, customer_id, quantity, unit_price
) = 1"""

REBUILD_ORDERS_FROM_RAW = f"""WITH {PARSED_EVENTS}, records AS (
    SELECT *, if(json_type(doc, '$.order') IS NULL, 'flat', 'envelope') AS layout,
        if(layout = 'flat', doc, doc -> '$.order') AS record
    FROM parsed
)
SELECT order_id, {ORDER_VALUES}, created_at AS ingested_at, layout
FROM (SELECT *, {extract_order("record", "$")} FROM records) WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {ARRIVAL_ORDER}) = 1"""

COMPACT_RAW_EVENTS = f"""
SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM orders_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL_ORDER}, event_type) = 1"""

REFRESH_DAILY_REVENUE = f"""
SELECT sold_at::DATE AS order_date, count(*) AS order_count, {REVENUE} AS daily_revenue,
    count(*) FILTER (is_new) AS added_orders, coalesce({REVENUE} FILTER (is_new), 0) AS added_revenue
FROM (SELECT *, ingested_at >= {NOW} - INTERVAL 1 DAY AS is_new FROM prod_orders) GROUP BY order_date"""
