"""DuckDB SQL equivalents of the plans in ``ordermill.plans.sales``."""

from ordermill.plans.common_sql import LINE_TOTAL, NOW, REVENUE

_NEWEST_FIRST = "sold_at DESC, order_id, product_id, customer_id, quantity, unit_price"
_PRODUCTS = "(SELECT product_id, product_name, category FROM inventory)"

KPIS = f"""
SELECT *, format('{{:,}}', total_orders) AS orders_label,
    concat('$', if(total_revenue < 0, '-', ''), format('{{:,}}', trunc(abs(coalesce(total_revenue, 0)))::HUGEINT),
        right(coalesce(total_revenue, 0)::TEXT, 3)) AS revenue_label
FROM (
    SELECT count(*) AS total_orders, {REVENUE} AS total_revenue, count(DISTINCT customer_id) AS unique_customers,
        count(DISTINCT product_id) AS unique_products, avg(quantity) AS avg_quantity
    FROM prod_orders
)"""

KPIS_24H = f"""
SELECT count(*) AS total_orders, coalesce({REVENUE}, 0) AS total_revenue,
    count(*) FILTER (sold_at >= {NOW} - INTERVAL 24 HOUR) AS orders_24h
FROM prod_orders"""

PRODUCT_SALES = f"""
SELECT product_id, product_name, category, sum(quantity)::BIGINT AS total_quantity, {REVENUE} AS total_revenue,
    count(*) AS order_count
FROM prod_orders JOIN {_PRODUCTS} USING (product_id) GROUP BY ALL"""

TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_id) AS position, *
FROM ({PRODUCT_SALES}) QUALIFY position <= 5"""

TOP_PRODUCTS_BY_VOLUME = f"""
SELECT row_number() OVER (ORDER BY total_quantity DESC, product_id) AS position, *
FROM ({PRODUCT_SALES}) QUALIFY position <= 5"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT sale_month, category,
    row_number() OVER (PARTITION BY sale_month, category ORDER BY revenue DESC, product_id) AS position,
    product_id, product_name, revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY sale_month, category), 0)::DOUBLE AS revenue_share
FROM (
    SELECT date_trunc('month', sold_at)::DATE AS sale_month, coalesce(category, 'unknown') AS category, product_id,
        product_name, {REVENUE} AS revenue
    FROM prod_orders JOIN {_PRODUCTS} USING (product_id) GROUP BY ALL
)
QUALIFY position <= 5"""

JOIN_STAR = f"""
SELECT order_id, customer_id, name AS customer_name, city, channel, product_id, product_name, category, quantity,
    unit_price, sold_at, {LINE_TOTAL} AS total_amount
FROM prod_orders JOIN customers USING (customer_id) JOIN {_PRODUCTS} USING (product_id)"""

RECENT_ORDERS = f"""
SELECT row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS position, * EXCLUDE (city, channel, category)
FROM ({JOIN_STAR}) WHERE sold_at >= {NOW} - INTERVAL 24 HOUR QUALIFY position <= 20"""

LATEST_ORDERS_NAMED = f"""
SELECT row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS position, order_id, customer_name, product_name, quantity,
    unit_price, sold_at
FROM ({JOIN_STAR}) QUALIFY position <= 20"""

SORTED_ORDERS = f"""
SELECT row_number() OVER (ORDER BY {_NEWEST_FIRST}, ingested_at NULLS LAST) AS position, * FROM prod_orders"""

LATEST_ORDERS = f"{SORTED_ORDERS} QUALIFY position <= 10"

DAILY_ORDERS = f"""
SELECT sold_at::DATE AS order_date, count(*) AS order_count, {REVENUE} AS daily_revenue
FROM prod_orders WHERE order_date >= ({NOW})::DATE - 7 GROUP BY order_date"""

CATEGORY_CHANNEL_REVENUE = f"""
SELECT ['both', 'category', 'channel', 'total'][grouping(shelf, outlet) + 1] AS level,
    coalesce(shelf, 'ALL') AS category, coalesce(outlet, 'ALL') AS channel, count(*) AS order_count,
    {REVENUE} AS revenue, count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM (
    SELECT prod_orders.*, coalesce(category, 'unknown') AS shelf, coalesce(channel, 'unknown') AS outlet
    FROM prod_orders LEFT JOIN customers USING (customer_id) LEFT JOIN {_PRODUCTS} USING (product_id)
)
GROUP BY CUBE (shelf, outlet) HAVING count(*) > 0"""

CUSTOMER_VALUE = f"""
SELECT customer_id, count(order_id) AS order_count, coalesce({REVENUE}, 0) AS revenue,
    count(DISTINCT product_id) AS unique_products, min(sold_at) AS first_sold_at, max(sold_at) AS last_sold_at,
    ({NOW})::DATE - max(sold_at)::DATE AS days_since_last,
    rank() OVER (ORDER BY coalesce({REVENUE}, 0) DESC) AS revenue_rank
FROM customers LEFT JOIN prod_orders USING (customer_id) GROUP BY customer_id"""

STOCK_COVER = f"""
SELECT product_id, stock_quantity,
    coalesce(sum(quantity) FILTER (sold_at >= {NOW} - INTERVAL 30 DAY), 0)::BIGINT AS units_30d,
    CASE WHEN stock_quantity IS NULL THEN 'unknown' WHEN stock_quantity <= 0 THEN 'out'
         WHEN units_30d <= 0 THEN 'idle' ELSE 'selling' END AS status,
    CASE status WHEN 'selling' THEN 30 * stock_quantity::DOUBLE / units_30d WHEN 'out' THEN 0 END AS days_of_cover
FROM inventory LEFT JOIN prod_orders USING (product_id) GROUP BY product_id, stock_quantity"""

REVENUE_TREND = f"""WITH calendar AS (
    SELECT unnest(generate_series(min(sold_at)::DATE, max(sold_at)::DATE, INTERVAL 1 DAY))::DATE AS order_date
    FROM prod_orders
), curve AS (
    SELECT order_date, count(order_id) AS order_count, coalesce({REVENUE}, 0) AS revenue
    FROM calendar LEFT JOIN prod_orders ON sold_at::DATE = order_date GROUP BY order_date
)
SELECT *, sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER by_date AS revenue_to_date,
    (revenue - lag(revenue, 7) OVER by_date)::DOUBLE / nullif(lag(revenue, 7) OVER by_date, 0)::DOUBLE AS week_change
FROM curve WINDOW by_date AS (ORDER BY order_date)"""

DASHBOARD_SNAPSHOT = f"""
SELECT panel, position, order_id, product_id, product_name, customer_name, sold_at, order_date, quantity, order_count,
    revenue, unique_customers, unique_products
FROM (
    SELECT 'kpis' AS panel, 1 AS position, total_orders AS order_count, total_revenue AS revenue, * FROM ({KPIS})
    UNION ALL BY NAME
    SELECT 'top_products' AS panel, total_quantity AS quantity, total_revenue AS revenue, * FROM ({TOP_PRODUCTS})
    UNION ALL BY NAME
    SELECT 'recent_orders' AS panel, row_number() OVER (ORDER BY {_NEWEST_FIRST}) AS position,
        total_amount AS revenue, *
    FROM ({JOIN_STAR}) WHERE sold_at >= {NOW} - INTERVAL 7 DAY QUALIFY position <= 20
    UNION ALL BY NAME
    SELECT 'daily_orders' AS panel, row_number() OVER (ORDER BY order_date) AS position, daily_revenue AS revenue, *
    FROM ({DAILY_ORDERS})
)"""

ONLINE_SALES_BY_CITY = f"""
SELECT coalesce(city, 'unknown') AS city, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
    {REVENUE} AS revenue
FROM prod_orders JOIN customers USING (customer_id)
WHERE channel = 'online' AND sold_at >= TIMESTAMP '2025-01-01' GROUP BY 1"""
