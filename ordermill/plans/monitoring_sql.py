"""DuckDB SQL equivalents of the plans in ``ordermill.plans.monitoring``."""

from ordermill.plans.common_sql import (
    ARRIVAL_ORDER,
    ORDER_VALUES,
    PARSED_EVENTS,
    REVENUE,
    USABLE_CTE,
    USABLE_EVENTS,
    document,
    iso_time,
    extract_integer,
)

_JOURNEYS = f"""{PARSED_EVENTS}, journeys AS (
    SELECT order_id, min(created_at) AS created_at, min(ingested_at) AS ingested_at, count(sold_at) > 0 AS is_merged
    FROM (SELECT {extract_integer("doc", "$.order.id")} AS order_id, created_at FROM parsed)
        LEFT JOIN prod_orders USING (order_id)
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL GROUP BY order_id
)"""

THROUGHPUT_PER_MINUTE = """
SELECT date_trunc('minute', moment) AS minute_start, count(*) FILTER (stage = 'topic') AS published,
    count(*) FILTER (stage = 'raw') AS landed, count(*) FILTER (stage = 'prod') AS ingested,
    max(same_second) AS peak_published_per_second
FROM (
    SELECT 'topic' AS stage, published_at AS moment,
        count(*) OVER (PARTITION BY date_trunc('second', published_at)) AS same_second
    FROM topic_messages
    UNION ALL SELECT 'raw', created_at, 0 FROM orders_events
    UNION ALL SELECT 'prod', ingested_at, 0 FROM prod_orders
)
WHERE moment IS NOT NULL GROUP BY minute_start"""

LAYER_LATENCY = f"""WITH {_JOURNEYS}
SELECT hop, created_at::DATE AS landing_date, count(*) AS samples, sum(micros) / 1e6 / count(*) AS avg_seconds,
    max(micros) / 1e6 AS max_seconds
FROM (
    SELECT 'publish_to_raw' AS hop, created_at,
        date_diff('microsecond', {iso_time("(doc ->> '$.timestamp')")}, created_at) AS micros
    FROM parsed
    UNION ALL SELECT 'raw_to_prod', created_at, date_diff('microsecond', created_at, ingested_at) FROM journeys
)
WHERE micros IS NOT NULL GROUP BY ALL"""

BACKLOG_BY_HOUR = f"""WITH {_JOURNEYS}
SELECT date_trunc('hour', moment) AS hour_start, count(*) FILTER (step = 1) AS arrived,
    count(*) FILTER (step = -1) AS merged, (sum(sum(step)) OVER (ORDER BY hour_start))::BIGINT AS waiting
FROM (
    SELECT created_at AS moment, 1 AS step FROM journeys
    UNION ALL SELECT greatest(created_at, ingested_at), -1 FROM journeys WHERE is_merged
)
GROUP BY hour_start"""

LATE_ARRIVALS = f"""
SELECT ingested_at::DATE AS ingest_date,
    CASE WHEN ingested_at < sold_at THEN 'early' WHEN ingested_at < sold_at + INTERVAL 1 HOUR THEN 'hour'
         WHEN ingested_at < sold_at + INTERVAL 1 DAY THEN 'day' WHEN ingested_at < sold_at + INTERVAL 7 DAY THEN 'week'
         WHEN ingested_at < sold_at + INTERVAL 30 DAY THEN 'month' ELSE 'older' END AS lateness,
    count(*) AS order_count, {REVENUE} AS revenue, count(DISTINCT sold_at::DATE) AS sale_dates,
    min(sold_at) AS oldest_sale
FROM prod_orders WHERE ingested_at IS NOT NULL GROUP BY ALL"""

CONSUMER_LAG = """WITH positions AS (
    SELECT * FROM consumer_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic_partition ORDER BY committed_at DESC, committed_offset DESC
    ) = 1
), offered AS (SELECT unnest((SELECT list(DISTINCT group_id) FROM consumer_commits)) AS group_id, * FROM topic_messages)
SELECT group_id, topic_partition, committed_offset, max(topic_offset) + 1 AS end_offset,
    sum((topic_offset >= committed_offset)::INT)::BIGINT AS lag_messages,
    min(published_at) FILTER (topic_offset >= committed_offset) AS oldest_waiting
FROM offered LEFT JOIN positions USING (group_id, topic_partition) GROUP BY 1, 2, 3"""

LATEST_TASK_RUN = """
SELECT task_name, state AS task_state, scheduled_time AS last_scheduled, completed_time AS last_completed,
    error_message, if(state = 'SUCCEEDED', 'PASS', 'FAIL') AS status, count(*) OVER task AS runs,
    count(*) FILTER (state = 'FAILED') OVER task AS failed_runs,
    avg(date_diff('microsecond', scheduled_time, completed_time)) OVER task / 1e6 AS avg_seconds
FROM task_runs WINDOW task AS (PARTITION BY task_name)
QUALIFY runs = row_number() OVER (
    PARTITION BY task_name ORDER BY scheduled_time, completed_time NULLS LAST, state, error_message NULLS LAST
)"""

TASK_OUTAGES = """WITH runs AS (
    SELECT *, row_number() OVER history AS run_no, lead(scheduled_time) OVER history AS next_time,
        state = 'FAILED' AND lag(state) OVER history IS DISTINCT FROM 'FAILED' AS opens
    FROM task_runs WHERE state IN ('SUCCEEDED', 'FAILED')
    WINDOW history AS (PARTITION BY task_name ORDER BY scheduled_time, completed_time NULLS LAST, state)
), outages AS (
    SELECT task_name, outage_no, min(scheduled_time) AS first_failed, last(next_time ORDER BY run_no) AS recovered_at,
        count(*) AS failed_runs
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY task_name ORDER BY run_no) AS outage_no FROM runs)
    WHERE state = 'FAILED' GROUP BY task_name, outage_no
)
SELECT *, (
    SELECT count(*) FROM orders_events
    WHERE created_at >= first_failed AND created_at < coalesce(recovered_at, TIMESTAMP 'infinity')
) AS events_landed
FROM outages"""

RECONCILE_TOPIC_TO_RAW = """WITH landed AS (
    SELECT source_partition AS topic_partition, source_offset AS topic_offset, count(*) AS times FROM orders_events
    WHERE source_partition IS NOT NULL AND source_offset IS NOT NULL GROUP BY ALL
)
SELECT topic_partition, topic_offset, coalesce(times, 0) AS landings,
    CASE WHEN published_at IS NULL THEN 'expired' WHEN times > 1 THEN 'repeated' WHEN times = 1 THEN NULL
         WHEN topic_offset < max(topic_offset) FILTER (times > 0) OVER (PARTITION BY topic_partition) THEN 'missing'
         ELSE 'pending' END AS status
FROM topic_messages FULL JOIN landed USING (topic_partition, topic_offset) QUALIFY status IS NOT NULL"""

RECONCILE_RAW_TO_PROD = f"""WITH {USABLE_EVENTS}, landed AS (
    SELECT order_id, count(*) AS raw_rows, first(({ORDER_VALUES}) ORDER BY {ARRIVAL_ORDER}) AS expected
    FROM usable GROUP BY order_id
), kept AS (SELECT order_id, list(({ORDER_VALUES})) AS versions FROM prod_orders GROUP BY order_id)
SELECT order_id, raw_rows, coalesce(len(versions), 0) AS prod_rows,
    CASE WHEN versions IS NULL THEN 'missing' WHEN list_contains(versions, expected) THEN 'matches'
         ELSE 'differs' END AS status
FROM landed LEFT JOIN kept USING (order_id)"""

_PER_ORDER = f"""SELECT order_id, list_sort(list(DISTINCT ({ORDER_VALUES})::TEXT)) AS versions,
    min(sold_at) AS first_sold, {REVENUE} AS revenue"""

RECONCILE_BATCH_TO_STREAM = f"""
SELECT coalesce(strftime(least(batch.first_sold, stream.first_sold), '%Y-%m'), 'unknown') AS sale_month,
    CASE WHEN stream.versions IS NULL THEN 'batch_only' WHEN batch.versions IS NULL THEN 'stream_only'
         WHEN batch.versions = stream.versions THEN 'same' ELSE 'different' END AS status,
    count(*) AS order_ids, coalesce(sum(batch.revenue), 0) AS batch_revenue,
    coalesce(sum(stream.revenue), 0) AS stream_revenue
FROM ({_PER_ORDER} FROM orders_analytics WHERE order_id IS NOT NULL GROUP BY order_id) batch
    FULL JOIN ({_PER_ORDER} FROM prod_orders GROUP BY order_id) stream USING (order_id)
GROUP BY ALL"""

IGNORED_CHANGES = f"""WITH parsed AS MATERIALIZED (SELECT *, {document("payload")} AS doc FROM orders_stream), {USABLE_CTE}
SELECT order_id, count(*) FILTER (change_action = 'DELETE' AND NOT is_update) AS deletions,
    count(*) FILTER (change_action = 'INSERT' AND is_update) AS edits,
    count(*) FILTER (change_action = 'INSERT' AND NOT is_update) AS resends
FROM usable SEMI JOIN prod_orders USING (order_id) GROUP BY order_id HAVING deletions + edits + resends > 0"""

ORDER_VERSION_HISTORY = f"""WITH {USABLE_EVENTS}, marked AS (
    SELECT *, row_number() OVER arrival AS event_no,
        ({ORDER_VALUES}) IS DISTINCT FROM lag(({ORDER_VALUES})) OVER arrival AS opens
    FROM usable WHERE created_at IS NOT NULL WINDOW arrival AS (PARTITION BY order_id ORDER BY {ARRIVAL_ORDER})
)
SELECT order_id, version_no, {ORDER_VALUES}, min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to, count(*) AS event_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY event_no) AS version_no FROM marked)
GROUP BY order_id, version_no, {ORDER_VALUES}"""
