"""DuckDB SQL fragments shared by the ``*_sql`` modules for parsing numbers, timestamps, JSON and CSV."""

NOW = "TIMESTAMP '2025-09-01 12:00:00'"
LINE_TOTAL = "CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(38,2))"
REVENUE = f"sum({LINE_TOTAL})"
ORDER_VALUES = "product_id, customer_id, quantity, unit_price, sold_at"
ARRIVAL_ORDER = "created_at NULLS LAST, source_partition NULLS LAST, source_offset NULLS LAST, payload"
ARRIVAL_ORDER_DESC = "created_at DESC NULLS FIRST, source_partition DESC NULLS FIRST, source_offset DESC NULLS FIRST, payload DESC"


def whole(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+(\.0*)?|\.0+) *')
        THEN TRY_CAST(TRY_CAST(trim({text}) AS DECIMAL(38,0)) AS BIGINT) END"""


def amount(text: str, digits: int = 10) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN TRY_CAST(TRY_CAST(trim({text}) AS DECIMAL(38,2)) AS DECIMAL({digits},2)) END"""


def iso_time(text: str) -> str:
    hh_mm = r"([01]\d|2[0-3]):[0-5]\d"
    return rf"""CASE WHEN {text} NOT LIKE '0000%'
        AND regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]{hh_mm}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{hh_mm})?')
        THEN TRY_CAST(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(TRY_CAST(ltrim(nullif(regexp_extract({text}, '[+-]\d\d:\d\d$'), ''), '+') || ':00' AS INTERVAL),
                       INTERVAL 0 SECOND) END"""


def document(text: str) -> str:
    """Return SQL that parses ``text`` as JSON, yielding null if it is invalid.

    Also rejects NaN, trailing commas and duplicate keys, which DuckDB would otherwise accept.
    """
    without_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    json_nodes = f"list_append(json_extract({text}, '$..*'), {text}::JSON)"
    return rf"""CASE
        WHEN NOT json_valid({text}) OR regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN NULL
        WHEN list_bool_and([len(json_keys(part)) = list_unique(json_keys(part)) FOR part IN {json_nodes}])
        THEN {text}::JSON END"""


def extract_string(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN {doc} ->> '{path}' END"
    )


def extract_integer(doc: str, path: str) -> str:
    text = f"({doc} ->> '{path}')"
    return f"""CASE WHEN json_type({doc}, '{path}') <> 'DOUBLE' THEN {whole(text)}
        WHEN TRY_CAST({text} AS DOUBLE) % 1 = 0 THEN TRY_CAST(TRY_CAST({text} AS DOUBLE) AS BIGINT) END"""


def extract_price(doc: str, path: str) -> str:
    text = f"({doc} ->> '{path}')"
    return f"""CASE WHEN json_type({doc}, '{path}') <> 'DOUBLE' THEN {amount(text)}
        ELSE TRY_CAST(TRY_CAST({text} AS DECIMAL(38,2)) AS DECIMAL(10,2)) END"""


def extract_order(doc: str, path: str) -> str:
    """Return SQL that extracts the six typed order columns from the JSON object at ``path``."""
    return f"""{extract_integer(doc, f"{path}.id")} AS order_id,
        {extract_integer(doc, f"{path}.product_id")} AS product_id,
        {extract_integer(doc, f"{path}.customer_id")} AS customer_id,
        {extract_integer(doc, f"{path}.quantity")} AS quantity,
        {extract_price(doc, f"{path}.unit_price")} AS unit_price,
        {iso_time(f"({doc} ->> '{path}.sold_at')")} AS sold_at"""


def csv_fields(entity: str) -> str:
    """Return SQL that splits an entity's CSV lines into a list ``f`` of unquoted fields, skipping headers and empty lines."""
    leading_spaces = " *" if entity == "orders" else ""
    quoted_content = '(?:[^"]|"")*'
    return f"""SELECT *, [
            nullif(CASE WHEN regexp_full_match(part, ',{leading_spaces}"{quoted_content}" *')
                THEN replace(trim(part[2:], ' ')[2:-2], '""', '"') ELSE part[2:] END, '')
            FOR part IN regexp_extract_all(',' || line_text, ',(?:{leading_spaces}"{quoted_content}"?)?[^,]*')
        ] AS f
        FROM csv_lines WHERE entity = '{entity}' AND line_no <> 1 AND line_text <> ''"""


IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in ["order_id", *ORDER_VALUES.split(", ")]
)

# Each constant below defines one or more CTEs for use in a WITH clause.
PARSED_EVENTS = f"parsed AS MATERIALIZED (SELECT *, {document('payload')} AS doc FROM orders_events)"
USABLE_CTE = f"usable AS (SELECT * FROM (SELECT *, {extract_order('doc', '$.order')} FROM parsed) WHERE {IS_COMPLETE})"
USABLE_EVENTS = f"{PARSED_EVENTS}, {USABLE_CTE}"
FLAGGED_EVENTS = f"""{PARSED_EVENTS}, flagged AS (
    SELECT *,
        coalesce(json_type(doc, '$.order.id'), 'NULL') = 'NULL' AS null_order_id,
        coalesce(json_type(doc, '$.order.product_id'), 'NULL') = 'NULL' AS null_product_id,
        coalesce({extract_price("doc", "$.order.unit_price")} < 0, false) AS negative_price
    FROM parsed
)"""
