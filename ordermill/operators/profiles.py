"""Table profiling: size, time span, row previews and payload schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.functions.times import seconds_between, timestamp_literal
from ordermill.operators import documents
from ordermill.operators.frames import materialize, combine_single_rows
from ordermill.operators.ordering import Ordering, top_rows

# Maps each JSON type to its variant schema prefix; any other prefix is treated as a number.
_JSON_TYPES = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "boolean": "BOOLEAN",
    "null": "VOID",
}

# The recursion limit covers the deepest nesting Spark's JSON parser accepts. LIMIT ALL removes the CTE's row limit.
_RECURSIVE_FIELDS_SQL = """
WITH RECURSIVE members (path, content, events, first_seen, last_seen) MAX RECURSION LEVEL 1001 AS (
    SELECT key, value, events, first_seen, last_seen
    FROM {shapes}, LATERAL variant_explode(parse_json(example))
    UNION ALL
    SELECT concat(path, '.', key), value, events, first_seen, last_seen
    FROM members, LATERAL variant_explode(content)
    WHERE key IS NOT NULL
)
SELECT path, schema_of_variant(content) AS shape, events, first_seen, last_seen FROM members LIMIT ALL
"""


def time_span(df: DataFrame, time_column: str, as_of: datetime) -> DataFrame:
    """Return one row with the record count, the earliest and latest timestamps, and the age of the latest record."""
    span = df.agg(
        F.count("*").alias("record_count"),
        F.min(time_column).alias("earliest_record"),
        F.max(time_column).alias("latest_record"),
    )
    return span.withColumn(
        "age_seconds",
        seconds_between(F.col("latest_record"), timestamp_literal(as_of)).cast(
            "double"
        ),
    )


def storage_size(df: DataFrame, path: str) -> DataFrame:
    """Return one row with the row count, file count and byte size of the table at ``path``. No column is decoded."""
    files = df.sparkSession.read.load(
        path, format="binaryFile", recursiveFileLookup=True
    )
    return combine_single_rows(
        df.agg(F.count("*").alias("row_count")),
        files.agg(
            F.count("*").alias("file_count"),
            F.zeroifnull(F.sum("length")).alias("size_bytes"),
        ),
    )


def preview(df: DataFrame, order_by: Ordering, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows, each with the table's total ``row_count``."""
    return top_rows(df, order_by, limit).withColumn(
        "row_count", df.agg(F.count("*")).scalar()
    )


def profile_payload_fields(events: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last seen times for each field path and JSON type in object payloads.

    Payloads with the same schema have the same fields, so events are counted per schema and only one example of each
    schema is flattened.
    """
    parsed = documents.with_document(events, F.col("payload")).filter(
        documents.is_object()
    )
    schemas = parsed.groupBy(
        F.schema_of_variant(documents.get_field("")).alias("shape")
    ).agg(
        F.first("payload").alias("example"),
        F.count("*").alias("events"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    fields = events.sparkSession.sql(
        _RECURSIVE_FIELDS_SQL, shapes=materialize(schemas.drop("shape"), "shapes")
    )
    json_type = first_matching_label(
        {
            name: F.col("shape").startswith(prefix)
            for name, prefix in _JSON_TYPES.items()
        },
        "number",
    )
    return fields.groupBy("path", json_type.alias("json_type")).agg(
        F.sum("events").alias("occurrences"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
