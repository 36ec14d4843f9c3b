"""Parse the lines of incoming CSV files into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.labels import all_matching_labels
from ordermill.functions.parsing import parse_field
from ordermill.operators.constraints import column_violations
from ordermill.operators.frames import with_columns_no_pushdown, repartition_if_small
from ordermill.schemas import TEXT

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_OPTIONS = {"escape": '"'}
LINE_ORDER = ["file_name", "line_no"]
_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into the schema's columns, skipping headers and empty lines. Malformed lines get a ``reason``.

    Empty fields become null. An unparseable field becomes null and marks the line as malformed; so does a wrong field
    count, which nulls every field. The last field may be omitted if it has a default, which sets ``is_short``.
    """
    data_lines = repartition_if_small(
        lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    )
    # Spaces before an opening quote are significant in strings, but are only padding for numbers and timestamps.
    padding = "" if any(field.dataType == TEXT for field in schema) else " *+"
    field_pattern = f',((?:{padding}"{_QUOTED_TEXT}"?)?+[^,]*+)'
    split = with_columns_no_pushdown(
        data_lines,
        {
            "fields": F.regexp_extract_all(
                F.concat(F.lit(","), "line_text"), F.lit(field_pattern)
            )
        },
    )
    num_missing = len(schema) - F.size("fields")
    is_short = (num_missing == 1) & F.lit("default" in schema.fields[-1].metadata)
    raw_values = [
        _unquote(F.get("fields", index), padding).alias(name)
        for index, name in enumerate(schema.names)
    ]
    split = with_columns_no_pushdown(
        split,
        {
            "fields": F.when((num_missing == 0) | is_short, F.struct(*raw_values)),
            "is_short": is_short,
        },
    )

    values, parse_errors = {}, {}
    for field in schema:
        raw_value = F.col(f"fields.{field.name}")
        if field.dataType != TEXT:
            # In a nullable column, only a completely empty field is a valid null, as it would overwrite a stored value.
            has_value = (
                raw_value.isNotNull() if field.nullable else F.trim(raw_value) != ""
            )
            parse_errors[field.name] = F.isnull(field.name) & has_value
        values[field.name] = parse_field(raw_value, field.dataType)
    reason = F.when(F.isnull("fields"), "field_count").otherwise(
        _format_reason("unreadable", all_matching_labels(parse_errors))
    )
    return with_columns_no_pushdown(split, values).select(
        *lines.columns, *schema.names, "is_short", reason.alias("reason")
    )


def enforce_constraints(records: DataFrame, schema: StructType) -> DataFrame:
    """Set ``reason`` on well-formed records that violate a NOT NULL or maximum length constraint."""
    violations = _format_reason(
        "constraint", all_matching_labels(column_violations(schema))
    )
    return records.withColumn("reason", F.coalesce("reason", violations))


def _unquote(field: Column, padding: str) -> Column:
    """Unquote a CSV field, returning null if it is empty. Fields not fully enclosed in quotes are left unchanged."""
    quoted_pattern = f'^{padding}"({_QUOTED_TEXT})" *\\z'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    text = F.when(
        field.contains('"') & field.rlike(quoted_pattern), unescaped
    ).otherwise(field)
    return F.when(text != "", text)


def _format_reason(error_type: str, column_names: Column) -> Column:
    return F.when(column_names != "", F.concat(F.lit(f"{error_type}:"), column_names))
