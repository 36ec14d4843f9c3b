"""Strict JSON parsing on top of Spark's variant type.

``with_document`` parses a string column once into the ``document`` column, which the other functions read.
Paths use dot notation, such as ``order.id``, and the empty path refers to the document root. Keys match exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ordermill.functions.parsing import parse_as
from ordermill.operators.frames import with_columns_no_pushdown, repartition_if_small

# SQL lambda that converts a JSON number from scientific to plain notation by shifting the decimal point within the
# zero-padded digits. Shifting more than 40 places past the first digit would make no difference to any column type.
_EXPAND_EXPONENT_SQL = r"""number -> transform(
    array(named_struct(
        'digits', ltrim('0', replace(regexp_extract(number, r'[\d.]+', 0), '.')),
        'shift', nvl(try_cast(regexp_extract(number, '[eE](.*)') AS double), 0)
            - length(regexp_extract(number, r'\.(\d+)'))
    )),
    parts -> regexp_extract(number, '^-?', 0) || overlay(
        repeat('0', 40) || parts.digits || repeat('0', 40),
        '.',
        41 + int(greatest(-40, least(40, length(parts.digits) + parts.shift))),
        0
    )
)[0]"""


def with_document(df: DataFrame, json_text: Column) -> DataFrame:
    """Add ``document``, which is null unless the text is exactly one valid JSON value.

    Spark's parser ignores trailing content after the first value, so the text is parsed as ``[text, checksum]``.
    The checksum is the second element only if there is no trailing content.
    """
    text_df = repartition_if_small(df).withColumn("_text", json_text)
    parsed = text_df.selectExpr(
        "*", "try_parse_json(concat('[', _text, ',', xxhash64(_text), ']')) AS _wrapped"
    )
    document = F.expr(
        "IF(try_variant_get(_wrapped, '$[1]', 'bigint') = xxhash64(_text), _wrapped, NULL)"
    )
    return with_columns_no_pushdown(parsed, {"document": document}).drop(
        "_text", "_wrapped"
    )


def get_field(path: str, data_type: str = "variant") -> Column:
    """Return a field cast to ``data_type``. As a variant, it is SQL null only if absent; JSON null is a value."""
    return F.try_variant_get("document", f"$[0].{path}" if path else "$[0]", data_type)


def get_fields(path: str, names: list[str]) -> Column:
    """Return an object's named fields as a struct of variants, or null if there is no object at ``path``."""
    return get_field(path, f"struct<{', '.join(f'{name}: variant' for name in names)}>")


def is_object(path: str = "") -> Column:
    return get_fields(path, []).isNotNull()


def is_string(path: str) -> Column:
    return F.schema_of_variant(get_field(path)).eqNullSafe("STRING")


def is_missing(path: str) -> Column:
    """Check whether a field is absent or JSON null."""
    return F.coalesce(F.schema_of_variant(get_field(path)), F.lit("VOID")) == "VOID"


def get_string(path: str) -> Column:
    """Return a field's value if it is a JSON string, otherwise null."""
    return F.when(is_string(path), get_field(path, "string"))


def with_exact_json_text(
    df: DataFrame, json_col: str, fields: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Add each field's JSON text. ``fields`` maps output column names to a variant and its path in ``json_col``.

    Variants store numbers with an exponent or more than 38 digits as doubles. To avoid losing precision, these are
    re-extracted from the raw JSON and written in plain decimal notation.
    """
    variants, paths = zip(*fields.values())
    is_double = F.array(
        *[F.schema_of_variant(variant) == "DOUBLE" for variant in variants]
    )
    json_texts = F.array(*map(F.to_json, variants))
    serialized = with_columns_no_pushdown(
        df, {"_texts": json_texts, "_is_double": is_double, "_paths": F.array(*paths)}
    )
    # Only the rare documents with a double among these fields are reparsed.
    exact_texts = F.expr(
        f"""CASE WHEN array_contains(_is_double, true) THEN transform(_texts, (json, place) -> IF(
            _is_double[place],
            transform(array(get_json_object({_quote_numbers_sql(json_col)}, '$.' || _paths[place])), {_EXPAND_EXPONENT_SQL})[0],
            json
        )) ELSE _texts END"""
    )
    exact_df = with_columns_no_pushdown(serialized, {"_texts": exact_texts})
    columns = {name: F.col("_texts")[index] for index, name in enumerate(fields)}
    return exact_df.withColumns(columns).drop("_texts", "_is_double", "_paths")


def parse_json_value(json_text: Column, data_type: DataType) -> Column:
    """Parse ``with_exact_json_text`` output as a number (quoted or not) or ISO timestamp; otherwise return null."""
    return parse_as(F.replace(json_text, F.lit('"'), F.lit("")), data_type)


def with_typed_field(
    df: DataFrame, json_col: str, output_col: str, path: str, data_type: DataType
) -> DataFrame:
    """Add one field of the document parsed from ``json_col`` as a column, converted with ``parse_json_value``."""
    text_df = with_exact_json_text(
        df, json_col, {output_col: (get_field(path), F.lit(path))}
    )
    return with_columns_no_pushdown(
        text_df, {output_col: parse_json_value(F.col(output_col), data_type)}
    )


def _quote_numbers_sql(json_col: str) -> str:
    """Build a SQL expression that quotes every number outside string literals in a JSON document."""
    return rf"""regexp_replace({json_col}, r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)', '$1"$2"')"""
