"""Apply the column defaults and constraints declared in ``ordermill.schemas``."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ordermill.functions.labels import all_matching_labels
from ordermill.functions.times import timestamp_literal
from ordermill.operators.frames import materialize_unless_small
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.keys import find_duplicate_keys
from ordermill.schemas import NOW


def default_value(field: StructField, now: datetime) -> Column:
    """Return the field's declared default, or null if it has none."""
    default = field.metadata.get("default")
    return (
        timestamp_literal(now)
        if default == NOW
        else F.lit(default).cast(field.dataType)
    )


def apply_defaults(df: DataFrame, schema: StructType, now: datetime) -> DataFrame:
    """Select the schema's columns, filling missing columns with their defaults. Explicit nulls are preserved."""
    input_cols = set(df.columns)
    return df.select(
        *[
            (
                field.name
                if field.name in input_cols
                else default_value(field, now).alias(field.name)
            )
            for field in schema
        ]
    )


def column_violations(schema: StructType) -> dict[str, Column]:
    """Map each constrained column to a condition that detects NOT NULL or maximum length violations."""
    violations = {}
    for field in schema:
        conditions = [] if field.nullable else [F.isnull(field.name)]
        if "max_length" in field.metadata:
            conditions.append(F.length(field.name) > field.metadata["max_length"])
        if conditions:
            violations[field.name] = reduce(or_, conditions)
    return violations


def with_violations(df: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Add ``violations``: invalid columns, then ``duplicate_key`` on all rows sharing a key; empty for valid rows."""
    duplicates = materialize_unless_small(
        find_duplicate_keys(df, key), "repeated-keys"
    ).withColumn("is_repeated", F.lit(True))
    violations = all_matching_labels(
        {**column_violations(schema), "duplicate_key": F.col("is_repeated")}
    )
    return skew_aware_join(df, duplicates, key, "left").select(
        *df.columns, violations.alias("violations")
    )
