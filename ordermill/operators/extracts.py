"""Cast and clean batch extracts, whose values arrive as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import line_total
from ordermill.functions.parsing import parse_field
from ordermill.operators.frames import with_columns_no_pushdown
from ordermill.operators.keys import last_per_key
from ordermill.schemas import ANALYTICS, EXTRACT, TEXT, TOTAL

EXTRACT_ORDER = ["batch_no", "row_id"]


def cast_extract(extract: DataFrame) -> DataFrame:
    """Cast an extract to the analytics schema, keeping the ``EXTRACT_ORDER`` columns.

    Unparseable or out-of-range values become null. Missing totals are computed; supplied totals are kept even if they
    differ from the computed value.
    """
    string_cols = [field.name for field in EXTRACT if field.dataType == TEXT]
    typed = with_columns_no_pushdown(
        extract,
        {
            name: parse_field(F.col(name), ANALYTICS[name].dataType)
            for name in string_cols
        },
    )
    total = F.coalesce("order_total", line_total().try_cast(TOTAL))
    return typed.withColumns({"order_id": F.col("id"), "order_total": total}).select(
        *ANALYTICS.names, *EXTRACT_ORDER
    )


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest extracted row for each order id, dropping rows with a null id."""
    return last_per_key(
        df.filter(F.isnotnull("order_id")), ["order_id"], EXTRACT_ORDER
    ).select(*ANALYTICS.names)


def clean_extract(extract: DataFrame) -> DataFrame:
    """Cast an extract, filter to positive quantities, then deduplicate to the latest row per order."""
    return get_latest_versions(cast_extract(extract).filter(F.col("quantity") > 0))
