"""Strict parsing of numbers and timestamps from string columns.

Spark's casts are too lenient for amounts and keys (``2.5`` as an integer, ``2024`` as a timestamp), so each function
validates the format first. Malformed or out-of-range input returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from ordermill.schemas import LONG, TEXT, TIME

_NUMBER = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *\z"
_INTEGER = r"^ *[+-]?(?:\d+(?:\.0*)?|\.0+) *\z"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP = rf"^(?!0000)(\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|[+-]{_HOUR_MINUTE})?\z"


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, accepting ``2.0`` but rejecting ``2.5``."""
    return F.when(
        text.rlike(_INTEGER), text.try_cast("decimal(19,0)").try_cast("bigint")
    )


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal, rounding half-up to the scale of ``data_type``."""
    return F.when(text.rlike(_NUMBER), text.try_cast(data_type.simpleString()))


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. Input without an offset is assumed to be UTC."""
    local_time = F.nullif(
        F.regexp_extract(text, _ISO_TIMESTAMP, 1), F.lit("")
    ).try_cast("timestamp_ntz")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    offset = F.when(
        has_offset, F.substring(text, -6, 6).try_cast("interval hour to minute")
    )
    return local_time - F.coalesce(offset, F.expr("INTERVAL '0:0' HOUR TO MINUTE"))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``."""
    if data_type == TEXT:
        return text
    if data_type == LONG:
        return whole_number(text)
    if data_type == TIME:
        return iso_time(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    raise TypeError(f"cannot read text as {data_type.simpleString()}")


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a file field with ``parse_as``, allowing spaces around timestamps as well as numbers."""
    return parse_as(F.trim(text) if data_type == TIME else text, data_type)
