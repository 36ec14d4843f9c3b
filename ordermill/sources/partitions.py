"""Strategies for partitioning a table's files by column value."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import to_naive_utc

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ID_BITS = (22, 28, 36, 44, 52, 56, 60)
# Allow up to _FEW_RANGES id ranges, or more if they average at least _ROWS_PER_RANGE rows each.
_FEW_RANGES, _ROWS_PER_RANGE = 20, 250_000


@dataclass(frozen=True)
class PartitionLevel:
    """One level of partition directories, named ``<name>=<number>``.

    ``number`` is a SQL expression for the partition value and must be monotonically non-decreasing in ``column``.
    """

    name: str
    column: str
    number: str
    time_format: str | None = None
    is_fitted: bool = False

    def folder(self) -> Column:
        """Return an expression for each row's partition directory name."""
        return F.concat(
            F.lit(f"{self.name}="),
            F.coalesce(F.expr(self.number).cast("string"), F.lit(_NULL_PARTITION)),
        )

    def number_at(self, timestamp: datetime) -> int:
        """Return the partition value for a timestamp. Applies only to time-based levels."""
        return int(to_naive_utc(timestamp).strftime(self.time_format))

    def number_in(self, path: str) -> int | None:
        """Parse this level's partition value from a path. Return None for the null partition or a missing level."""
        value = path.rpartition(f"/{self.name}=")[2].partition("/")[0]
        return int(value) if value.lstrip("-").isdigit() else None


def by_day(column: str) -> PartitionLevel:
    return PartitionLevel(
        f"{column}_day",
        column,
        f"year({column}) * 10000 + month({column}) * 100 + day({column})",
        "%Y%m%d",
    )


def by_month(column: str) -> PartitionLevel:
    return PartitionLevel(
        f"{column}_month", column, f"year({column}) * 100 + month({column})", "%Y%m"
    )


def by_range(column: str, bits: int) -> PartitionLevel:
    """Partition by fixed-width ranges of 2 ** ``bits`` values."""
    return PartitionLevel(f"{column}_range", column, f"shiftright({column}, {bits})")


def by_id(column: str) -> PartitionLevel:
    """Partition by id ranges, sized by ``choose_id_bits`` for each new table version. Must be the first level."""
    return replace(by_range(column, _ID_BITS[0]), is_fitted=True)


def choose_id_bits(df: DataFrame, column: str) -> int:
    """Return the smallest id range width, in bits, that avoids creating many small partitions.

    Sequential ids get ranges of about four million values; random ids get much wider ones.
    """
    range_count_exprs = [
        F.approx_count_distinct(F.shiftright(column, bits), 0.2) for bits in _ID_BITS
    ]
    id_count, *range_counts = df.agg(F.count(column), *range_count_exprs).first()
    max_ranges = max(1, min(id_count // 2, _FEW_RANGES), id_count // _ROWS_PER_RANGE)
    return next(
        (
            bits
            for bits, range_count in zip(_ID_BITS, range_counts)
            if range_count <= max_ranges
        ),
        63,
    )
