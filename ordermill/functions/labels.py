"""Column expressions that map named conditions to reason and status labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(default),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    labels = F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
    # Nearly all rows are valid and match nothing, so checking for a match first is much cheaper than concatenating.
    return F.when(reduce(or_, conditions.values()), labels).otherwise("")
