"""Helpers for arrays of text spans: structs whose first fields are ``kind``, ``start`` and ``end``.

Offsets are zero-based and measured in code points. ``end`` is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.corpus import annotate


def with_spans(
    docs: DataFrame,
    column_ddl: str,
    prefilter: str,
    find_spans: Callable[[str], list[tuple]],
    mask: str | None = None,
) -> DataFrame:
    """Add the span column defined by ``column_ddl``, calling ``find_spans`` only on texts that match ``prefilter``.

    If ``mask`` is set, also add ``masked_text``, with each span replaced by the mask. Overlapping or adjacent spans
    are merged into one mask, and null text stays null.
    """

    def annotate_batch(texts: pa.Array) -> list:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, prefilter), texts, None
        ).to_pylist()
        span_lists = [find_spans(text) if text else [] for text in candidates]
        if mask is None:
            return [span_lists]
        return [
            span_lists,
            [
                _mask_spans(text, spans, mask) if spans else None
                for text, spans in zip(candidates, span_lists)
            ],
        ]

    if mask is None:
        return annotate(docs, annotate_batch, column_ddl)
    masked_df = annotate(docs, annotate_batch, f"{column_ddl}, masked_text string")
    return masked_df.withColumn("masked_text", F.coalesce("masked_text", "text"))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for start, end in sorted(span[1:3] for span in spans):
        if start > cursor or not unmasked_parts:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
