"""Apply vectorized functions to corpus text in size-limited Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.arrays import sizes_to_offsets
from ordermill.operators.frames import materialize

# Intermediate arrays use tens of times more memory than the text. Documents are never split, so slices can exceed this.
SLICE_BYTES = 2 * 2**20
# Limits the broadcast to 16 MB of IDs.
_MOST_BROADCAST_IDS = 2_000_000


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def annotate(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    output_ddl: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in ``output_ddl`` to every row. ``batch_fn(texts, *extra_cols)`` returns one array per column.

    Only the text and ``extra_cols`` are sent to Python, and only the new columns are sent back. Spark broadcasts
    ``batch_fn`` along with any model it references, so the model's size must be bounded.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def annotate_batch(*inputs: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(inputs), names=["text", *map(str, range(1, len(inputs)))]
        )
        results = [
            _to_record_batch(batch_fn(*batch_slice.columns), arrow_schema)
            for batch_slice in _iter_batch_slices(batch)
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    annotation_col = F.arrow_udf(annotate_batch, schema)(sanitized_text(), *extra_cols)
    passthrough_cols = [
        _quoted_col(name) for name in docs.columns if name.lower() not in schema.names
    ]
    # Expand the struct with a generator so a downstream filter on the new columns does not re-evaluate the UDF.
    return docs.select(*passthrough_cols, F.inline(F.array(annotation_col)))


def scan(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    output_ddl: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Map each slice of documents to zero or more rows. ``batch_fn(texts, *extra_cols)`` returns one array per column."""
    _limit_arrow_batch_size(docs.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _to_record_batch(batch_fn(*batch_slice.columns), arrow_schema)
                for batch_slice in _iter_batch_slices(batch)
            )
        # Release Arrow memory, as the worker may now sit idle during shuffles that need the executor's memory.
        pa.default_memory_pool().release_unused()

    return docs.select(sanitized_text(), *extra_cols).mapInArrow(
        process_batches, output_ddl
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text for each ``doc_id``. All rows with a null ID are kept.

    Duplicates are detected from the IDs alone. Other rows are shuffled only if there are very many duplicate IDs.
    """
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .where((F.col("count") > 1) & F.isnotnull("doc_id"))
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids, "repeated-ids")
    duplicate_groups = docs.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id")
    retained_df = duplicate_groups.agg(
        F.max_by(F.struct(*map(_quoted_col, docs.columns)), sanitized_text()).alias(
            "row"
        )
    ).select("row.*")
    return retained_df.unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Return documents whose ID is (``left_semi``) or is not (``left_anti``) in ``ids``, which is evaluated twice.

    Up to two million IDs are broadcast to avoid shuffling the text. Larger sets use a shuffle join.
    """
    ids = ids.select("doc_id")
    filtered_df = docs.join(
        F.broadcast(ids) if ids.count() <= _MOST_BROADCAST_IDS else ids, "doc_id", how
    )
    return filtered_df.select(*map(_quoted_col, docs.columns))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at ``SLICE_BYTES``, since Arrow buffers use off-heap executor memory."""
    if spark._jconf.arrowMaxBytesPerBatch() > SLICE_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))


def _iter_batch_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    byte_lengths = pc.binary_length(batch["text"]).to_numpy()
    split_indices = (
        np.flatnonzero(np.diff(sizes_to_offsets(byte_lengths)[:-1] // SLICE_BYTES)) + 1
    )
    for start, end in pairwise([0, *split_indices, len(batch)]):
        batch_slice = batch.slice(start, end - start)
        yield batch_slice.set_column(0, "text", batch_slice["text"].cast(pa.string()))


def _to_record_batch(columns: Sequence, fields: pa.Schema) -> pa.RecordBatch:
    typed_arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, fields, strict=True)
    ]
    return pa.record_batch(typed_arrays, schema=fields)


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")
