"""Deduplicate order events deterministically, regardless of batch boundaries and processing order."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.events import payload_hash
from ordermill.operators.frames import persisted, scratch, union_by_name
from ordermill.operators.joins import skew_aware_join
from ordermill.operators.keys import first_per_key, last_per_key, nulls_last_sort_fields
from ordermill.sources.parquet import Source
from ordermill.sources.table import Table


def find_existing_orders(table: Table, orders_df: DataFrame) -> DataFrame:
    """Return the table's rows, including hidden columns, whose ``order_id`` appears in ``orders_df``."""
    ids_df = orders_df.select("order_id")
    return skew_aware_join(
        table.read_near(ids_df, "order_id", hidden=True),
        ids_df.distinct(),
        "order_id",
        "left_semi",
    )


@contextmanager
def counting_events(
    arrived: DataFrame,
    stored: DataFrame,
    events: Source,
    order: list[str],
    latest: bool,
) -> Iterator[DataFrame]:
    """Yield each order's first or ``latest`` row across a batch and the ``stored`` rows with their ``ARRIVAL`` fields.

    ``is_new`` flags rows from the batch, and ``is_known`` flags orders that already have a stored row. A stored row
    with no source event sorts before all events. Payloads are neither stored nor shuffled: they are read from
    ``events`` as a tie-breaker only when distinct events for an order share a timestamp, partition and offset.
    """
    deduplicate, agg_fn = (last_per_key, F.max) if latest else (first_per_key, F.min)
    new_df = arrived.withColumns(
        {"payload_hash": payload_hash(), "is_new": F.lit(True)}
    ).drop("payload")
    # When an event is redelivered, prefer the stored row.
    priority_cols = {
        "from_event": F.isnotnull("payload_hash"),
        "preference": F.col("is_new") != latest,
    }
    combined_df = union_by_name(
        [new_df, stored.withColumn("is_new", F.lit(False))]
    ).withColumns(priority_cols)
    sort_cols = ["from_event", *(name for name in order if name != "payload")]
    is_known = F.bool_or(~F.col("is_new"))

    # Reversing the hash order selects a different payload if and only if there is a tie.
    alternate_hash = agg_fn(
        F.struct(
            *nulls_last_sort_fields(sort_cols),
            F.bitwise_not("payload_hash"),
            "payload_hash",
        )
    ).payload_hash
    deduped_df = deduplicate(
        combined_df,
        ["order_id"],
        [*sort_cols, "payload_hash", "preference"],
        is_known=is_known,
        rival=alternate_hash,
    )
    is_resolved = F.col("rival").eqNullSafe(F.col("payload_hash"))
    with persisted(deduped_df):
        tied_df = deduped_df.filter(~is_resolved)
        if not tied_df.count():
            yield deduped_df
            return
        # Ties are usually rare. Materializing them tells Spark their size, so joins avoid shuffling all rows and payloads.
        with scratch(arrived.sparkSession, "ties") as materialize:
            tied_df = materialize(tied_df)
            sort_keys_df = tied_df.select(
                "order_id", F.struct(*sort_cols).alias("place")
            )
            candidates_df = materialize(
                skew_aware_join(combined_df, sort_keys_df, "order_id")
                .filter(F.struct(*sort_cols) == F.col("place"))
                .distinct()
            )
            payloads_df = events.read_near(tied_df, "created_at").select(
                payload_hash().alias("payload_hash"), "payload"
            )
            matched_df = payloads_df.join(
                candidates_df.select("payload_hash").distinct(),
                "payload_hash",
                "left_semi",
            ).distinct()
            enriched_df = candidates_df.join(matched_df, "payload_hash", "left")
            resolved_df = deduplicate(
                enriched_df, ["order_id"], ["payload", "preference"]
            ).select(combined_df.columns)
            with persisted(
                resolved_df.join(
                    tied_df.select("order_id", "is_known", "rival"), "order_id"
                )
            ) as resolved_df:
                yield deduped_df.filter(is_resolved).unionByName(resolved_df)
