"""Monitoring jobs for the topic and the raw table. None uses a watermark, because late rows must not be dropped."""

from __future__ import annotations

from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import truncate_timestamp, timestamp_literal
from ordermill.operators.frames import persisted, union_by_name
from ordermill.operators.quality import PAYLOAD_RULES, flag_payloads
from ordermill.operators.reconcile import POSITION_COLUMNS, select_landed_offsets
from ordermill.schemas import LONG, TEXT, TIME, field, make_schema
from ordermill.sources.parquet import Source
from ordermill.sources.partitions import by_day, by_month
from ordermill.sources.topics import Topic
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.job import StreamJob

_WINDOWS = make_schema(
    field("window_start", TIME),
    field("event_count", LONG),
    *[field(rule, LONG) for rule in PAYLOAD_RULES],
    field("status", TEXT),
)
_BURSTS = make_schema(
    field("msg_key", TEXT),
    field("burst_start", TIME),
    field("burst_end", TIME),
    field("messages", LONG),
)
_MESSAGE = make_schema(
    *[field(name, LONG) for name in POSITION_COLUMNS],
    field("msg_key", TEXT),
    field("published_at", TIME),
)
_ALERTS = make_schema(*_MESSAGE, field("deadline", TIME))
_LANDING = make_schema(
    *[field(name, LONG) for name in POSITION_COLUMNS], field("created_at", TIME)
)


class QualityMonitor(StreamJob):
    """Counts violations of each payload rule over one-hour windows that slide every 15 minutes."""

    output_mode = "update"

    def __init__(self, warehouse: Warehouse, events: Source) -> None:
        super().__init__(warehouse, "quality-watch")
        self.events = events
        self._windows = warehouse.table(
            "ops/quality_windows", _WINDOWS, by_month("window_start")
        )

    def stream(self) -> DataFrame:
        flagged_df = flag_payloads(self.events.read_stream(self.checkpoint))
        counts_df = flagged_df.groupBy(
            F.window("created_at", "1 hour", "15 minutes")
        ).agg(
            F.count("*").alias("event_count"),
            *[F.count_if(rule).alias(rule) for rule in PAYLOAD_RULES],
        )
        status = F.when(F.greatest(*PAYLOAD_RULES) == 0, "PASS").otherwise("FAIL")
        return counts_df.withColumns(
            {"window_start": F.col("window.start"), "status": status}
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        self._windows.upsert(batch_df, ["window_start"], token)

    def read(self) -> DataFrame:
        """Return the counts and status of every non-empty window."""
        return self._windows.read()


class BurstWatch(StreamJob):
    """Detects bursts: messages with the same key at most a minute apart, typically from retries or reused IDs.

    Spark's session windows would drop late messages and sort all of a hot key's messages in one task. Instead, messages
    are pre-aggregated to one interval per key and minute, and the intervals are merged with the key's existing bursts.
    Bursts are partitioned by end date, and partitions before a batch's earliest message are pruned.
    """

    def __init__(self, warehouse: Warehouse, topic: Topic) -> None:
        super().__init__(warehouse, "burst-watch")
        self.topic = topic
        self._bursts = warehouse.table(
            "ops/resend_bursts", _BURSTS, by_day("burst_end")
        )

    def stream(self) -> DataFrame:
        return (
            self.topic.read_stream(self.checkpoint)
            .select("msg_key", "published_at")
            .dropna()
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        intervals_df = batch_df.groupBy(
            "msg_key", truncate_timestamp("minute", F.col("published_at"))
        ).agg(
            F.min("published_at").alias("burst_start"),
            F.max("published_at").alias("burst_end"),
            F.count("*").alias("messages"),
        )
        with persisted(intervals_df):
            min_start = intervals_df.agg(F.min("burst_start")).first()[0]
            if min_start is None:
                return
            earliest_df = intervals_df.groupBy("msg_key").agg(
                F.min("burst_start").alias("earliest")
            )
            recent_df = self._bursts.read_since(
                "burst_end", min_start - timedelta(minutes=1)
            ).join(earliest_df, "msg_key")
            candidates_df = recent_df.filter(
                _within_a_minute(F.col("burst_end"), F.col("earliest"))
            )
            with persisted(candidates_df), persisted(
                _merge_intervals(union_by_name([intervals_df, candidates_df]))
            ) as bursts_df:
                self._bursts.restate(
                    union_by_name([candidates_df, bursts_df]),
                    lambda df: union_by_name(
                        [
                            df.join(
                                candidates_df, ["msg_key", "burst_start"], "left_anti"
                            ),
                            bursts_df,
                        ]
                    ),
                    token,
                )

    def read(self) -> DataFrame:
        """Return bursts of two or more messages. Single messages are also stored, as late data may extend them."""
        return self._bursts.read().filter(F.col("messages") > 1)


def _within_a_minute(earlier: Column, later: Column) -> Column:
    return later <= earlier + F.expr("INTERVAL 60 SECONDS")


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("msg_key").orderBy("burst_start")
    prev_max_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "opens",
        F.when(_within_a_minute(prev_max_end, F.col("burst_start")), 0).otherwise(1),
    )
    by_burst = flagged_df.withColumn("burst_no", F.sum("opens").over(window)).groupBy(
        "msg_key", "burst_no"
    )
    return by_burst.agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("messages").alias("messages"),
    )


class LandingWatch(StreamJob):
    """Raises one alert for each message that does not land in the raw table within five minutes of being published.

    Only messages whose deadline has not passed stay pending between batches. Unmatched landings are partitioned by day
    and read only when messages for that day arrive. If the raw stream lags and an on-time landing appears after the
    alert, the alert is retracted. Deadlines are checked on every trigger, even when both streams are idle.
    """

    def __init__(self, warehouse: Warehouse, topic: Topic, events: Source) -> None:
        super().__init__(warehouse, "landing-watch")
        self.topic = topic
        self.events = events
        self._open = warehouse.table("state/open_landings", _MESSAGE)
        self._unclaimed = warehouse.table(
            "state/unclaimed_landings", _LANDING, by_day("created_at"), gather=True
        )
        self._alerts = warehouse.table(
            "ops/landing_alerts", _ALERTS, by_day("published_at")
        )

    def stream(self) -> DataFrame:
        messages_df = self.topic.read_stream(self.checkpoint).select(*_MESSAGE.names)
        heartbeat_df = self.warehouse.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return union_by_name(
            [
                messages_df,
                select_landed_offsets(
                    self.events.read_stream(self.checkpoint)
                ).dropna(),
                heartbeat_df.select(),
            ]
        )

    def process(self, batch_df: DataFrame, token: str) -> None:
        messages_df = (
            batch_df.filter(F.isnotnull("published_at"))
            .select(*_MESSAGE.names)
            .unionByName(self._open.read())
        )
        landed_df = _boundary_landings_per_minute(
            batch_df.filter(F.isnotnull("created_at"))
        )
        buffered_df = self._unclaimed.read_near(
            _tolerance_bounds(messages_df, "published_at", "created_at"), "created_at"
        )
        active_alerts_df = self._alerts.read_near(
            _tolerance_bounds(landed_df, "created_at", "published_at"), "published_at"
        )
        with persisted(
            _join_within_tolerance(
                messages_df, landed_df.unionByName(buffered_df), "left_anti"
            )
        ) as unmatched_df:
            overdue_df = unmatched_df.filter(
                _deadline() < timestamp_literal(self.warehouse.clock())
            )
            self._raise(
                overdue_df,
                token,
                withdrawn=_join_within_tolerance(
                    active_alerts_df, landed_df, "left_semi"
                ),
            )
            self._unclaimed.append(
                landed_df.join(messages_df, POSITION_COLUMNS, "left_anti"), token
            )
            # Use the stored alerts rather than the clock, which will have advanced if this batch is a retry.
            alerted_df = self._alerts.read_near(unmatched_df, "published_at").select(
                *POSITION_COLUMNS, "published_at"
            )
            self._open.replace(
                unmatched_df.join(alerted_df, alerted_df.columns, "left_anti"), token
            )

    def close(self) -> Self:
        """Raise alerts for all pending messages, even before their deadline. Call once both streams have ended."""
        pending_df = self._open.read()
        self._raise(pending_df, None, withdrawn=pending_df.limit(0))
        self._open.replace(pending_df.limit(0))
        return self

    def read(self) -> DataFrame:
        """Return the active alerts."""
        return self._alerts.read()

    def _raise(
        self, messages_df: DataFrame, token: str | None, withdrawn: DataFrame
    ) -> None:
        alerts_df = messages_df.withColumn("deadline", _deadline())
        affected_df = union_by_name([messages_df, withdrawn])
        self._alerts.restate(
            affected_df,
            lambda df: union_by_name(
                [df.join(affected_df, POSITION_COLUMNS, "left_anti"), alerts_df]
            ),
            token,
        )


def _tolerance_bounds(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Return the lower and upper bounds of the tolerance window around each row's timestamp."""
    return df.select(
        F.explode(
            F.array(
                F.col(column) - _landing_tolerance(),
                F.col(column) + _landing_tolerance(),
            )
        ).alias(alias)
    )


def _boundary_landings_per_minute(landed_df: DataFrame) -> DataFrame:
    """Keep the first and last landing per partition, offset and minute. If any is on time, so is one of these."""
    per_minute = landed_df.groupBy(
        *POSITION_COLUMNS, truncate_timestamp("minute", F.col("created_at"))
    )
    bounds_df = per_minute.agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    return bounds_df.select(
        *POSITION_COLUMNS,
        F.explode(F.array_distinct(F.array("first", "last"))).alias("created_at"),
    )


def _landing_tolerance() -> Column:
    return F.expr("INTERVAL 5 MINUTES")


def _deadline() -> Column:
    return F.col("published_at") + _landing_tolerance()


def _join_within_tolerance(
    messages_df: DataFrame, landed_df: DataFrame, how: str
) -> DataFrame:
    """Join messages to their on-time landings. Clock skew can make a landing appear to precede its message."""
    key_conditions = [
        F.col(name) == F.col(f"landed_{name}") for name in POSITION_COLUMNS
    ]
    is_on_time = F.col("created_at").between(
        F.col("published_at") - _landing_tolerance(), _deadline()
    )
    renamed_df = landed_df.withColumnsRenamed(
        {name: f"landed_{name}" for name in POSITION_COLUMNS}
    )
    return messages_df.join(renamed_df, [*key_conditions, is_on_time], how)
