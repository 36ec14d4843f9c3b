"""Dashboard metrics that are updated incrementally per micro-batch, without reprocessing history.

None of these jobs uses a watermark, so late-arriving sales are always included.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import line_total
from ordermill.functions.times import date_of
from ordermill.operators.events import ARRIVAL_ORDER, screen_events, get_valid_orders
from ordermill.operators.frames import persisted, union_by_name
from ordermill.operators.ordering import top_rows_per_group
from ordermill.operators.sales import highest_revenue_first
from ordermill.schemas import ARRIVAL, DATE, LONG, MONEY, TEXT, TIME, field, make_schema
from ordermill.sources.parquet import Source
from ordermill.sources.partitions import by_id, by_month
from ordermill.sources.table import Table
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.arrivals import counting_events, find_existing_orders
from ordermill.streaming.job import StreamJob

_KPIS = make_schema(
    field("total_orders", LONG),
    field("total_revenue", MONEY),
    field("unique_customers", LONG),
    field("unique_products", LONG),
    field("last_sold_at", TIME),
)
_DAILY_REVENUE = make_schema(
    field("order_date", DATE), field("order_count", LONG), field("daily_revenue", MONEY)
)
_CONTRIBUTIONS = make_schema(
    field("order_id", LONG), field("order_date", DATE), field("amount", MONEY), *ARRIVAL
)
_PRODUCT_DAYS = make_schema(
    field("order_date", DATE),
    field("product_id", LONG),
    field("revenue", MONEY),
    field("order_count", LONG),
)
_RANKING = make_schema(
    field("order_date", DATE),
    field("position", LONG),
    field("product_id", LONG),
    field("product_name", TEXT),
    field("revenue", MONEY),
    field("order_count", LONG),
)


class _OrderMetricsJob(StreamJob):
    """Base class for jobs that aggregate an orders table: its initial snapshot, then any appended rows.

    An upsert or repair modifies rows that were already aggregated, so the checkpoint and output tables are scoped to
    the table's generation. A running job fails after a rewrite and recomputes from the current table on its next start.
    """

    def __init__(self, warehouse: Warehouse, name: str, orders: Source) -> None:
        self.orders = orders
        self._generation = self._current_generation()
        super().__init__(warehouse, f"{name}-{self._generation}")

    def _parts(self, batch: DataFrame, token: str) -> Iterator[tuple[DataFrame, str]]:
        if self._current_generation() != self._generation:
            raise RuntimeError(
                "the orders were rewritten; start the job again to count them anew"
            )
        return super()._parts(batch, token)

    def _current_generation(self) -> str:
        return (
            self.orders.folder.generation()
            if isinstance(self.orders, Table)
            else "first"
        )


class LiveKpis(_OrderMetricsJob):
    """Maintains KPIs over a stream of typed orders, with exact distinct counts.

    The state store holds one entry per customer, one per product and one for the totals. An id is new if its first and
    latest batch times are equal, so each batch only updates the state of the ids it contains.
    """

    output_mode = "update"
    _DISTINCT = {"unique_customers": "customer_id", "unique_products": "product_id"}

    def __init__(self, warehouse: Warehouse, orders: Source) -> None:
        super().__init__(warehouse, "live-kpis", orders)
        self._figures = warehouse.table(f"marts/live_kpis/{self._generation}", _KPIS)

    def stream(self) -> DataFrame:
        state_keys = {
            "totals": F.lit(0).cast("bigint"),
            **{name: F.col(key) for name, key in self._DISTINCT.items()},
        }
        key_structs = [
            F.struct(F.lit(name).alias("figure"), key.alias("id"))
            for name, key in state_keys.items()
        ]
        exploded = self.orders.read_stream(self.checkpoint).select(
            "*",
            F.inline(F.array(*key_structs)),
            F.current_timestamp().alias("batch_time"),
        )
        is_totals = F.col("figure") == "totals"
        return exploded.groupBy("figure", "id").agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            F.count_if(is_totals).alias("total_orders"),
            F.sum(F.when(is_totals, line_total())).alias("total_revenue"),
            F.max("sold_at").alias("last_sold_at"),
        )

    def process(self, batch: DataFrame, token: str) -> None:
        deltas = {
            name: (F.col("is_new") & (F.col("figure") == name)).cast("bigint")
            for name in self._DISTINCT
        }
        self._figures.replace(
            self._combined(
                union_by_name([self._figures.read(), batch.withColumns(deltas)])
            ),
            token,
        )

    def read(self) -> DataFrame:
        """Return a single row with the KPIs as of the latest batch."""
        return self._combined(self._figures.read())

    def _combined(self, df: DataFrame) -> DataFrame:
        """Sum the distinct counts and keep the latest running totals, identified by the highest order count."""
        return df.agg(
            F.zeroifnull(F.max("total_orders")).alias("total_orders"),
            F.zeroifnull(F.max_by("total_revenue", "total_orders")).alias(
                "total_revenue"
            ),
            *[F.zeroifnull(F.sum(name)).alias(name) for name in self._DISTINCT],
            F.max("last_sold_at").alias("last_sold_at"),
        )


class LiveDailyRevenue(StreamJob):
    """Maintains revenue per sale date directly from raw events, deduplicated to the latest version of each order.

    Streaming aggregations do not support retractions, so each order's current contribution is stored. A batch adds its
    orders' new contributions to the daily table and subtracts their previous ones. Batches may arrive out of order.
    """

    def __init__(self, warehouse: Warehouse, events: Source) -> None:
        super().__init__(warehouse, "live-daily-revenue")
        self.events = events
        self._days = warehouse.table("marts/live_daily_revenue", _DAILY_REVENUE)
        self._contributions = warehouse.table(
            "state/order_contributions", _CONTRIBUTIONS, by_id("order_id")
        )

    def stream(self) -> DataFrame:
        return self.events.read_stream(self.checkpoint)

    def process(self, batch: DataFrame, token: str) -> None:
        contribution_columns = {
            "order_date": date_of("sold_at"),
            "amount": line_total(),
        }
        orders = get_valid_orders(screen_events(batch)).withColumns(
            contribution_columns
        )
        with (
            persisted(
                orders.select("order_id", *contribution_columns, *ARRIVAL_ORDER)
            ) as incoming,
            persisted(find_existing_orders(self._contributions, incoming)) as existing,
            counting_events(
                incoming, existing, self.events, ARRIVAL_ORDER, latest=True
            ) as latest_events,
        ):
            deltas = [
                df.select(
                    "order_date",
                    F.lit(sign).alias("order_count"),
                    amount.alias("daily_revenue"),
                )
                for df, sign, amount in (
                    (latest_events, 1, F.col("amount")),
                    (existing, -1, -F.col("amount")),
                )
            ]
            daily = union_by_name([self._days.read(), *deltas]).groupBy("order_date")
            daily = daily.agg(
                F.sum("order_count").alias("order_count"),
                F.sum("daily_revenue").alias("daily_revenue"),
            )
            # Write the daily totals first: a retry of this batch must still see the previous contributions.
            self._days.replace(daily.filter(F.col("order_count") > 0), token)
            self._contributions.upsert(
                latest_events.filter("is_new"), ["order_id"], token
            )

    def read(self) -> DataFrame:
        """Return the order count and revenue for each date that has orders."""
        return self._days.read()


class LiveTopProducts(_OrderMetricsJob):
    """Maintains the top products by revenue for each day.

    Refunds can drop a product from a day's top N and promote any other, so totals are stored for all products and
    every date affected by a batch is re-ranked.
    """

    def __init__(
        self, warehouse: Warehouse, orders: Source, inventory: DataFrame, limit: int = 5
    ) -> None:
        super().__init__(warehouse, "live-top-products", orders)
        self.inventory = inventory
        self.limit = limit
        self._totals = warehouse.table(
            f"state/product_days/{self._generation}",
            _PRODUCT_DAYS,
            by_month("order_date"),
        )
        self._ranking = warehouse.table(
            f"marts/live_top_products/{self._generation}", _RANKING
        )

    def stream(self) -> DataFrame:
        sale_columns = {
            "order_date": date_of("sold_at"),
            "revenue": line_total(),
            "order_count": F.lit(1),
        }
        return (
            self.orders.read_stream(self.checkpoint)
            .withColumns(sale_columns)
            .select(*_PRODUCT_DAYS.names)
        )

    def process(self, batch: DataFrame, token: str) -> None:
        def add_batch_totals(existing: DataFrame) -> DataFrame:
            grouped = existing.unionByName(batch).groupBy("order_date", "product_id")
            return grouped.agg(
                *[F.sum(name).alias(name) for name in ("revenue", "order_count")]
            )

        with persisted(batch.select("order_date").distinct()) as dates:
            self._totals.restate(dates, add_batch_totals, token)
            totals = self._totals.read_near(dates, "order_date").join(
                dates, "order_date", "left_semi"
            )
            enriched = totals.join(
                self.inventory.select("product_id", "product_name"), "product_id"
            )
            ranked = top_rows_per_group(
                enriched, ["order_date"], highest_revenue_first(), self.limit
            )
            self._ranking.upsert(ranked, ["order_date", "position"], token)

    def read(self) -> DataFrame:
        """Return the product ranking for each day that has sales of known products."""
        return self._ranking.read()
