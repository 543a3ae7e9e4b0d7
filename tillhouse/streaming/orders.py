"""Streaming sinks for orders: daily revenue, counts by status, and checkout-to-order matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import Period
from tillhouse.incremental.orders import (
    apply_updates,
    merge_updates,
    orders_table,
    initialize_orders,
)
from tillhouse.models import staging
from tillhouse.models.intermediate import order_items_enriched
from tillhouse.operators.combine import union_all
from tillhouse.operators.keyset import key_set
from tillhouse.operators.timeline import asof_join
from tillhouse.session import cached
from tillhouse.streaming.feed import BEFORE_FIRST_BATCH, TableSink
from tillhouse.streaming.totals import add_to_totals

ORDER_MATCH_WINDOW = timedelta(minutes=30)


class DailyRevenueSink(TableSink):
    """Joins incoming raw order lines to static orders and exchange rates, and updates daily revenue totals.

    The joins run inside each batch, where adaptive execution can broadcast a small batch and split skewed partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        orders: DataFrame,
        daily_rates: DataFrame,
    ) -> None:
        super().__init__(spark, output_path, "month")
        self._orders = orders
        self._daily_rates = daily_rates
        schema = (
            "order_date date, currency_code string, line_count bigint, total_quantity bigint, "
            "gross_amount_usd decimal(20,2), gross_amount_local decimal(20,2)"
        )
        self._totals = self._table("daily_revenue", schema, F.col("order_date"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        key_cols = ["order_date", "currency_code"]
        deltas = order_items_enriched(
            staging.order_items(batch), self._orders, self._daily_rates
        ).select(
            *key_cols,
            F.lit(1).alias("line_count"),
            F.col("quantity").alias("total_quantity"),
            "gross_amount_usd",
            "gross_amount_local",
        )
        add_to_totals(self._totals, deltas, key_cols, batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()


class OrderStatusSink(TableSink):
    """Maintains order counts by date and status from a staged snapshot and a stream of raw updates.

    Each batch decrements the counts for its orders' previous groups and increments those for their current groups.
    """

    _KEY = ("order_date", "order_status")

    def __init__(
        self,
        spark: SparkSession,
        output_path: str,
        snapshot: DataFrame,
        period: Period = "day",
    ) -> None:
        super().__init__(spark, output_path, period)
        self._snapshot = snapshot
        self._orders = orders_table(spark, f"{output_path}/orders", period)
        schema = "order_date date, order_status string, order_count bigint, updated_count bigint"
        self._totals = self._table(
            "status_totals", schema, F.col("order_date"), "month"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Commit the totals first: merging the batch overwrites the previous order state needed for the deltas.
        with key_set(batch.select("order_id")) as order_ids, cached(
            order_ids.pick(self._orders.read())
        ) as existing:
            deltas = self._counted(existing, -1).union(
                self._counted(apply_updates(existing, batch), 1)
            )
            add_to_totals(self._totals, deltas, self._KEY, batch_id)
            merge_updates(
                self._orders,
                batch,
                batch_id,
                within=self._orders.partitions_of(existing),
            )

    def result(self) -> DataFrame:
        return self._totals.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        initialize_orders(self._orders, self._snapshot)
        add_to_totals(
            self._totals,
            self._counted(self._orders.read(), 1),
            self._KEY,
            BEFORE_FIRST_BATCH,
        )
        return super()._writer(stream)

    def _counted(self, orders: DataFrame, sign: int) -> DataFrame:
        updated_delta = F.when(F.col("update_id").isNotNull(), sign).otherwise(0)
        active_orders = orders.where(~F.col("is_deleted"))
        return active_orders.select(
            *self._KEY,
            F.lit(sign).alias("order_count"),
            updated_delta.alias("updated_count"),
        )


def union_checkouts_and_orders(
    raw_events: DataFrame, raw_orders: DataFrame
) -> DataFrame:
    """Union the checkout and order streams. Each row has either `checkout_at` or `order_id` and `ordered_at`."""
    checkouts = staging.web_events(raw_events).where(F.col("event_type") == "checkout")
    return union_all(
        [
            checkouts.select(
                "customer_id", F.col("event_at").alias("checkout_at")
            ).dropna(),
            staging.orders(raw_orders).select("customer_id", "order_id", "ordered_at"),
        ]
    )


class CheckoutOrderSink(TableSink):
    """Matches each checkout from `union_checkouts_and_orders` to its customer's next order; either may arrive first.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, both sides are partitioned by
    date, and a batch recomputes only the partitions that hold its checkouts or checkouts its orders could match.
    """

    def __init__(
        self, spark: SparkSession, output_path: str, period: Period = "day"
    ) -> None:
        super().__init__(spark, output_path, period)
        orders_schema = "customer_id bigint, order_id bigint, ordered_at timestamp_ntz"
        matches_schema = "customer_id bigint, checkout_at timestamp_ntz, order_id bigint, ordered_at timestamp_ntz"
        self._orders = self._table("orders", orders_schema, F.col("ordered_at"))
        self._matches = self._table(
            "checkout_orders", matches_schema, F.col("checkout_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        checkout_at = F.col("checkout_at")
        ordered_at = F.col("ordered_at")
        tolerance = F.lit(ORDER_MATCH_WINDOW)
        with cached(batch) as incoming:
            self._orders.commit(incoming.where(ordered_at.isNotNull()), batch_id)
            affected_times = incoming.select(
                F.explode(
                    F.array(checkout_at, ordered_at, ordered_at - tolerance)
                ).alias("checkout_at")
            )
            affected_partitions = self._matches.partitions_of(affected_times.dropna())
            checkouts = (
                self._matches.read(affected_partitions)
                .unionByName(incoming)
                .select("customer_id", checkout_at)
                .dropna()
            )

            window_bounds = checkouts.select(
                F.explode(F.array(checkout_at, checkout_at + tolerance)).alias(
                    "ordered_at"
                )
            )
            orders = self._orders.read(self._orders.partitions_of(window_bounds))
            matches = asof_join(
                checkouts.distinct(),
                orders,
                ["customer_id"],
                "checkout_at",
                "ordered_at",
                direction="forward",
                within=ORDER_MATCH_WINDOW,
            )
            self._matches.commit(matches, batch_id, replacing=affected_partitions)

    def result(self) -> DataFrame:
        return self._matches.read()
