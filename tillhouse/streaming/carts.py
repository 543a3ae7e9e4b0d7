"""Abandoned cart detection: sessions that added to a cart and did not check out."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import Period, hour_start
from tillhouse.models import staging
from tillhouse.models.intermediate import filter_valid_events
from tillhouse.session import cached
from tillhouse.streaming.feed import TableSink

# Matches the hourly checkout aggregation: a window this long cannot fall between an hour's first and last
# checkout without containing one of them, and it overlaps at most two hourly buckets.
_CHECKOUT_TIMEOUT = timedelta(hours=1)

_CARTS_SCHEMA = "session_id string, customer_id bigint, first_cart_at timestamp_ntz, last_cart_at timestamp_ntz"
_CHECKOUTS_SCHEMA = "session_id string, hour timestamp_ntz, first_checkout_at timestamp_ntz, last_checkout_at timestamp_ntz"


def aggregate_session_progress(events: DataFrame) -> DataFrame:
    """Aggregate each session's minimum customer ID and its first and last add-to-cart and checkout times.

    Returns one row per session with a null `hour`, plus one row for each hour in which the session checked out.
    """
    cart_at = F.when(F.col("event_type") == "add_to_cart", F.col("event_at"))
    checkout_at = F.when(F.col("event_type") == "checkout", F.col("event_at"))
    return (
        filter_valid_events(events, "session_id")
        .withColumn(
            "hour",
            F.explode(F.array_distinct(F.array(F.lit(None), hour_start(checkout_at)))),
        )
        .groupBy("session_id", "hour")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min(cart_at).alias("first_cart_at"),
            F.max(cart_at).alias("last_cart_at"),
            F.min(checkout_at).alias("first_checkout_at"),
            F.max(checkout_at).alias("last_checkout_at"),
        )
    )


class AbandonedCartSink(TableSink):
    """Re-evaluates cart abandonment for the sessions in each micro-batch.

    Spark's state store holds each session's aggregates. They determine which partitions to read for checkouts
    and previous results, so all others are pruned, no matter how late the events arrive.
    """

    def __init__(
        self, spark: SparkSession, output_path: str, period: Period = "day"
    ) -> None:
        super().__init__(spark, output_path, period)
        self._checkouts = self._table(
            "checkout_hours", _CHECKOUTS_SCHEMA, F.col("hour")
        )
        self._carts = self._table(
            "abandoned_carts", _CARTS_SCHEMA, F.col("first_cart_at")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        first_cart_at = F.col("first_cart_at")
        last_cart_at = F.col("last_cart_at")
        deadline = last_cart_at + F.lit(_CHECKOUT_TIMEOUT)
        first_in_window, last_in_window = (
            F.col(f"{bound}_checkout_at").between(last_cart_at, deadline)
            for bound in ("first", "last")
        )
        with cached(batch) as progress:
            self._checkouts.commit(progress.where(F.isnotnull("hour")), batch_id)
            carts = progress.where(F.isnull("hour") & last_cart_at.isNotNull())
            carts = carts.select(
                "session_id", "customer_id", first_cart_at, last_cart_at
            )

            cart_hours = carts.withColumn(
                "hour",
                F.explode(F.array(hour_start(last_cart_at), hour_start(deadline))),
            )
            checkouts = self._checkouts.read(self._checkouts.partitions_of(cart_hours))
            checked_out = (
                cart_hours.join(checkouts, ["session_id", "hour"])
                .where(first_in_window | last_in_window)
                .select("session_id")
            )
            abandoned = carts.join(checked_out, "session_id", "left_anti")

            # A session's existing row is partitioned by one of its add-to-cart times, so search that whole range.
            cart_dates = F.explode(
                F.sequence(first_cart_at.cast("date"), last_cart_at.cast("date"))
            ).alias("first_cart_at")
            candidate_partitions = self._carts.partitions_of(carts.select(cart_dates))
            self._carts.merge(
                carts.select("session_id"),
                lambda _: abandoned,
                batch_id,
                candidate_partitions,
            )

    def result(self) -> DataFrame:
        return self._carts.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return super()._writer(aggregate_session_progress(staging.web_events(stream)))
