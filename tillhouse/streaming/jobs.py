"""Streaming jobs that process all available data and stop. Reruns with the same `output_dir` read only new files.

`period` sets the partition granularity of new tables. Existing tables keep their layout.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import Period
from tillhouse.models.warehouse import inputs
from tillhouse.session import job
from tillhouse.sources.tables import stream_table
from tillhouse.storage.workspace import new_scratch_path
from tillhouse.streaming.carts import AbandonedCartSink
from tillhouse.streaming.events import (
    DeduplicatedEventSink,
    EventFactSink,
    HourlyTrafficSink,
    ValidationSink,
)
from tillhouse.streaming.orders import (
    CheckoutOrderSink,
    DailyRevenueSink,
    OrderStatusSink,
    union_checkouts_and_orders,
)


@job
def stream_fct_web_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append incoming clickstream files to the web event fact table with exactly-once semantics."""
    sink = EventFactSink(spark, _resolve_output_path(spark, output_dir, "event_fact"))
    return sink.catch_up(stream_table(spark, data_dir, "web_events"))


@job
def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = "day",
) -> DataFrame:
    """Store incoming events, dropping exact duplicates caused by retries and keeping corrections."""
    sink = DeduplicatedEventSink(
        spark, _resolve_output_path(spark, output_dir, "event_dedup"), period
    )
    return sink.catch_up(stream_table(spark, data_dir, "web_events"))


@job
def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming events by event-time hour and type, no matter how late they arrive."""
    sink = HourlyTrafficSink(
        spark, _resolve_output_path(spark, output_dir, "hourly_traffic")
    )
    return sink.catch_up(stream_table(spark, data_dir, "web_events"))


@job
def stream_abandoned_carts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = "day",
) -> DataFrame:
    """Maintain the list of sessions that did not check out within an hour of last adding to the cart."""
    sink = AbandonedCartSink(
        spark, _resolve_output_path(spark, output_dir, "carts"), period
    )
    return sink.catch_up(stream_table(spark, data_dir, "web_events"))


@job
def stream_event_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = "day",
) -> DataFrame:
    """Route incoming events to clean and quarantine tables, and count validation results per load date."""
    output_path = _resolve_output_path(spark, output_dir, "validation")
    sink = ValidationSink(
        spark, output_path, *inputs(spark, data_dir, "shop_customers"), period
    )
    return sink.catch_up(stream_table(spark, data_dir, "web_events"))


@job
def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate incoming order lines into revenue totals by order date and currency."""
    orders, rates = inputs(spark, data_dir, "stg_orders", "int_fx_daily_rates")
    sink = DailyRevenueSink(
        spark, _resolve_output_path(spark, output_dir, "revenue"), orders, rates
    )
    return sink.catch_up(stream_table(spark, data_dir, "shop_order_items"))


@job
def stream_order_status_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = "month",
) -> DataFrame:
    """Maintain order counts by date and status as order updates arrive."""
    output_path = _resolve_output_path(spark, output_dir, "order_status")
    sink = OrderStatusSink(
        spark, output_path, *inputs(spark, data_dir, "stg_orders"), period
    )
    return sink.catch_up(stream_table(spark, data_dir, "order_updates"))


@job
def stream_checkout_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = "day",
) -> DataFrame:
    """Match incoming checkouts to orders placed within the next 30 minutes to identify failed checkouts."""
    sink = CheckoutOrderSink(
        spark, _resolve_output_path(spark, output_dir, "checkouts"), period
    )
    events, orders = (
        stream_table(spark, data_dir, table) for table in ("web_events", "shop_orders")
    )
    return sink.catch_up(union_checkouts_and_orders(events, orders))


def _resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return (
        f"{output_dir}/streams/{name}" if output_dir else new_scratch_path(spark, name)
    )
