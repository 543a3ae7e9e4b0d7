"""Web traffic trends and order conversion metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import time_bucket
from tillhouse.functions.text import url_product_id
from tillhouse.models.intermediate import order_lines, filter_valid_events
from tillhouse.operators.combine import join_on_nullable_key, star_join, union_all
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.sketches import build_hll_sketch, estimate_distinct_count
from tillhouse.operators.timeline import Measure, compute_running_measures
from tillhouse.operators.timeseries import Calendar, build_date_spine


def aggregate_monthly_traffic(
    web_events: DataFrame, dates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate the event fact by month, audience (`customer`, `unknown` or `anonymous`), country and event type."""
    # Pre-aggregate by session to shrink the join with the customer dimension, which may be too large to broadcast.
    sessions = (
        star_join(web_events, {"event_date_key": dates})
        .groupBy("year", "month", "customer_key", "event_type", "session_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if("is_weekend").alias("weekend_events"),
        )
    )
    audience = (
        F.when(F.col("customer_key").isNull(), "anonymous")
        .when(F.col("customer_id").isNull(), "unknown")
        .otherwise("customer")
    )
    return (
        join_on_nullable_key(
            sessions, customers, "customer_key", spread_by=["session_id"]
        )
        .groupBy(
            "year", "month", audience.alias("audience"), "country_code", "event_type"
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("weekend_events").alias("weekend_events"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def compute_view_conversion(
    events: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    attribution_window: timedelta,
) -> DataFrame:
    """Count each product's views, signed-in viewers, and viewers who ordered it within `attribution_window` of a view.

    Time buckets are as wide as `attribution_window`, so an order can only match a view in the same or previous bucket.
    The first and last view and order per bucket are therefore sufficient, which avoids joining views to orders.
    """
    group_keys = ["product_id", "customer_id"]
    views = filter_valid_events(
        events.where(F.col("event_type") == "product_view")
    ).select(
        url_product_id(F.col("page_url")).alias("product_id"),
        "customer_id",
        F.col("event_at").alias("viewed_at"),
    )
    bucket_index = time_bucket(
        F.coalesce("viewed_at", "ordered_at"), int(attribution_window.total_seconds())
    )
    bucket_stats = (
        union_all(
            [
                filter_not_null(views, "product_id"),
                order_lines(lines, orders).select(*group_keys, "ordered_at"),
            ]
        )
        .groupBy(*group_keys, bucket_index.alias("slice"))
        .agg(
            F.count("viewed_at").alias("views"),
            F.min("viewed_at").alias("first_view"),
            F.max("viewed_at").alias("last_view"),
            F.min("ordered_at").alias("first_order"),
            F.max("ordered_at").alias("last_order"),
        )
    )
    previous_view = F.lag("last_view").over(
        Window.partitionBy(*group_keys).orderBy("slice")
    )
    is_converted = (F.col("first_view") <= F.col("last_order")) | (
        F.col("first_order") - previous_view <= F.lit(attribution_window)
    )
    product_counts = (
        bucket_stats.withColumn("converts", is_converted)
        .groupBy(*group_keys)
        .agg(F.sum("views").alias("views"), F.bool_or("converts").alias("converts"))
        .groupBy("product_id")
        .agg(
            F.sum("views").alias("view_count"),
            F.count_if((F.col("views") > 0) & F.col("customer_id").isNotNull()).alias(
                "viewers"
            ),
            F.count_if("converts").alias("buyers"),
        )
    )
    return (
        products.select("product_id")
        .join(product_counts, "product_id", "left")
        .fillna(0)
    )


def count_events_before_orders(
    orders: DataFrame, events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Count the customer's events in the `lookback` window before each order, excluding the order timestamp itself.

    Each count is the difference of two running totals, which avoids join fan-out for highly active customers.
    """
    count_exprs = {
        "event_count": F.count("*"),
        "product_views": F.count_if(F.col("event_type") == "product_view"),
        "cart_adds": F.count_if(F.col("event_type") == "add_to_cart"),
    }
    measures = {name: Measure(expr, F.sum) for name, expr in count_exprs.items()}
    measures["last"] = Measure(F.max("event_at"), F.max)
    window_bounds = F.stack(
        F.lit(2),
        F.lit(1),
        "ordered_at",
        F.lit(-1),
        F.col("ordered_at") - F.lit(lookback),
    )
    order_bounds = orders.select(
        "order_id", "customer_id", window_bounds.alias("sign", "at")
    )
    customer_events = filter_valid_events(events, "customer_id")
    running_totals = compute_running_measures(
        order_bounds,
        customer_events,
        ["customer_id"],
        "at",
        "event_at",
        measures,
        inclusive=False,
    )

    def count_in_window(name: str) -> Column:
        return F.coalesce(F.sum(F.col("sign") * F.col(name)), F.lit(0))

    return running_totals.groupBy("order_id", "customer_id").agg(
        *[count_in_window(name).alias(name) for name in count_exprs],
        F.when(count_in_window("event_count") > 0, F.max("last")).alias(
            "last_event_at"
        ),
    )


def build_audience_sketches(events: DataFrame) -> DataFrame:
    """Build daily HLL sketches of `sessions` and `customers`, mergeable to estimate distinct counts over any days."""
    return (
        filter_valid_events(events)
        .groupBy(F.col("event_at").cast("date").alias("event_date"))
        .agg(
            build_hll_sketch("session_id").alias("sessions"),
            build_hll_sketch("customer_id").alias("customers"),
        )
    )


def estimate_active_audience(
    sketches: DataFrame, calendar: Calendar, window_days: tuple[int, ...] = (1, 28)
) -> DataFrame:
    """Estimate distinct sessions and customers over the trailing windows ending on each calendar day."""
    audience = build_date_spine(sketches.sparkSession, calendar)
    for days in window_days:
        window_end_date = F.explode(
            F.sequence("event_date", F.date_add("event_date", days - 1))
        )
        estimates = (
            sketches.withColumn("date_day", window_end_date)
            .groupBy("date_day")
            .agg(
                *[
                    estimate_distinct_count(name).alias(f"{name}_{days}d")
                    for name in ("sessions", "customers")
                ]
            )
        )
        audience = audience.join(estimates, "date_day", "left")
    return audience.fillna(0)
