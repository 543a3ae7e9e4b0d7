"""Marketing spend and channel attribution reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import cost_per, money_or_zero
from tillhouse.functions.text import url_channel
from tillhouse.models.intermediate import compute_order_totals, filter_valid_events
from tillhouse.operators.timeline import asof_join
from tillhouse.operators.timeseries import Calendar, build_date_spine

ATTRIBUTION_WINDOW = timedelta(days=30)


def extract_touchpoints(events: DataFrame) -> DataFrame:
    """Return a touchpoint for each event with a known customer and a channel-tagged URL."""
    channel = url_channel(F.col("page_url"))
    # Few events are tagged. A plain filter is pushed down below staging, so only their timestamps are parsed.
    tagged_events = filter_valid_events(
        events.where(channel.isNotNull()), "customer_id"
    )
    return tagged_events.select(
        "customer_id", F.col("event_at").alias("touched_at"), channel.alias("channel")
    )


def attribute_last_touch(
    orders: DataFrame,
    order_items: DataFrame,
    events: DataFrame,
    lookback: timedelta = ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Return each order with its USD total and its customer's last touchpoint in the `lookback` window, if any."""
    order_totals = compute_order_totals(
        orders.select("order_id", "customer_id", "ordered_at"), order_items
    )
    return asof_join(
        order_totals,
        extract_touchpoints(events),
        ["customer_id"],
        "ordered_at",
        "touched_at",
        within=lookback,
    )


def return_on_spend(spend: DataFrame, attributed_orders: DataFrame) -> DataFrame:
    """Compute return on ad spend (ROAS) per month and channel, using the orders from `attribute_last_touch`."""
    keys = ["month_start", "channel"]
    monthly_spend = _aggregate_spend(
        spend.withColumn("month_start", month_start(F.col("spend_date"))).dropna(
            subset=keys
        ),
        *keys
    )
    monthly_revenue = _aggregate_orders(
        attributed_orders.withColumn(
            "month_start", month_start(F.col("ordered_at"))
        ).dropna(subset=keys),
        *keys
    )
    spend_usd = F.col("spend_usd")
    return _fill_nulls_with_zero(
        monthly_spend.join(monthly_revenue, keys, "full")
    ).withColumns(
        {
            "cost_per_click": cost_per(spend_usd, F.col("ad_clicks")),
            "return_on_spend": F.when(
                spend_usd > 0,
                F.col("gross_amount_usd").cast("double") / spend_usd.cast("double"),
            ),
        }
    )


def compute_daily_efficiency(
    spend: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Compute spend, sessions, orders and first-time buyers for every calendar day.

    Each fact table is aggregated to daily grain before being joined to the date spine.
    """
    first_orders = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("date_day")
    )
    session_events = filter_valid_events(events, "session_id").withColumn(
        "date_day", F.col("event_at").cast("date")
    )
    daily_facts = [
        _aggregate_spend(spend, F.col("spend_date").alias("date_day")),
        session_events.groupBy("date_day").agg(
            F.count_distinct("session_id").alias("session_count")
        ),
        _aggregate_orders(
            compute_order_totals(orders, order_items),
            F.col("order_date").alias("date_day"),
        ),
        first_orders.groupBy("date_day").agg(F.count("*").alias("new_buyers")),
    ]
    daily_metrics = build_date_spine(spend.sparkSession, calendar)
    for fact in daily_facts:
        daily_metrics = daily_metrics.join(fact, "date_day", "left")
    return _fill_nulls_with_zero(daily_metrics).withColumn(
        "cost_per_new_buyer", cost_per(F.col("spend_usd"), F.col("new_buyers"))
    )


def _aggregate_spend(spend: DataFrame, *keys: Column | str) -> DataFrame:
    return spend.groupBy(*keys).agg(
        F.sum("spend_usd").alias("spend_usd"), F.sum("clicks").alias("ad_clicks")
    )


def _aggregate_orders(orders: DataFrame, *keys: Column | str) -> DataFrame:
    return orders.groupBy(*keys).agg(
        F.count("*").alias("order_count"),
        F.sum("gross_amount_usd").alias("gross_amount_usd"),
    )


def _fill_nulls_with_zero(report: DataFrame) -> DataFrame:
    return report.withColumns(
        {name: money_or_zero(name) for name in ("spend_usd", "gross_amount_usd")}
    ).fillna(0)
