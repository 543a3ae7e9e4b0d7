"""Star schema with four dimension and four fact tables, joined on hashed surrogate keys and yyyyMMdd date keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, day_of_week, is_weekend
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.numbers import cost_per, money_sum

# Schemas of the fact tables that other jobs update incrementally.
FCT_ORDERS_SCHEMA = (
    "order_key string, order_id bigint, customer_key string, order_date_key int, order_status string, "
    "currency_code string, num_line_items bigint, total_quantity bigint, gross_amount_usd decimal(20,2), "
    "gross_amount_local decimal(20,2)"
)
FCT_WEB_EVENTS_SCHEMA = (
    "event_id bigint, session_id string, customer_key string, event_date_key int, event_type string, "
    "page_url string, event_at timestamp_ntz"
)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Build the customer dimension with one current row per customer. `full_name` is null if either name is null."""
    return customers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "first_name",
        "last_name",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "email",
        "country_code",
        "created_at",
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Build the product dimension with one row per product, including products with no sales."""
    return products.select(surrogate_key("product_id").alias("product_key"), "*")


def dim_dates(date_spine: DataFrame) -> DataFrame:
    """Build the date dimension from a date spine, with date parts and three-letter month and day names."""
    day = F.col("date_day")
    return date_spine.select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.monthname(day).alias("month_name"),
        F.dayofmonth(day).alias("day_of_month"),
        day_of_week(day).alias("day_of_week"),
        F.dayname(day).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
    )


def dim_channels(spend: DataFrame) -> DataFrame:
    """Build the channel dimension with one row per distinct marketing channel, including null."""
    channels = spend.select(F.col("channel").alias("channel_name")).distinct()
    return channels.select(
        surrogate_key("channel_name").alias("channel_key"), "channel_name"
    )


def fct_order_items(enriched: DataFrame) -> DataFrame:
    """Build the order item fact table with one row per enriched line item."""
    return enriched.select(
        surrogate_key("order_item_id").alias("order_item_key"),
        "order_item_id",
        "order_id",
        surrogate_key("customer_id").alias("customer_key"),
        surrogate_key("product_id").alias("product_key"),
        date_key(F.col("order_date")).alias("order_date_key"),
        "order_status",
        "currency_code",
        "quantity",
        "unit_price_usd",
        "gross_amount_usd",
        "fx_rate",
        "gross_amount_local",
    )


def fct_orders(enriched: DataFrame) -> DataFrame:
    """Aggregate line items to one row per order, in any status. Local amounts are rounded per line before summing."""
    measures = {
        "num_line_items": F.count("*"),
        "total_quantity": F.sum("quantity"),
        "gross_amount_usd": money_sum("gross_amount_usd"),
        "gross_amount_local": money_sum("gross_amount_local"),
    }
    totals = enriched.groupBy(
        "order_id", "customer_id", "order_date", "order_status", "currency_code"
    ).agg(*[measure.alias(name) for name, measure in measures.items()])
    return totals.select(
        surrogate_key("order_id").alias("order_key"),
        "order_id",
        surrogate_key("customer_id").alias("customer_key"),
        date_key(F.col("order_date")).alias("order_date_key"),
        "order_status",
        "currency_code",
        *measures,
    )


def fct_marketing_spend(spend: DataFrame) -> DataFrame:
    """Build one fact row per spend record. The key is not unique: campaigns with the same date and channel share it."""
    return spend.select(
        surrogate_key("spend_date", "channel").alias("marketing_spend_key"),
        surrogate_key("channel").alias("channel_key"),
        date_key(F.col("spend_date")).alias("spend_date_key"),
        "spend_date",
        "campaign",
        "spend_usd",
        "impressions",
        "clicks",
        cost_per(F.col("spend_usd"), F.col("clicks"))
        .cast("decimal(12,2)")
        .alias("cost_per_click"),
    )


def fct_web_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build one fact row per web event. Anonymous traffic gets a null customer key rather than the hash of a null."""
    return events.select(
        "event_id",
        "session_id",
        F.when(F.col("customer_id").isNotNull(), surrogate_key("customer_id")).alias(
            "customer_key"
        ),
        date_key(F.col("event_at")).alias("event_date_key"),
        "event_type",
        "page_url",
        "event_at",
        *keep,
    )
