"""Staging models that cast and normalise raw tables, with one output row per input row.

Nothing is filtered, trimmed or deduplicated here, so data quality checks see the data as it arrived. Raw tables may
have upper-case column names and string timestamps. Columns listed in `keep`, such as a change feed's sequence number,
are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date, parse_timestamp
from tillhouse.functions.numbers import to_integer
from tillhouse.functions.text import title_case


def customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage customers with title-case names, lower-case emails and upper-case country codes."""
    return raw.select(
        "customer_id",
        title_case(F.col("first_name")).alias("first_name"),
        title_case(F.col("last_name")).alias("last_name"),
        F.lower("email").alias("email"),
        F.upper("country").alias("country_code"),
        F.col("created_at").cast("timestamp_ntz"),
        *keep,
    )


def products(raw: DataFrame) -> DataFrame:
    """Stage products, casting the list price to a two-place decimal."""
    return raw.select(
        "product_id",
        "product_name",
        "category",
        F.col("price_usd").cast("decimal(10,2)").alias("list_price_usd"),
        F.col("created_at").cast("timestamp_ntz"),
    )


def orders(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage order headers with an order timestamp and date, lower-case status and upper-case currency code."""
    ordered_at = F.col("order_date").cast("timestamp_ntz")
    return raw.select(
        "order_id",
        "customer_id",
        ordered_at.alias("ordered_at"),
        ordered_at.cast("date").alias("order_date"),
        F.lower("status").alias("order_status"),
        F.upper("currency").alias("currency_code"),
        *keep,
    )


def order_items(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage order items, casting quantities to integers and prices to two-place decimals."""
    return raw.select(
        "order_item_id",
        "order_id",
        "product_id",
        to_integer(F.col("quantity")).alias("quantity"),
        F.col("unit_price_usd").cast("decimal(10,2)"),
        *keep,
    )


def web_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage web events with lower-case event types. Invalid timestamps become null."""
    return raw.select(
        "event_id",
        "session_id",
        to_integer(F.col("customer_id")).alias("customer_id"),
        F.lower("event_type").alias("event_type"),
        "page_url",
        parse_timestamp(F.col("event_timestamp").cast("string")).alias("event_at"),
        *keep,
    )


def marketing_spend(raw: DataFrame) -> DataFrame:
    """Stage marketing spend with lower-case channels. Invalid dates become null."""
    return raw.select(
        parse_date(F.col("spend_date").cast("string")).alias("spend_date"),
        F.lower("channel").alias("channel"),
        "campaign",
        F.col("spend_usd").cast("decimal(12,2)"),
        to_integer(F.col("impressions")).alias("impressions"),
        to_integer(F.col("clicks")).alias("clicks"),
    )


def fx_rates(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Stage FX rates with parsed dates and upper-case codes. Despite its name, `rate_to_usd` is local units per USD."""
    return raw.select(
        parse_date(F.col("rate_date").cast("string")).alias("rate_date"),
        F.upper("base_currency").alias("base_currency"),
        F.upper("currency").alias("quote_currency"),
        F.col("rate_to_usd").cast("double"),
        *keep,
    )
