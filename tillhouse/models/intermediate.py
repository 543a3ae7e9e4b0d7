"""Business logic shared by facts and reports: daily FX rates, enriched order lines, order totals and valid events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.defaults import BASE_CURRENCY
from tillhouse.functions.numbers import (
    convert,
    to_decimal_rate,
    line_amount,
    money_or_zero,
    money_sum,
)
from tillhouse.operators.combine import broadcast_if_small
from tillhouse.operators.filters import filter_not_null
from tillhouse.operators.timeseries import Calendar, densify, forward_fill
from tillhouse.session import create_local_df


def get_distinct_currencies(quotes: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Return the distinct currencies in `quotes`, always including the base currency."""
    base_df = create_local_df(quotes.sparkSession, [(base,)], "currency string")
    return (
        quotes.select(F.col("quote_currency").alias("currency"))
        .union(base_df)
        .distinct()
    )


def build_quote_grid(
    quotes: DataFrame, calendar: Calendar, base: str = BASE_CURRENCY
) -> DataFrame:
    """Densify quotes to every calendar date and currency, with a null rate where a quote is missing."""
    observed = quotes.select(
        "rate_date", F.col("quote_currency").alias("currency"), "rate_to_usd"
    )
    return densify(
        observed, get_distinct_currencies(quotes, base), "rate_date", calendar.days()
    )


def fx_daily_rates(
    quotes: DataFrame, calendar: Calendar, base: str = BASE_CURRENCY
) -> DataFrame:
    """Return a rate for every calendar date and currency, forward-filling over weekends and outages.

    The base currency is always 1.0. Dates before a currency's first quote within the calendar stay null, and duplicate
    quotes for a date are preserved, so that data quality checks can report both issues.
    """
    filled = forward_fill(
        build_quote_grid(quotes, calendar, base),
        "rate_to_usd",
        ["currency"],
        "rate_date",
    )
    return filled.withColumn(
        "rate_to_usd",
        F.when(F.col("currency") == base, 1.0).otherwise(F.col("rate_to_usd")),
    )


def convert_currency(
    sales: DataFrame, daily_rates: DataFrame, default_rate: Column | float | None = 1.0
) -> DataFrame:
    """Add `fx_rate` and `gross_amount_local` to rows with `order_date`, `currency_code` and `gross_amount_usd`.

    Missing rates fall back to `default_rate`; pass None to leave them null. The small rate table is already dense,
    so an equi-join is enough and the sales never need to be sorted by time.
    """
    rates = daily_rates.select(
        F.col("rate_date").alias("order_date"),
        F.col("currency").alias("currency_code"),
        "rate_to_usd",
        to_decimal_rate(F.col("rate_to_usd")).alias("exact_rate"),
    )
    default = F.lit(default_rate)
    return sales.join(
        broadcast_if_small(rates), ["order_date", "currency_code"], "left"
    ).select(
        *sales.columns,
        F.coalesce("rate_to_usd", default).alias("fx_rate"),
        convert(
            F.col("gross_amount_usd"),
            F.coalesce("exact_rate", to_decimal_rate(default)),
        ).alias("gross_amount_local"),
    )


def order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join order lines to their order headers and compute each line's USD amount."""
    return lines.join(orders, "order_id").select(
        "order_item_id",
        "order_id",
        "product_id",
        "customer_id",
        "order_date",
        "ordered_at",
        "order_status",
        "currency_code",
        "quantity",
        "unit_price_usd",
        line_amount().alias("gross_amount_usd"),
    )


def order_items_enriched(
    lines: DataFrame, orders: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Return order lines with amounts in USD and in the order currency, converted at the order date's rate."""
    return convert_currency(order_lines(lines, orders), daily_rates)


def sum_lines_by_order(lines: DataFrame) -> DataFrame:
    """Sum USD line amounts per order. Aggregating before a join reduces even a very large order to one row."""
    return lines.groupBy("order_id").agg(
        money_sum(line_amount()).alias("gross_amount_usd")
    )


def compute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the USD total to each order, defaulting to 0 for orders without lines."""
    totals = orders.join(sum_lines_by_order(lines), "order_id", "left")
    return totals.withColumn("gross_amount_usd", money_or_zero("gross_amount_usd"))


def convert_order_totals(
    orders: DataFrame, lines: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Return one row per order with its USD and local currency totals. The local total is null if the rate is missing.

    Lines are rounded before summing, matching the fact tables. Duplicate quotes for a date resolve to the highest
    rate, and USD orders never require a quote.
    """
    rates = daily_rates.groupBy("rate_date", "currency").agg(
        F.max("rate_to_usd").alias("rate_to_usd")
    )
    header_cols = ["order_id", "order_date", "currency_code"]
    # Add a zero-amount line per order to retain orders without lines. An outer join could not split a skewed order.
    amounts = lines.select("order_id", line_amount().alias("gross_amount_usd"))
    amounts = amounts.union(orders.select("order_id", F.lit(0)))
    sales = orders.select(*header_cols).join(amounts, "order_id")
    return (
        convert_currency(
            sales,
            rates,
            default_rate=F.when(F.col("currency_code") == BASE_CURRENCY, 1.0),
        )
        .groupBy(*header_cols)
        .agg(
            money_sum("gross_amount_usd").alias("gross_amount_usd"),
            F.max("fx_rate").alias("fx_rate"),
            money_sum("gross_amount_local").alias("gross_amount_local"),
        )
    )


def filter_valid_events(events: DataFrame, *required: str) -> DataFrame:
    """Return the staged events with a valid timestamp and no nulls in the `required` columns."""
    for column in required:
        events = events.where(F.col(column).isNotNull())
    return filter_not_null(events, "event_at")
