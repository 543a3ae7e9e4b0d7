"""Audits of exchange rate coverage and local currency conversions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.defaults import BASE_CURRENCY
from tillhouse.functions.numbers import money_sum
from tillhouse.models.intermediate import get_distinct_currencies, compute_order_totals
from tillhouse.operators.combine import union_all
from tillhouse.operators.timeseries import Calendar, densify, forward_fill


def compute_currency_coverage(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count the non-null quotes and the orders for each currency that has daily rates."""
    quote_counts = quotes.groupBy(F.col("quote_currency").alias("currency")).agg(
        F.count("rate_to_usd").alias("quote_count")
    )
    order_counts = (
        orders.groupBy("currency_code").count().toDF("currency", "order_count")
    )
    return (
        get_distinct_currencies(quotes)
        .join(quote_counts, "currency", "left")
        .join(order_counts, "currency", "left")
        .fillna(0)
    )


def flag_quote_gaps(
    orders: DataFrame, quotes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the same-day quote and order count per calendar day for every currency in the quotes or orders.

    `is_gap` flags days without a quote, except for the base currency. Days with multiple quotes use the highest rate.
    """
    order_counts = (
        orders.groupBy("order_date", "currency_code")
        .count()
        .toDF("rate_date", "currency", "order_count")
    )
    observed = (
        union_all(
            [
                order_counts,
                quotes.select(
                    "rate_date",
                    F.col("quote_currency").alias("currency"),
                    "rate_to_usd",
                ),
            ]
        )
        .groupBy("rate_date", "currency")
        .agg(
            F.max("rate_to_usd").alias("rate_to_usd"),
            F.sum("order_count").alias("order_count"),
        )
    )
    rate = F.when(F.col("currency") == BASE_CURRENCY, 1.0).otherwise(
        F.col("rate_to_usd")
    )
    return densify(
        observed, observed.select("currency").distinct(), "rate_date", calendar.days()
    ).select(
        "rate_date",
        "currency",
        rate.alias("rate_to_usd"),
        rate.isNull().alias("is_gap"),
        F.zeroifnull("order_count").alias("order_count"),
    )


def audit_conversions(
    orders: DataFrame, lines: DataFrame, quotes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Aggregate orders and revenue by currency and rate source, with the maximum age of the quotes used.

    The fact tables silently convert at 1.0 for `outside_calendar`, `unknown_currency` and `before_first_quote`.
    """
    order_date = F.col("order_date")
    currency = F.col("currency_code")
    quoted_on = F.col("quoted_on")
    rate_source = (
        F.when(currency == BASE_CURRENCY, "base")
        .when(~calendar.contains(order_date), "outside_calendar")
        .when(F.col("is_quoted").isNull(), "unknown_currency")
        .when(quoted_on.isNull(), "before_first_quote")
        .when(quoted_on == order_date, "quoted")
        .otherwise("carried")
    )
    daily_totals = (
        compute_order_totals(orders, lines)
        .groupBy(currency, order_date)
        .agg(
            F.count("*").alias("order_count"),
            money_sum("gross_amount_usd").alias("gross_amount_usd"),
        )
    )
    return (
        daily_totals.join(
            _get_last_quote_dates(quotes, calendar),
            ["currency_code", "order_date"],
            "left",
        )
        .groupBy(currency, rate_source.alias("rate_source"))
        .agg(
            F.sum("order_count").alias("order_count"),
            money_sum("gross_amount_usd").alias("gross_amount_usd"),
            F.max(F.datediff(order_date, quoted_on)).alias("max_rate_age_days"),
        )
    )


def _get_last_quote_dates(quotes: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the latest quote date as of each calendar day, for every foreign currency with a valid quote."""
    valid_quotes = quotes.where(
        F.col("rate_to_usd").isNotNull()
        & calendar.contains(F.col("rate_date"))
        & (F.col("quote_currency") != BASE_CURRENCY)
    )
    quote_dates = valid_quotes.select(
        F.col("quote_currency").alias("currency_code"),
        F.col("rate_date").alias("order_date"),
        F.col("rate_date").alias("quoted_on"),
    ).distinct()
    date_spine = densify(
        quote_dates,
        quote_dates.select("currency_code").distinct(),
        "order_date",
        calendar.days(),
    )
    return forward_fill(
        date_spine, "quoted_on", ["currency_code"], "order_date"
    ).withColumn("is_quoted", F.lit(True))
