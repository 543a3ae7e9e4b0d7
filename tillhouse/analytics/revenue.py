"""Gross revenue reports. Cancelled and returned orders are included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import (
    convert,
    to_decimal_rate,
    line_amount,
    to_money,
    money_or_zero,
    money_sum,
)
from tillhouse.models.intermediate import sum_lines_by_order, order_lines
from tillhouse.operators.combine import broadcast_if_small, star_join
from tillhouse.operators.timeseries import Calendar, densify

# The rank error of a quantile estimate is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def aggregate_monthly_revenue(
    order_items: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate order items by month, category and currency. Local amounts are never summed across currencies."""
    return (
        star_join(order_items, {"order_date_key": dates, "product_key": products})
        .groupBy("year", "month", "category", "currency_code")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("total_quantity"),
            money_sum("gross_amount_usd").alias("gross_amount_usd"),
            money_sum("gross_amount_local").alias("gross_amount_local"),
        )
    )


def build_revenue_cube(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue, order counts and buyer counts over all grouping sets of country, category and status.

    `grouping_level` is a bitmask of the rolled-up dimensions: 4 for country, 2 for category and 1 for status. A cube
    with two distinct counts would expand every order item into 24 rows. Instead, each dimension is rolled up at the
    grain that determines it, where rows are already distinct orders or customers and a plain count is enough.
    """
    sales = order_items.join(products, "product_id", "left").withColumn(
        "grouping_level", F.lit(0)
    )
    by_order = _aggregate_with_subtotal(
        sales, ["order_id"], "category", 2, F.sum(line_amount()).alias("amount")
    )
    by_customer = _aggregate_with_subtotal(
        by_order.join(orders, "order_id"),
        ["customer_id", "category"],
        "order_status",
        1,
        F.sum("amount").alias("amount"),
        F.count("*").alias("order_count"),
    )
    cube = _aggregate_with_subtotal(
        by_customer.join(customers, "customer_id", "left"),
        ["category", "order_status"],
        "country_code",
        4,
        money_sum("amount").alias("gross_amount_usd"),
        F.sum("order_count").alias("order_count"),
        F.count("*").alias("customer_count"),
    )
    measures = ["gross_amount_usd", "order_count", "customer_count"]
    return cube.select(
        "grouping_level", "country_code", "category", "order_status", *measures
    )


def _aggregate_with_subtotal(
    df: DataFrame, keys: list[str], dimension: str, grouping_bit: int, *measures: Column
) -> DataFrame:
    """Aggregate with and without `dimension`, adding `grouping_bit` to the `grouping_level` of the subtotal rows."""
    keys = ["grouping_level", *keys]
    grouped = df.groupingSets([[*keys, dimension], keys], *keys, dimension)
    totals = grouped.agg(F.grouping(dimension).alias("left_out"), *measures)
    return totals.withColumn(
        "grouping_level", F.col("grouping_level") + F.col("left_out") * grouping_bit
    ).drop("left_out")


def compute_daily_trend(
    orders: DataFrame, order_items: DataFrame, products: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute revenue per calendar day and category, with trailing 7-day, month-to-date and week-over-week metrics."""
    daily_sales = (
        order_lines(order_items, orders.where(calendar.contains(F.col("order_date"))))
        .join(products, "product_id")
        .groupBy(F.col("order_date").alias("date_day"), "category")
        .agg(F.sum("gross_amount_usd").alias("gross_amount_usd"))
    )
    dense_sales = densify(
        daily_sales, products.select("category").distinct(), "date_day", calendar.days()
    )
    amount = F.col("gross_amount_usd")
    category_window = Window.partitionBy("category").orderBy("date_day")
    month_to_date_window = Window.partitionBy(
        "category", month_start(F.col("date_day"))
    ).orderBy("date_day")
    return dense_sales.withColumn(
        "gross_amount_usd", money_or_zero(amount)
    ).withColumns(
        {
            "trailing_7d_usd": to_money(
                F.sum(amount).over(category_window.rowsBetween(-6, 0))
            ),
            "month_to_date_usd": to_money(F.sum(amount).over(month_to_date_window)),
            "week_change_usd": to_money(
                amount - F.lag(amount, 7).over(category_window)
            ),
        }
    )


def compute_constant_currency_revenue(
    enriched_items: DataFrame, daily_rates: DataFrame
) -> DataFrame:
    """Compute monthly local revenue as booked and restated at each currency's first known rate, plus the FX effect."""
    opening_rates = (
        daily_rates.dropna(subset="rate_to_usd")
        .groupBy(F.col("currency").alias("currency_code"))
        .agg(
            to_decimal_rate(
                F.min_by("rate_to_usd", F.struct("rate_date", -F.col("rate_to_usd")))
            ).alias("opening_rate")
        )
    )
    restated_amount = convert(
        F.col("gross_amount_usd"), F.coalesce("opening_rate", to_decimal_rate(F.lit(1)))
    )
    return (
        enriched_items.join(broadcast_if_small(opening_rates), "currency_code", "left")
        .groupBy(month_start(F.col("order_date")).alias("order_month"), "currency_code")
        .agg(
            money_sum("gross_amount_usd").alias("gross_amount_usd"),
            money_sum("gross_amount_local").alias("actual_local"),
            money_sum(restated_amount).alias("constant_local"),
        )
        .withColumn(
            "fx_effect_local", to_money(F.col("actual_local") - F.col("constant_local"))
        )
    )


def estimate_order_value_quantiles(
    orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per month and currency, excluding orders with no items."""
    quantiles = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
    estimates = F.percentile_approx(
        "gross_amount_usd", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        orders.join(sum_lines_by_order(order_items), "order_id")
        .groupBy(month_start(F.col("order_date")).alias("order_month"), "currency_code")
        .agg(
            F.count("*").alias("order_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
