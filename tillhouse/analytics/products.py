"""Product sales rankings, daily prices and market basket analysis."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import line_amount, money_sum
from tillhouse.models.intermediate import order_lines
from tillhouse.operators.baskets import find_associated_pairs, frequent_sets
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.ranking import get_top_k
from tillhouse.operators.timeseries import Calendar, densify, forward_fill
from tillhouse.storage.workspace import materialize


def rank_top_products(
    orders: DataFrame, order_items: DataFrame, customers: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` products by revenue per month and customer country, breaking ties by lowest product ID."""
    group_keys = ["order_month", "country_code"]
    enriched_orders = orders.join(customers, "customer_id", "left").withColumn(
        "order_month", month_start(F.col("order_date"))
    )
    sales = (
        order_items.groupBy("order_id", "product_id")
        .agg(F.sum(line_amount()).alias("amount"), F.sum("quantity").alias("quantity"))
        .join(enriched_orders, "order_id")
        .groupBy(*group_keys, "product_id")
        .agg(
            money_sum("amount").alias("gross_amount_usd"),
            F.sum("quantity").alias("total_quantity"),
            F.count("*").alias("order_count"),
        )
    )
    top_products = get_top_k(
        sales, group_keys, [F.desc("gross_amount_usd"), "product_id"], k, "sales_rank"
    )
    return top_products.select(
        *group_keys,
        "sales_rank",
        "product_id",
        "gross_amount_usd",
        "total_quantity",
        "order_count"
    )


def forward_fill_daily_prices(
    orders: DataFrame, order_items: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the latest positive sale price as of each calendar day for every product sold by the calendar's end.

    Sales before the calendar starts are assigned to its first day. A price is null only before the first sale.
    """
    closing_prices = (
        order_lines(
            order_items.where(F.col("unit_price_usd") > 0),
            orders.where(F.col("order_date") <= calendar.end),
        )
        .groupBy(
            F.greatest("order_date", F.lit(calendar.start)).alias("date_day"),
            "product_id",
        )
        .agg(
            F.max_by("unit_price_usd", F.struct("ordered_at", "order_item_id")).alias(
                "price_usd"
            )
        )
    )
    closing_prices = materialize(closing_prices, "closing-prices")
    daily_prices = densify(
        closing_prices,
        closing_prices.select("product_id").distinct(),
        "date_day",
        calendar.days(),
    )
    return forward_fill(daily_prices, "price_usd", ["product_id"], "date_day")


def find_frequent_pairs(order_items: DataFrame, min_orders: int) -> DataFrame:
    """Find product pairs in at least `min_orders` orders. Lift above 1 means they co-occur more than by chance."""
    pairs = find_associated_pairs(_to_basket_items(order_items), min_orders)
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def find_frequent_itemsets(
    order_items: DataFrame, min_orders: int, min_support: Fraction
) -> DataFrame:
    """Find itemsets of any size that appear in at least `min_orders` orders and a `min_support` fraction of orders."""
    return frequent_sets(_to_basket_items(order_items), min_orders, min_support).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "basket_count",
        "support",
    )


def compute_copurchase_pagerank(order_items: DataFrame) -> DataFrame:
    """Compute each sold product's PageRank in the co-purchase graph."""
    return pagerank(_to_basket_items(order_items)).withColumnRenamed(
        "item", "product_id"
    )


def _to_basket_items(order_items: DataFrame) -> DataFrame:
    return order_items.select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
