"""Revenue reconciliation between the source order lines and the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount, money_or_zero
from tillhouse.operators.combine import star_join


def build_revenue_bridge(
    orders: DataFrame,
    lines: DataFrame,
    fact: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Reconcile source revenue to reportable revenue per order date. Lines without an order have a null date.

    Source - dropped + duplicated revenue equals fact revenue, which is split by the first dimension lookup that fails.
    """
    dimensions = {
        "order_date_key": dates.select("date_key", "date_day"),
        "customer_key": customers.select("customer_key", "customer_id"),
        "product_key": products.select("product_key", "product_id"),
    }
    null_checks = {
        "no_date_usd": "date_day",
        "no_customer_usd": "customer_id",
        "no_product_usd": "product_id",
    }
    categories = [*null_checks, "reportable_usd"]
    amount = F.col("gross_amount_usd")
    category = F.coalesce(
        *[F.when(F.isnull(column), name) for name, column in null_checks.items()],
        F.lit(categories[-1]),
    )
    fact_totals = (
        star_join(fact, dimensions)
        .groupBy("order_item_id")
        .agg(
            (F.sum(amount) - F.max(amount)).alias("repeated_usd"),
            F.sum(amount).alias("fact_usd"),
            *[
                F.sum(F.when(category == name, amount)).alias(name)
                for name in categories
            ],
        )
    )
    return (
        lines.join(orders.select("order_id", "order_date"), "order_id", "left")
        .join(fact_totals, "order_item_id", "left")
        .withColumns(
            {
                "source_usd": line_amount(),
                "dropped_usd": F.when(F.isnull("fact_usd"), line_amount()),
            }
        )
        .groupBy("order_date")
        .agg(
            *[
                money_or_zero(F.sum(name)).alias(name)
                for name in ("source_usd", "dropped_usd", *fact_totals.columns[1:])
            ]
        )
    )
