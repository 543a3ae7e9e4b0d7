"""Order return risk prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import line_amount
from tillhouse.operators.combine import broadcast_if_small
from tillhouse.predict.fitting import fit_glm, clipped_log1p, smoothed_mean
from tillhouse.storage.workspace import materialize

# Number of orders at which a category's or customer's return rate has the same weight as the global rate.
_CATEGORY_PRIOR_WEIGHT = 50
_CUSTOMER_PRIOR_WEIGHT = 6


def predict_return_risk(
    orders: DataFrame, lines: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the return `probability` of delivered or returned orders from the cutoff on, with the actual outcome.

    Features include the historical return rates of the order's categories and customer. To prevent target leakage,
    rates use only months before the order's own, or all pre-cutoff data for orders on or after the cutoff.
    """
    is_before_cutoff = F.col("order_date") < cutoff
    completed_orders = orders.where(
        F.col("order_status").isin("delivered", "returned")
    ).select(
        "order_id",
        "customer_id",
        F.when(is_before_cutoff, month_start(F.col("order_date")))
        .otherwise(cutoff)
        .alias("period"),
        (F.col("order_status") == "returned").alias("was_returned"),
    )
    is_training = F.col("period") < cutoff
    was_returned = F.col("was_returned")
    global_rate = (
        completed_orders.where(is_training)
        .agg(smoothed_mean(F.count_if(was_returned), F.count("*"), 0.5, 1))
        .first()[0]
    )

    order_categories = (
        lines.join(products.select("product_id", "category"), "product_id")
        .groupBy("order_id", "category")
        .agg(F.count("*").alias("lines"), F.sum(line_amount()).alias("amount"))
    )
    order_categories = materialize(
        order_categories.join(completed_orders, "order_id"), "order-categories"
    )
    category_lift = _compute_historical_log_lift(
        order_categories, "category", global_rate, _CATEGORY_PRIOR_WEIGHT
    )
    basket_features = (
        order_categories.join(broadcast_if_small(category_lift), ["category", "period"])
        .groupBy("order_id")
        .agg(
            (F.sum(F.col("lift") * F.col("lines")) / F.sum("lines")).alias(
                "mean_category_lift"
            ),
            F.max("lift").alias("top_category_lift"),
            F.sum("amount").alias("amount"),
        )
    )
    customer_lift = _compute_historical_log_lift(
        completed_orders, "customer_id", global_rate, _CUSTOMER_PRIOR_WEIGHT
    )
    examples = completed_orders.join(customer_lift, ["customer_id", "period"]).join(
        basket_features, "order_id", "left"
    )
    examples = materialize(examples, "orders")
    features = {
        "mean_category_lift": F.col("mean_category_lift"),
        "top_category_lift": F.col("top_category_lift"),
        "customer_lift": F.col("lift"),
        "order_value": clipped_log1p("amount"),
    }
    probability = fit_glm(
        examples.where(is_training), features, was_returned, "binomial"
    )
    return examples.where(~is_training).select(
        "order_id", "was_returned", probability.alias("probability")
    )


def _compute_historical_log_lift(
    orders: DataFrame, key: str, global_rate: float, prior_weight: float
) -> DataFrame:
    """Compute the log ratio of the smoothed return rate in earlier periods to the global rate, per key and period."""
    period_counts = orders.groupBy(key, "period").agg(
        F.count_if("was_returned").alias("returns"), F.count("*").alias("orders")
    )

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(
            Window.partitionBy(key)
            .orderBy("period")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    return_rate = smoothed_mean(
        sum_preceding("returns"), sum_preceding("orders"), global_rate, prior_weight
    )
    return period_counts.select(
        key, "period", F.log(return_rate / global_rate).alias("lift")
    )
