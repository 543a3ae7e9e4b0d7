"""Weekly product demand forecasting and price elasticity estimation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.functions.numbers import cost_per, money_sum
from tillhouse.models.intermediate import order_lines
from tillhouse.predict.fitting import decay_weight

_HALF_LIFE_DAYS = 90
# Newly launched products are treated as having been on sale for at least this many days.
_MIN_DAYS_ON_SALE = 14


def forecast_weekly_demand(
    orders: DataFrame, lines: DataFrame, products: DataFrame, start: date, weeks: int
) -> DataFrame:
    """Return forecast and actual units per product for each week from `start`, which must be a Monday.

    Most products sell only a few units a week, too few to fit trend or seasonality. The forecast uses the
    exponentially weighted mean of daily units over the product's days on sale before `start`, including zero-sales days.
    """
    if start.weekday() != 0:
        raise ValueError(f"A forecast must start on a Monday, not on {start:%A}")
    age = F.datediff(F.lit(start), "order_date")
    quantity = F.col("quantity")
    week_starts = [start + timedelta(weeks=week) for week in range(weeks)]
    units_by_week = [
        F.sum(F.when(week_start(F.col("order_date")) == monday, quantity))
        for monday in week_starts
    ]
    sales = (
        order_lines(lines, orders)
        .groupBy("product_id")
        .agg(
            F.sum(
                F.when(age > 0, quantity * decay_weight(age - 1, _HALF_LIFE_DAYS))
            ).alias("weighted_units"),
            F.max(age).alias("days_sold"),
            F.array(*units_by_week).alias("actual"),
        )
    )
    days_listed = F.least(
        F.datediff(F.lit(start), "created_at"), orders.agg(F.max(age)).scalar()
    )
    days_on_sale = F.greatest(days_listed, "days_sold", F.lit(_MIN_DAYS_ON_SALE))
    weighted_days = (1 - decay_weight(days_on_sale, _HALF_LIFE_DAYS)) / (
        1 - decay_weight(F.lit(1), _HALF_LIFE_DAYS)
    )
    return (
        products.join(sales, "product_id", "left")
        .withColumn(
            "forecast_units",
            F.greatest(7 * F.col("weighted_units") / weighted_days, F.lit(0.0)),
        )
        .select("*", F.posexplode(F.lit(week_starts)).alias("week", "week_start"))
        .withColumn("actual_units", F.coalesce(F.get("actual", "week"), F.lit(0)))
        .select("product_id", "week_start", "actual_units", "forecast_units")
    )


def estimate_price_elasticity(
    orders: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Estimate elasticity per category by regressing log weekly units on log price with product fixed effects.

    The slope is the ratio of the summed within-product covariances and variances, so it needs only two aggregations.
    """
    sales = order_lines(
        lines.where((F.col("quantity") > 0) & (F.col("unit_price_usd") > 0)), orders
    )
    weekly_sales = sales.groupBy("product_id", week_start(F.col("order_date"))).agg(
        F.log(cost_per(money_sum("gross_amount_usd"), F.sum("quantity"))).alias(
            "log_price"
        ),
        F.log(F.sum("quantity")).alias("log_units"),
    )
    price_varies = F.max("log_price") > F.min("log_price")
    product_stats = weekly_sales.groupBy("product_id").agg(
        F.count("*").alias("weeks"),
        F.when(price_varies, F.regr_sxy("log_units", "log_price")).alias("covariation"),
        F.when(price_varies, F.regr_sxx("log_units", "log_price")).alias("variation"),
    )
    return (
        product_stats.join(products, "product_id")
        .groupBy("category")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("weeks").alias("observation_count"),
            (F.sum("covariation") / F.sum("variation")).alias("elasticity"),
        )
    )
