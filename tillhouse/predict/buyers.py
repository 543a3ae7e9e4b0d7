"""Predict repeat purchases and customer value over a horizon starting at a cutoff date.

Both models train on point-in-time features as of one horizon before the cutoff, with labels observed between then
and the cutoff. They then score buyers using features as of the cutoff. Data from the cutoff onwards is used only to
populate the actual outcome column.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_or_zero
from tillhouse.models.intermediate import compute_order_totals, filter_valid_events
from tillhouse.predict.fitting import (
    decay_weight,
    fit_glm,
    clipped_log1p,
    smoothed_mean,
)
from tillhouse.storage.workspace import materialize

# Number of orders at which a buyer's mean order value has the same weight as the global mean.
_ORDER_VALUE_PRIOR_WEIGHT = 8
# Days added to each buyer's tenure to avoid inflated order rates for new customers.
_LEAD_DAYS = 60

# Half-lives in days.
_ORDER_HALF_LIFE_DAYS = 60
_LAST_ORDER_HALF_LIFE_DAYS = 45
_BROWSING_HALF_LIFE_DAYS = 30


def predict_repeat_purchase(
    orders: DataFrame,
    lines: DataFrame,
    events: DataFrame,
    cutoff: date,
    horizon: timedelta,
) -> DataFrame:
    """Predict each buyer's `probability` of ordering within the horizon, with the actual outcome in `ordered_again`."""
    order_history = _aggregate_order_history(orders, lines, cutoff, horizon)
    web_history = _aggregate_web_history(events, cutoff, horizon)
    buyers = materialize(
        order_history.join(web_history, ["customer_id", "as_of"], "left"), "buyers"
    )
    features = _build_order_features() | {
        "recent_browsing": clipped_log1p("recent_events"),
        "last_seen": decay_weight(F.col("days_unseen"), _BROWSING_HALF_LIFE_DAYS),
    }
    ordered_again = F.col("later_orders") > 0
    probability = fit_glm(
        buyers.where(F.col("as_of") < cutoff), features, ordered_again, "binomial"
    )
    return buyers.where(F.col("as_of") == cutoff).select(
        "customer_id",
        ordered_again.alias("ordered_again"),
        probability.alias("probability"),
    )


def predict_customer_value(
    orders: DataFrame, lines: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Predict each buyer's USD spend within the horizon as expected orders times their smoothed mean order value."""
    buyers = materialize(
        _aggregate_order_history(orders, lines, cutoff, horizon), "buyers"
    )
    train_df = buyers.where(F.col("as_of") < cutoff)
    scoring_df = buyers.where(F.col("as_of") == cutoff)
    expected_orders = fit_glm(
        train_df, _build_order_features(), F.col("later_orders"), "poisson"
    )
    total_spend = F.col("spent").cast("double")
    global_mean = (
        scoring_df.agg(F.sum("spent").cast("double") / F.sum("orders")).first()[0]
        or 0.0
    )
    order_value = F.greatest(
        smoothed_mean(
            total_spend, F.col("orders"), global_mean, _ORDER_VALUE_PRIOR_WEIGHT
        ),
        F.lit(0.0),
    )
    return scoring_df.select(
        "customer_id",
        money_or_zero("later_spent").alias("actual_usd"),
        (expected_orders * order_value).alias("predicted_usd"),
    )


def _build_order_features() -> dict[str, Column]:
    """Build order features from rates and decayed recency, since totals would drift as the history grows."""
    tenure = F.col("tenure_days") + _LEAD_DAYS
    return {
        "order_rate": F.log(F.col("orders") / tenure),
        "recent_order_rate": clipped_log1p(
            F.col("recent_orders") / (1 - decay_weight(tenure, _ORDER_HALF_LIFE_DAYS))
        ),
        "last_order": decay_weight(F.col("recency_days"), _LAST_ORDER_HALF_LIFE_DAYS),
        "ordered_once": F.col("orders") == 1,
    }


def _expand_as_of_dates(
    df: DataFrame, date_col: str, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Duplicate each row for the training and scoring `as_of` dates, and add its `age` in days at that date."""
    expanded = df.withColumn(
        "as_of", F.explode(F.array(F.lit(cutoff - horizon), F.lit(cutoff)))
    )
    return expanded.withColumn("age", F.datediff("as_of", date_col))


def _aggregate_order_history(
    orders: DataFrame, lines: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    age = F.col("age")
    amount = F.col("gross_amount_usd")
    is_past = age > 0
    is_in_horizon = (age <= 0) & (age > -horizon.days)
    return (
        _expand_as_of_dates(
            compute_order_totals(orders, lines), "order_date", cutoff, horizon
        )
        .groupBy("customer_id", "as_of")
        .agg(
            F.count_if(is_past).alias("orders"),
            F.sum(F.when(is_past, decay_weight(age, _ORDER_HALF_LIFE_DAYS))).alias(
                "recent_orders"
            ),
            F.min(F.when(is_past, age)).alias("recency_days"),
            F.max(age).alias("tenure_days"),
            F.sum(F.when(is_past, amount)).alias("spent"),
            F.count_if(is_in_horizon).alias("later_orders"),
            F.sum(F.when(is_in_horizon, amount)).alias("later_spent"),
        )
        .where(F.col("orders") > 0)
    )


def _aggregate_web_history(
    events: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    return (
        _expand_as_of_dates(
            filter_valid_events(events, "customer_id"), "event_at", cutoff, horizon
        )
        .where(F.col("age") > 0)
        .groupBy("customer_id", "as_of")
        .agg(
            F.sum(decay_weight(F.col("age"), _BROWSING_HALF_LIFE_DAYS)).alias(
                "recent_events"
            ),
            F.min("age").alias("days_unseen"),
        )
    )
