"""Modelling jobs that read from a data directory. Predictions include actual outcomes for evaluation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import compute_rfm_values
from tillhouse.defaults import CALENDAR, FORECAST_START, TRAINING_CUTOFF
from tillhouse.models.warehouse import inputs
from tillhouse.operators.timeseries import Calendar
from tillhouse.predict import (
    audiences,
    buyers,
    demand,
    marketing_mix,
    recommendations,
    returns,
    sessions,
)
from tillhouse.session import job

_SALES_MODELS = ("stg_orders", "stg_order_items")
_PRODUCT_SALES_MODELS = (*_SALES_MODELS, "stg_products")


@job
def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, weeks: int = 4
) -> DataFrame:
    """Forecast weekly units per product for inventory planning."""
    return demand.forecast_weekly_demand(
        *inputs(spark, data_dir, *_PRODUCT_SALES_MODELS), start, weeks
    )


@job
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's percentage change in units sold for a 1% change in price."""
    return demand.estimate_price_elasticity(
        *inputs(spark, data_dir, *_PRODUCT_SALES_MODELS)
    )


@job
def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, days: int = 90
) -> DataFrame:
    """Predict each buyer's probability of reordering within `days` of the cutoff, to identify churn risk."""
    return buyers.predict_repeat_purchase(
        *inputs(spark, data_dir, *_SALES_MODELS, "stg_web_events"),
        cutoff,
        timedelta(days=days)
    )


@job
def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, days: int = 90
) -> DataFrame:
    """Forecast each buyer's spend within `days` of the cutoff, to estimate the value of retaining them."""
    return buyers.predict_customer_value(
        *inputs(spark, data_dir, *_SALES_MODELS), cutoff, timedelta(days=days)
    )


@job
def order_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each order's return probability from basket and customer features."""
    return returns.predict_return_risk(
        *inputs(spark, data_dir, *_PRODUCT_SALES_MODELS), cutoff
    )


@job
def session_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each session's checkout probability using data available one minute after it starts."""
    return sessions.predict_checkout_propensity(
        *inputs(spark, data_dir, "stg_web_events"), cutoff
    )


@job
def bot_session_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bot sessions, with reasons, so that traffic reports can exclude them."""
    return sessions.detect_bots(*inputs(spark, data_dir, "stg_web_events"))


@job
def customer_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM)."""
    return audiences.assign_segments(
        compute_rfm_values(*inputs(spark, data_dir, *_SALES_MODELS)), k
    )


@job
def lookalike_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each buyer's nearest neighbours by purchase behaviour, to expand a campaign's audience."""
    return audiences.find_lookalikes(
        *inputs(spark, data_dir, *_PRODUCT_SALES_MODELS), k
    )


@job
def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend popular products that each buyer has not yet purchased, weighted by their category preferences."""
    return recommendations.recommend(
        *inputs(spark, data_dir, *_PRODUCT_SALES_MODELS), cutoff, k
    )


@job
def marketing_mix_model(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Estimate each channel's attributed revenue and marginal return on spend from daily totals."""
    return marketing_mix.estimate_channel_effects(
        *inputs(spark, data_dir, "stg_marketing_spend", *_SALES_MODELS), calendar
    )
