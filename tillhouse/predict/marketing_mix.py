"""Marketing mix model with adstock (carry-over) and saturation, based on Jin et al. (2017).

Daily revenue is modelled as a baseline of trend, seasonality and weekday effects plus one response curve per channel.
The ridge regression is solved in dual form, so channel data is never collected to the driver: responses are aggregated
into a days-by-days Gram matrix, which is then used to select each channel's curve and fit its coefficient on the
executors. The data is observational: spend that follows demand appears more effective than it is, so interpret the
estimates with their confidence intervals.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, product

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.intermediate import compute_order_totals
from tillhouse.operators.timeseries import Calendar
from tillhouse.storage.workspace import advance, materialize

# Response curve parameter grid: the fraction of an effect carried into the next day, and the daily spend that reaches
# half the maximum effect, as a multiple of the channel's mean spend.
_CARRY_OVERS = (0.0, 0.2, 0.4, 0.6, 0.8)
_HALF_SATURATIONS = (0.5, 1.0, 2.0, 4.0)
# After this many iterations, channels can be dropped but cannot switch curves, which guarantees termination.
_FREE_PASSES = 6
_BOOTSTRAP_SAMPLES = 100
_BOOTSTRAP_BLOCK_DAYS = 14

_FITTED_SCHEMA = (
    "channel string, spend_usd double, responses array<double>, curve int, has_changed boolean, size double, "
    "response array<double>, size_low double, size_high double"
)


def estimate_channel_effects(
    spend: DataFrame, orders: DataFrame, lines: DataFrame, calendar: Calendar
) -> DataFrame:
    """Estimate incremental revenue per paid channel over the calendar range, with a 90% confidence interval.

    `marginal_return` is the revenue per additional dollar, so budget is best reallocated to where it is highest. Curve
    parameters are null for channels with no effect. Negative daily spend is treated as zero. Revenue outliers such as
    promotion days are clipped for fitting, but `r_squared` is computed against the unclipped revenue.
    """
    revenue = _collect_daily_revenue(orders, lines, calendar)
    num_days = len(revenue)
    projection = _build_residual_projection(len(revenue))
    clipped_revenue = _clip_outliers(revenue, projection)
    # The prior assumes a channel's maximum effect is about a quarter of mean daily revenue.
    penalty = ((projection @ clipped_revenue).var() + 1) / (
        (clipped_revenue.mean() / 4) ** 2 + 1
    )

    channels = materialize(
        _compute_response_curves(spend, calendar, num_days), "responses"
    )
    gram = np.zeros((num_days, num_days))
    for iteration in count():
        weights = (
            np.linalg.inv(projection @ gram @ projection + penalty * np.eye(num_days))
            @ projection
        )
        residuals = penalty * weights @ clipped_revenue
        state = _FitState(
            weights,
            clipped_revenue,
            _block_bootstrap(residuals),
            may_switch=iteration < _FREE_PASSES,
        )
        channels = advance(
            channels, channels.mapInPandas(state.revise, _FITTED_SCHEMA), "channel-fits"
        )
        if channels.where("has_changed").isEmpty():
            break
        gram = _compute_gram_matrix(channels.where("curve >= 0"), num_days)

    r_squared = (
        float(1 - (revenue - clipped_revenue + residuals).var() / revenue.var())
        if revenue.var()
        else None
    )
    return _build_report(channels, num_days).withColumn(
        "r_squared", F.lit(r_squared).cast("double")
    )


@dataclass(frozen=True)
class _FitState:
    """Model state for one iteration.

    `weights` maps a series to its scaled residuals after fitting the baseline and all selected curves.
    """

    weights: np.ndarray
    revenue: np.ndarray
    resampled_errors: np.ndarray
    may_switch: bool

    def revise(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = pd.DataFrame(
                map(self._best_curve, batch.responses, batch.curve), batch.index
            )
            yield batch[["channel", "spend_usd", "responses"]].join(fits)

    def _best_curve(self, responses: np.ndarray, current_idx: int) -> dict:
        """Select the best-fitting curve with a positive coefficient (-1 if none), refitting the other coefficients."""
        responses = responses.reshape(-1, len(self.revenue))
        residuals = responses @ self.weights
        if current_idx >= 0:
            # Remove the channel's current curve from the model using the Sherman-Morrison formula.
            residuals += np.outer(
                residuals @ responses[current_idx], residuals[current_idx]
            ) / (1 - residuals[current_idx] @ responses[current_idx])
        norms = 1 + (residuals * responses).sum(axis=1)
        coefs = residuals @ self.revenue / norms
        best_idx = (
            current_idx
            if current_idx >= 0 and not self.may_switch
            else np.argmax(coefs * np.sqrt(norms))
        )
        curve_idx = (
            best_idx
            if coefs[best_idx] > 0 and (self.may_switch or current_idx >= 0)
            else -1
        )
        coef = coefs[best_idx] if curve_idx >= 0 else 0.0
        ci_low, ci_high = np.percentile(
            coef + self.resampled_errors @ residuals[best_idx] / norms[best_idx],
            [5, 95],
        ).clip(min=0)
        result = {
            "curve": curve_idx,
            "has_changed": curve_idx != current_idx,
            "size": coef,
            "response": responses[best_idx],
        }
        return result | {"size_low": ci_low, "size_high": ci_high}


def _collect_daily_revenue(
    orders: DataFrame, lines: DataFrame, calendar: Calendar
) -> np.ndarray:
    order_totals = compute_order_totals(
        orders.where(calendar.contains(F.col("order_date"))), lines
    )
    daily_totals = order_totals.groupBy(
        F.datediff("order_date", F.lit(calendar.start))
    ).sum("gross_amount_usd")
    revenue = np.zeros((calendar.end - calendar.start).days + 1)
    for day, amount in daily_totals.collect():
        revenue[day] = amount
    return revenue


def _compute_response_curves(
    spend: DataFrame, calendar: Calendar, num_days: int
) -> DataFrame:
    """Compute each paid channel's daily response as a fraction of its maximum effect, concatenated across curves."""
    channel_spend = (
        spend.where(
            calendar.contains(F.col("spend_date")) & F.col("channel").isNotNull()
        )
        .groupBy("channel", "spend_date")
        .agg(F.sum("spend_usd").cast("double").alias("amount"))
        .where(F.col("amount") > 0)
        .groupBy("channel")
        .agg(
            F.sum("amount").alias("spend_usd"),
            F.map_from_entries(F.collect_list(F.struct("spend_date", "amount"))).alias(
                "by_day"
            ),
        )
    )
    scaled_spend = F.transform(
        calendar.days(),
        lambda day: F.zeroifnull(F.col("by_day")[day]) * num_days / F.col("spend_usd"),
    )

    def apply_adstock(carry_over: Column) -> Column:
        def append_day(acc: Column, daily_spend: Column) -> Column:
            return F.array_append(
                acc, carry_over * F.element_at(acc, -1) + (1 - carry_over) * daily_spend
            )

        return F.slice(
            F.aggregate(scaled_spend, F.array(F.lit(1.0)), append_day), 2, num_days
        )

    def apply_saturation(adstock: Column) -> Column:
        half_saturations = F.lit(list(_HALF_SATURATIONS))
        return F.flatten(
            F.transform(
                half_saturations, lambda k: F.transform(adstock, lambda x: x / (x + k))
            )
        )

    responses = F.flatten(
        F.transform(
            F.transform(F.lit(list(_CARRY_OVERS)), apply_adstock), apply_saturation
        )
    )
    return channel_spend.select(
        "channel", "spend_usd", responses.alias("responses"), F.lit(-1).alias("curve")
    )


def _compute_gram_matrix(channels: DataFrame, num_days: int) -> np.ndarray:
    """Sum the outer products of the channels' response vectors into a days-by-days Gram matrix."""

    def compute_partial_grams(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = np.stack(batch.response)
            yield pd.DataFrame(
                {"day": range(num_days), "products": list(responses.T @ responses)}
            )

    by_day = (
        channels.select("response")
        .mapInPandas(compute_partial_grams, "day int, products array<double>")
        .groupBy("day")
    )
    gram = np.zeros((num_days, num_days))
    for day, sums in by_day.agg(
        vector_to_array(Summarizer.sum(array_to_vector("products")))
    ).collect():
        gram[day] = sums
    return gram


def _build_residual_projection(num_days: int) -> np.ndarray:
    """Build the projection matrix that removes weekday effects, a linear trend and two annual harmonics."""
    day = np.arange(num_days)
    fourier_terms = [
        fn(2 * np.pi * harmonic * day / 365.25)
        for harmonic in (1, 2)
        for fn in (np.sin, np.cos)
    ]
    basis = np.linalg.qr(np.column_stack([np.eye(7)[day % 7], day, *fourier_terms])).Q
    return np.eye(num_days) - basis @ basis.T


def _clip_outliers(revenue: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Clip revenue to six median absolute deviations from the baseline so one promotion day cannot dominate the fit."""
    residuals = projection @ revenue
    threshold = 6 * np.median(np.abs(residuals))
    return revenue - residuals + residuals.clip(-threshold, threshold)


def _block_bootstrap(residuals: np.ndarray) -> np.ndarray:
    """Resample the residuals with a circular block bootstrap to preserve autocorrelation."""
    num_days = len(residuals)
    block_starts = np.random.default_rng(0).integers(
        num_days, size=(_BOOTSTRAP_SAMPLES, num_days // _BOOTSTRAP_BLOCK_DAYS + 1, 1)
    )
    return residuals[
        (block_starts + np.arange(_BOOTSTRAP_BLOCK_DAYS)).reshape(
            _BOOTSTRAP_SAMPLES, -1
        )[:, :num_days]
        % num_days
    ]


def _build_report(channels: DataFrame, num_days: int) -> DataFrame:
    total_response = F.aggregate("response", F.lit(0.0), lambda acc, x: acc + x)
    slope = F.aggregate("response", F.lit(0.0), lambda acc, x: acc + x * (1 - x))
    coef = F.col("size")
    total_spend = F.col("spend_usd")
    param_grid = product(_CARRY_OVERS, _HALF_SATURATIONS)
    carry_overs, half_saturations = (
        F.lit(list(values)) for values in zip(*param_grid, strict=True)
    )
    return channels.select(
        "channel",
        total_spend,
        (coef * total_response).alias("attributed_usd"),
        (F.col("size_low") * total_response).alias("attributed_low_usd"),
        (F.col("size_high") * total_response).alias("attributed_high_usd"),
        (coef * total_response / num_days).alias("daily_attributed_usd"),
        (coef * total_response / total_spend).alias("return_on_spend"),
        (coef * slope / total_spend).alias("marginal_return"),
        F.get(carry_overs, "curve").alias("carry_over"),
        (F.get(half_saturations, "curve") * total_spend / num_days).alias(
            "half_saturation_usd"
        ),
    )
