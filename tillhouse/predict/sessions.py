"""Web session scoring: checkout propensity and bot detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.sessions import event_time_if_type
from tillhouse.defaults import EVENT_TYPES
from tillhouse.functions.dates import time_bucket
from tillhouse.functions.text import url_channel, url_product_id
from tillhouse.models.intermediate import filter_valid_events
from tillhouse.operators.timeline import with_next_event
from tillhouse.predict.fitting import fit_glm, clipped_log1p
from tillhouse.storage.workspace import materialize

_FEATURE_WINDOW_SECONDS = 60
_BROWSING_TYPES = [event_type for event_type in EVENT_TYPES if event_type != "checkout"]

# Sessions with fewer steps than this can look scripted by chance.
_MIN_STEPS = 15
# Human users rarely leave a page this quickly.
_FAST_STEP_SECONDS = 2
# Longer gaps are idle time and are excluded when measuring timing regularity.
_PAUSE_SECONDS = 1800
# The coefficient of variation of gaps is about 1 for human users and far lower for timer-driven scripts.
_STEADY_VARIATION_THRESHOLD = 0.15
_CRAWL_PAGE_THRESHOLD = 200


def predict_checkout_propensity(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the checkout `probability` of sessions starting on or after the cutoff, using their first minute.

    Sessions that check out within that minute need no prediction and are excluded. Earlier sessions train the model.
    """
    session_features = materialize(
        _build_early_session_features(filter_valid_events(events, "session_id")),
        "openings",
    )
    features = {
        **{event_type: clipped_log1p(event_type) for event_type in _BROWSING_TYPES},
        "has_cart": F.col("add_to_cart") > 0,
        "has_product_view": F.col("product_view") > 0,
        "single_event": F.col("events") == 1,
        "signed_in": F.col("signed_in"),
        "from_campaign": F.col("from_campaign"),
        "active_share": F.col("active_seconds") / _FEATURE_WINDOW_SECONDS,
    }
    is_training = F.col("started_on") < cutoff
    probability = fit_glm(
        session_features.where(is_training), features, F.col("checked_out"), "binomial"
    )
    return session_features.where(~is_training).select(
        "session_id", "checked_out", probability.alias("probability")
    )


def _build_early_session_features(events: DataFrame) -> DataFrame:
    """Build first-minute features per session from deduplicated events, labeled by whether it checked out later."""
    started_at = F.col("started_at")
    event_at = F.col("event_at")
    window_end = started_at + F.lit(timedelta(seconds=_FEATURE_WINDOW_SECONDS))
    first_bucket = time_bucket(started_at, _FEATURE_WINDOW_SECONDS)
    # The window spans at most two time buckets. Adding the bucket to the join key avoids skew from long sessions.
    session_starts = (
        events.groupBy("session_id")
        .agg(
            F.min(event_at).alias("started_at"),
            F.min(event_time_if_type("checkout")).alias("checkout_at"),
        )
        .where(F.col("checkout_at").isNull() | (F.col("checkout_at") > window_end))
        .withColumn("slice", F.explode(F.array(first_bucket, first_bucket + 1)))
    )
    actions = events.select(
        "session_id",
        event_at,
        "event_type",
        F.col("customer_id").isNotNull().alias("signed_in"),
        url_channel(F.col("page_url")).isNotNull().alias("from_campaign"),
    )
    return (
        actions.distinct()
        .withColumn("slice", time_bucket(event_at, _FEATURE_WINDOW_SECONDS))
        .join(session_starts, ["session_id", "slice"])
        .where(event_at <= window_end)
        .groupBy(
            "session_id",
            started_at.cast("date").alias("started_on"),
            F.col("checkout_at").isNotNull().alias("checked_out"),
        )
        .agg(
            F.count("*").alias("events"),
            *[
                F.count(event_time_if_type(event_type)).alias(event_type)
                for event_type in _BROWSING_TYPES
            ],
            F.bool_or("signed_in").alias("signed_in"),
            F.bool_or("from_campaign").alias("from_campaign"),
            F.max(event_at - started_at).cast("bigint").alias("active_seconds"),
        )
    )


def detect_bots(events: DataFrame) -> DataFrame:
    """Return each session's timing and navigation metrics, an `is_bot` flag, and the matched rules in `reasons`.

    A step is a transition between consecutive distinct events. The rules are `fast` (most steps are very short),
    `steady` (evenly timed steps), `enumerating` (most steps go to an adjacent product id) and `sweeping` (hundreds of
    anonymous page changes with no cart activity). Detection is rule-based because there is no labeled training data.
    """
    actions = filter_valid_events(events, "session_id").select(
        "session_id",
        "event_at",
        F.xxhash64("page_url").alias("page"),
        url_product_id(F.col("page_url")).alias("product_id"),
        (
            F.col("customer_id").isNotNull()
            | F.col("event_type").isin("add_to_cart", "checkout")
        ).alias("is_personal"),
    )
    gap = F.col("gap")
    active_gap = F.when(gap <= _PAUSE_SECONDS, gap)
    is_adjacent_product = F.abs(F.col("next.product_id") - F.col("product_id")) == 1
    session_metrics = (
        with_next_event(
            actions,
            ["session_id"],
            "event_at",
            then_by=["product_id", "page", "is_personal"],
        )
        .withColumn(
            "gap",
            (F.col("next.event_at") - F.col("event_at"))
            .cast("decimal(18,6)")
            .cast("double"),
        )
        .groupBy("session_id")
        .agg(
            F.count(gap).alias("step_count"),
            F.count_if(F.col("next.page") != F.col("page")).alias("page_changes"),
            F.avg((gap <= _FAST_STEP_SECONDS).cast("int")).alias("fast_share"),
            F.try_divide(F.stddev_pop(active_gap), F.avg(active_gap)).alias(
                "gap_variation"
            ),
            F.try_divide(F.count_if(is_adjacent_product), F.count(gap)).alias(
                "adjacent_share"
            ),
            F.count(active_gap).alias("active_steps"),
            F.count_if("is_personal").alias("personal_events"),
        )
    )
    has_enough_steps = F.col("active_steps") >= _MIN_STEPS
    rules = {
        "fast": has_enough_steps & (F.col("fast_share") > 0.5),
        "steady": has_enough_steps
        & (F.col("gap_variation") < _STEADY_VARIATION_THRESHOLD),
        "enumerating": has_enough_steps & (F.col("adjacent_share") > 0.5),
        "sweeping": (F.col("page_changes") >= _CRAWL_PAGE_THRESHOLD)
        & (F.col("personal_events") == 0),
    }
    reasons = F.nullif(
        F.concat_ws(
            ",", *[F.when(condition, name) for name, condition in rules.items()]
        ),
        F.lit(""),
    )
    flagged_sessions = session_metrics.withColumns(
        {"is_bot": reasons.isNotNull(), "reasons": reasons}
    )
    return flagged_sessions.drop("active_steps", "personal_events")
