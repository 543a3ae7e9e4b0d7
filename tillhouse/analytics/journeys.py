"""Markov chain attribution over customer journeys (Anderl et al., 2016).

A journey is a customer's touchpoints leading up to an order (converting) or following their last order
(non-converting). Journeys are aggregated into channel transition counts, and the chain is solved in Spark on that
sparse table. Channels are free text from URLs, so their cardinality is unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.combine import union_all
from tillhouse.operators.inverse import compute_selected_inverse
from tillhouse.operators.timeline import with_next_event
from tillhouse.storage.workspace import materialize

# Sentinel for the conversion state. Channel names are never empty, so it cannot collide with one.
_CONVERSION_STATE = ""


def count_channel_transitions(touchpoints: DataFrame, orders: DataFrame) -> DataFrame:
    """Count transitions from each `channel` to `next_channel` or to the journey's end. `won` marks conversions."""
    timeline = union_all(
        [
            touchpoints.select(
                "customer_id",
                F.col("touched_at").alias("at"),
                F.lit(False).alias("is_order"),
                "channel",
            ),
            orders.select(
                "customer_id",
                F.col("ordered_at").alias("at"),
                F.lit(True).alias("is_order"),
            ),
        ]
    )
    is_conversion = F.col("next.is_order").eqNullSafe(True)
    return (
        with_next_event(
            timeline, ["customer_id"], "at", then_by=["is_order", "channel"]
        )
        .where(~F.col("is_order"))
        .groupBy(
            "channel",
            F.col("next.channel").alias("next_channel"),
            is_conversion.alias("won"),
        )
        .agg(F.count("*").alias("steps"))
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and its share of the total across channels.

    The removal effect is the fraction of conversions lost if journeys ended on reaching the channel.

    A single matrix inversion covers all channels. The matrix is the diagonal of touchpoint counts minus the transition
    counts. In the inverse, the entry from a channel to the conversion state is the probability of converting from that
    channel, and the diagonal entry is the reciprocal of the expected number of journeys that reach it.
    """
    transitions = materialize(transitions, "journey-steps")
    source = F.col("channel")
    conversion = F.lit(_CONVERSION_STATE)
    target = F.when(F.col("won"), conversion).otherwise(F.col("next_channel"))
    stacked_entries = F.stack(
        F.lit(3),
        source,
        source,
        "steps",
        source,
        target,
        -F.col("steps"),
        source,
        conversion,
        F.expr("0L"),
    )
    entries = transitions.select(
        stacked_entries.alias("source", "target", "value")
    ).where(F.isnotnull("target"))
    inverse = compute_selected_inverse(
        entries.union(
            transitions.sparkSession.range(1).select(conversion, conversion, F.lit(1))
        )
    )

    def get_inverse_entry(target_state: Column) -> Column:
        return F.max(F.when(F.col("target") == target_state, F.col("value")))

    conversions_via_channel = (
        get_inverse_entry(conversion) / get_inverse_entry(F.col("source"))
    ).alias("through")
    channel_conversions = inverse.groupBy(F.col("source").alias("channel")).agg(
        conversions_via_channel
    )
    counts = transitions.groupBy("channel").agg(
        F.sum("steps").alias("touch_count"), F.expr("sum(steps * int(won)) AS wins")
    )
    channels = counts.join(channel_conversions, "channel")
    total_conversions, total_credit = (
        F.lit(total or None)
        for total in channels.agg(F.sum("wins"), F.sum("through")).first()
    )
    return channels.select(
        "channel",
        "touch_count",
        (F.col("through") / total_conversions).alias("removal_effect"),
        (F.col("through") / total_credit).alias("credit_share"),
    )
