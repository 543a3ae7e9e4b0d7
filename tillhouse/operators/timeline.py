"""Operators on time-ordered events: running totals, as-of joins, next-event lookups and sessionization.

A plain window by key would sort a hot key's whole history in one task. Instead, events are pre-aggregated by timestamp
and each key is partitioned into one-minute slices that are processed independently. State is carried between slices by
one window over the minutes of each day and another over days. Keys and timestamps must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import time_bucket
from tillhouse.operators.combine import union_all

SLICE_SECONDS = 60
_SLICES_PER_DAY = 24 * 3600 // SLICE_SECONDS


@dataclass(frozen=True)
class Measure:
    """An aggregate over events that can be computed by merging partial aggregates.

    `aggregate` reduces rows and `combine` merges the partial results, e.g. `count` and `sum`. In a running aggregate,
    a probe with no preceding event gets `fallback` over all partial results of its key, or null if it is not set.
    """

    aggregate: Column
    combine: Callable[[str], Column]
    fallback: Callable[[str], Column] | None = None


def compute_running_measures(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    measures: Mapping[str, Measure],
    *,
    inclusive: bool = True,
    reverse: bool = False,
    salt: Sequence[str] = (),
) -> DataFrame:
    """For each probe row, aggregate its key's events up to its timestamp, or from its timestamp on if `reverse`.

    Events at exactly the probe's timestamp count if `inclusive`. Probes and events are unioned in time order rather
    than range-joined, so the cost is that of a sort. Probes are deduplicated by key and timestamp, and the results are
    joined back, with adaptive query execution (AQE) splitting skewed partitions. AQE detects skew by size in bytes, so
    if probes may be identical in every column, pass `salt`: stored columns that distinguish them.
    """
    sort_order = F.desc_nulls_first if reverse else F.asc_nulls_first
    event_aggregates = events.groupBy(*keys, F.col(event_time_col).alias("_at")).agg(
        *[measure.aggregate.alias(name) for name, measure in measures.items()],
        F.lit(False).alias("_probe"),
    )
    distinct_probes = (
        probes.select(
            *keys,
            *salt,
            F.col(probe_time_col).alias("_at"),
            F.lit(True).alias("_probe"),
        )
        .dropna()
        .distinct()
    )
    timeline = union_all([event_aggregates, distinct_probes]).withColumn(
        "_slice", time_bucket(F.col("_at"), SLICE_SECONDS)
    )

    # A carry-in row has a null timestamp, so it sorts first in its slice.
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(sort_order("_at"), F.asc("_probe") if inclusive else F.desc("_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    probe_results = (
        union_all(
            [timeline, _build_carry_in_rows(timeline, keys, measures, sort_order)]
        )
        .withColumns(
            {
                name: measure.combine(name).over(running_window)
                for name, measure in measures.items()
            }
        )
        .where("_probe")
        .select(*keys, *salt, F.col("_at").alias(probe_time_col), *measures)
    )
    return probes.join(probe_results, [*keys, *salt, probe_time_col], "left").select(
        *probes.columns, *measures
    )


def _build_carry_in_rows(
    timeline: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    sort_order: Callable[[str], Column],
) -> DataFrame:
    """Return one row per slice containing a probe, with the measures aggregated over all preceding slices."""
    fallbacks = {
        f"_{name}": measure.fallback
        for name, measure in measures.items()
        if measure.fallback
    }

    def aggregate_by_period(df: DataFrame, period_col: str) -> DataFrame:
        return df.groupBy(*keys, period_col).agg(
            F.bool_or("_probe").alias("_probe"),
            *[measure.combine(name).alias(name) for name, measure in measures.items()],
            *[fallback(name).alias(name) for name, fallback in fallbacks.items()],
        )

    def compute_carry_in(
        df: DataFrame, within: Sequence[str], period_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*keys, *within).orderBy(sort_order(period_col))
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {}
        for name, measure in measures.items():
            columns[name] = measure.combine(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )
            if measure.fallback and not within:
                columns[name] = F.coalesce(
                    columns[name], measure.fallback(f"_{name}").over(full_window)
                )
        return (
            df.withColumns(columns).where("_probe").select(*keys, period_col, *measures)
        )

    slices = aggregate_by_period(
        timeline.withColumns({name: F.col(name[1:]) for name in fallbacks}), "_slice"
    )
    slices = slices.withColumn("_day", F.floor(F.col("_slice") / _SLICES_PER_DAY))
    return compute_carry_in(
        union_all(
            [slices, compute_carry_in(aggregate_by_period(slices, "_day"), [], "_day")]
        ),
        ["_day"],
        "_slice",
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    direction: Literal["backward", "forward", "backward_else_forward"] = "backward",
    within: timedelta | None = None,
    salt: Sequence[str] = (),
) -> DataFrame:
    """Left-join each row to the nearest right row with the same key in the given time `direction`.

    Equal timestamps match, and the `within` tolerance is inclusive. Ties between right rows with the same timestamp
    go to the lowest row, compared column by column. For `salt`, see `compute_running_measures`.
    """
    value_cols = [
        right_time_col,
        *(column for column in right.columns if column not in (*keys, right_time_col)),
    ]
    min_row = F.min(F.struct(*value_cols))
    nearest = {
        "backward": Measure(min_row, F.max),
        "forward": Measure(min_row, F.min),
        "backward_else_forward": Measure(min_row, F.max, fallback=F.min),
    }[direction]
    is_forward = direction == "forward"
    joined = compute_running_measures(
        left,
        right,
        keys,
        left_time_col,
        right_time_col,
        {"_match": nearest},
        reverse=is_forward,
        salt=salt,
    )
    match = F.col("_match")
    if within is not None:
        match = F.when(
            F.abs(match[right_time_col] - F.col(left_time_col)) <= F.lit(within), match
        )
    return joined.select(
        *left.columns, *[match[column].alias(column) for column in value_cols]
    )


def with_next_event(
    events: DataFrame, keys: Sequence[str], time_col: str, then_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate events by key, timestamp and `then_by`, and add the following event as the struct `next`."""
    distinct_events = events.select(*keys, time_col, *then_by).distinct()
    distinct_events = distinct_events.select(
        *keys,
        time_bucket(F.col(time_col), SLICE_SECONDS).alias("_slice"),
        F.struct(time_col, *then_by).alias("_item"),
    )
    # Copy the next slice's first event into each slice so that `lead` works across slice boundaries.
    distinct_events = distinct_events.withColumn("_probe", F.lit(True))
    carry_in_rows = _build_carry_in_rows(
        distinct_events,
        keys,
        {"_item": Measure(F.min("_item"), F.min)},
        F.desc_nulls_first,
    )
    return (
        union_all([distinct_events, carry_in_rows.where(F.isnotnull("_item"))])
        .withColumn(
            "next",
            F.lead("_item").over(Window.partitionBy(*keys, "_slice").orderBy("_item")),
        )
        .where("_probe")
        .select(*keys, "_item.*", "next")
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Split each key's events into sessions at inactivity longer than `gap`. Null is a valid key value here.

    Returns a 1-based `session_no`, `started_at`, `ended_at` and the measures. A slice as wide as the gap cannot span
    two sessions, so events are pre-aggregated to one row per slice before sorting.
    """
    if gap < timedelta(seconds=1):
        raise ValueError(f"The gap must be at least a second, not {gap}")
    slices = events.groupBy(
        *keys, time_bucket(F.col(time_col), int(gap.total_seconds())).alias("_slice")
    ).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *[measure.aggregate.alias(name) for name, measure in measures.items()],
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    is_same_session = F.col("started_at") - F.lag("ended_at").over(window) <= F.lit(gap)
    return (
        slices.withColumn("_starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn(
            "session_no",
            F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[measure.combine(name).alias(name) for name, measure in measures.items()],
        )
    )
