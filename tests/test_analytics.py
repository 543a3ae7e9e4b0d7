"""Tests for analytics reports that have no exact SQL equivalent."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from tests.support import assert_rows_equal, query, write_tables
from tillhouse.analytics import jobs, revenue


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_audience_estimates_are_within_five_percent(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    exact_counts = sorted(
        query(data_dir, "SELECT * FROM exact_active_audience").fetchall()
    )
    expected = [
        (day, *[n and pytest.approx(n, rel=0.05, abs=2) for n in counts])
        for day, *counts in exact_counts
    ]
    assert (
        sorted(jobs.approx_active_audience(spark, data_dir, str(tmp_path)).collect())
        == expected
    )

    estimated_total_df = spark.sql(
        "SELECT hll_sketch_estimate(hll_union_agg(sessions)) FROM marts.daily_audience_sketches"
    )
    total_sessions = query(data_dir, "SELECT count(*) FROM session_summary").fetchall()[
        0
    ][0]
    assert estimated_total_df.first()[0] == pytest.approx(total_sessions, rel=0.05)


def assert_approx_quantiles(row, values):
    assert row.order_count == len(values)
    for quantile, estimate in zip((0.5, 0.9, 0.99), row[-3:], strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (quantile + 0.005) * len(
            values
        )
        assert sum(value <= estimate for value in values) >= (quantile - 0.005) * len(
            values
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_quantiles_are_order_values_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    values_by_group = {
        row[:2]: row[2]
        for row in query(data_dir, "SELECT * FROM monthly_order_values").fetchall()
    }
    for row in jobs.approx_order_value_quantiles(spark, data_dir).collect():
        assert_approx_quantiles(row, values_by_group.pop(row[:2]))
    assert not values_by_group


def test_quantiles_are_accurate_when_group_exceeds_sketch_capacity(spark):
    order_ids_df = spark.range(200_000, numPartitions=16).toDF("order_id")
    orders_df = order_ids_df.selectExpr(
        "*", "DATE '2025-01-01' AS order_date", "'USD' AS currency_code"
    )
    lines_df = order_ids_df.selectExpr(
        "*", "order_id * order_id % 99991 AS quantity", "1.00 AS unit_price_usd"
    )
    assert_approx_quantiles(
        revenue.estimate_order_value_quantiles(orders_df, lines_df).first(),
        [n * n % 99991 for n in range(200_000)],
    )


def conversion_probability(transitions, removed_channel=None):
    """Compute the probability of reaching `won` from `start` using value iteration."""
    outgoing_counts = Counter(state for state, _ in transitions.elements())
    win_probs = {}
    for _ in range(2000):
        prev_probs = win_probs
        win_probs = defaultdict(float, {("won",): 1.0})
        for (state, next_state), count in transitions.items():
            if state != removed_channel:
                win_probs[state] += (
                    count / outgoing_counts[state] * prev_probs.get(next_state, 0.0)
                )
    return win_probs[("start",)]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_removal_effects_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    transitions, touch_counts = Counter(), Counter()
    for channels, is_won in query(
        data_dir, "SELECT * FROM customer_journeys"
    ).fetchall():
        touch_counts.update(channels)
        transitions.update(
            pairwise([("start",), *channels, ("won",) if is_won else ("lost",)])
        )
    effects = {
        channel: 1
        - conversion_probability(transitions, channel)
        / conversion_probability(transitions)
        for channel in touch_counts
    }
    expected = [
        (channel, touch_counts[channel], effect, effect / sum(effects.values()))
        for channel, effect in effects.items()
    ]
    assert_rows_equal(jobs.markov_channel_attribution(spark, data_dir), expected)


def test_attribution_is_null_without_conversions(spark, tmp_path):
    event = (
        1,
        "s",
        1,
        "page_view",
        "/?utm_source=mail",
        "2025-01-01T00:00:00",
        datetime(2025, 1, 1),
    )
    assert_rows_equal(
        jobs.markov_channel_attribution(
            spark, write_tables(tmp_path, web_events=[event, event])
        ),
        [("mail", 1, None, None)],
    )


def test_attribution_scales_to_thousands_of_sources(spark, tmp_path):
    start, n_sources = datetime(2025, 1, 1), 5000
    events = [
        (
            n,
            "s",
            n // 2,
            "page_view",
            f"/?utm_source={channel}",
            str(start + timedelta(minutes=2 * n + step)),
            start,
        )
        for n in range(n_sources)
        for step, channel in enumerate([f"site{n}", "mail"] if n % 2 else [f"site{n}"])
    ]
    orders = [
        (n, n, datetime(2025, 6, 1), "placed", "USD", start)
        for n in range(0, n_sources // 2, 5)
    ]
    attribution_df = jobs.markov_channel_attribution(
        spark, write_tables(tmp_path, web_events=events, shop_orders=orders)
    )
    expected_site_rows = [
        (f"site{n}", 1, 2 / n_sources, 2 / n_sources / 3) for n in range(n_sources)
    ]
    assert_rows_equal(
        attribution_df, [("mail", n_sources // 2, 1.0, 1 / 3), *expected_site_rows]
    )
