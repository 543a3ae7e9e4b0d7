"""Test the timeline operators against brute-force results, using events that often tie and span time buckets."""

from datetime import datetime, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillhouse.operators.timeline import (
    Measure,
    asof_join,
    compute_running_measures,
    sessionize,
    with_next_event,
)
from tillhouse.session import create_local_df


def random_events(seed, count, keys):
    rng = Random(seed)

    def random_timestamp():
        return datetime(2025, 3, 8, 20) + timedelta(
            minutes=10 * rng.randrange(50), microseconds=rng.choice([0, 0, 0, 1, -1])
        )

    return [
        (rng.choice(keys), random_timestamp(), rng.randrange(5)) for _ in range(count)
    ]


EVENTS = random_events(1, 150, [1, 1, 1, 1, 1, 2, 3, 4])
PROBES = random_events(2, 200, [1, 1, 2, 3, 5])


@pytest.fixture
def events(spark):
    return create_local_df(spark, EVENTS, "key int, at timestamp_ntz, value int")


@pytest.fixture
def probes(spark):
    return create_local_df(spark, PROBES, "key int, asked_at timestamp_ntz, tag int")


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("reverse", [False, True])
def test_running_totals(events, probes, inclusive, reverse):
    def expected_total(key, probe_ts):
        values = [
            v
            for k, ts, v in EVENTS
            if k == key
            and (inclusive if ts == probe_ts else (ts > probe_ts) == reverse)
        ]
        return sum(values) if values else None

    measures = {"total": Measure(F.sum("value"), F.sum)}
    totals = compute_running_measures(
        probes,
        events,
        ["key"],
        "asked_at",
        "at",
        measures,
        inclusive=inclusive,
        reverse=reverse,
    )
    assert_rows_equal(
        totals, [(*probe, expected_total(*probe[:2])) for probe in PROBES]
    )


@pytest.mark.parametrize("within", [None, timedelta(minutes=20)])
@pytest.mark.parametrize("direction", ["backward", "forward", "backward_else_forward"])
def test_asof_join(events, probes, direction, within):
    def expected_match(key, probe_ts):
        candidates = [
            (abs(ts - probe_ts), ts, value) for k, ts, value in EVENTS if k == key
        ]
        earlier = [row for row in candidates if row[1] <= probe_ts]
        later = [row for row in candidates if row[1] >= probe_ts]
        nearest = min(
            {"backward": earlier, "forward": later}.get(direction, earlier or later),
            default=None,
        )
        return (
            nearest[1:]
            if nearest and (within is None or nearest[0] <= within)
            else (None, None)
        )

    joined = asof_join(
        probes, events, ["key"], "asked_at", "at", direction=direction, within=within
    )
    assert_rows_equal(
        joined, [(*probe, *expected_match(*probe[:2])) for probe in PROBES]
    )


def test_asof_join_matches_all_duplicate_probes_under_skew(spark, events, probes):
    key, ts, value = min(EVENTS)
    duplicate_probes = create_local_df(
        spark, [(key, ts, -1)] * 10_001, probes.schema.toDDL()
    )
    baseline_rows = asof_join(probes, events, ["key"], "asked_at", "at").collect()
    joined = asof_join(
        probes.union(duplicate_probes), events, ["key"], "asked_at", "at"
    )
    assert_rows_equal(joined, baseline_rows + [(key, ts, -1, ts, value)] * 10_001)


def test_with_next_event(events):
    distinct_events = sorted(set(EVENTS))
    next_events = [
        next_event[1:] if next_event[0] == event[0] else None
        for event, next_event in zip(
            distinct_events, [*distinct_events[1:], (None,)], strict=True
        )
    ]
    assert_rows_equal(
        with_next_event(events, ["key"], "at", ["value"]),
        [
            (*event, next_event)
            for event, next_event in zip(distinct_events, next_events, strict=True)
        ],
    )


@pytest.mark.parametrize(
    "gap",
    [timedelta(minutes=10), timedelta(minutes=30), timedelta(seconds=1199.999999)],
)
def test_sessionize(events, gap):
    expected = []
    for key, rows in groupby(sorted(EVENTS), lambda event: event[0]):
        sessions = []
        for _, ts, _ in rows:
            if not sessions or ts - sessions[-1][-1] > gap:
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (key, number, times[0], times[-1], len(times))
            for number, times in enumerate(sessions, 1)
        ]
    assert_rows_equal(
        sessionize(
            events, ["key"], "at", gap, {"events": Measure(F.count("*"), F.sum)}
        ),
        expected,
    )
