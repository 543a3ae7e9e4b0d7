from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, query, collect_sorted_rows
from tillhouse import schemas
from tillhouse.quality import checks, jobs, violations
from tillhouse.quality.profile import find_heavy_hitters
from tillhouse.quality.timeliness import check_freshness
from tillhouse.session import create_local_df


def test_report_failure_counts_match_violation_rows(spark):
    amounts = ["1.00", "1.01", "1.02", "9.00", "0.98"]
    orders = create_local_df(
        spark, enumerate(map(Decimal, amounts)), "id bigint, amount decimal(20,2)"
    )
    item_rows = [
        (0, "ok"),
        (1, "odd"),
        (2, "odd"),
        (4, None),
        (7, ""),
        (7, "ok"),
        (7, "ok"),
        (None, "ok"),
        (None, "ok"),
    ]
    items = create_local_df(
        spark,
        [(*row, Decimal(1)) for row in item_rows],
        "id bigint, state string, amount decimal(20,2)",
    )
    violations_by_check = {
        checks.NotNull("items", "id"): violations.not_null(items, "id"),
        checks.Unique("items", "id"): violations.find_duplicates(items, "id"),
        checks.AcceptedValues("items", "state", ("ok",)): violations.accepted_values(
            items, "state", ["ok"]
        ),
        checks.Expression("items", "id", "id < 4"): violations.find_rule_violations(
            items, ["id < 4"]
        ),
        checks.Relationship("items", "id", "orders", "id"): violations.find_orphans(
            items, "id", orders, "id"
        ),
        checks.Reconcile(
            "orders", "amount", "items", "id"
        ): violations.find_amount_mismatches(orders, items, "id", "amount"),
    }
    expected = {
        "not_null": 2,
        "unique": 1,
        "accepted_values": 2,
        "expression": 4,
        "relationships": 3,
        "reconcile": 2,
    }
    report = checks.run_checks(
        list(violations_by_check), {"orders": orders, "items": items}
    )
    assert dict(collect_sorted_rows(report, "check_name", "failures")) == expected
    assert {
        check.name: df.count() for check, df in violations_by_check.items()
    } == expected


def test_freshness_thresholds_are_exclusive(spark):
    now, day = datetime(2025, 3, 10, 2, 30), 86400
    status_by_age = {
        -5: "pass",
        0: "pass",
        day + 0.9: "pass",
        day + 1: "warn",
        2 * day: "warn",
        2 * day + 1: "error",
    }
    rows_per_table = [
        [(now - timedelta(seconds=age),), (datetime(2020, 1, 1),)]
        for age in status_by_age
    ] + [[]]
    raw_tables = {
        name: create_local_df(spark, rows, "_loaded_at timestamp_ntz")
        for name, rows in zip(schemas.RAW_TABLES, rows_per_table, strict=True)
    }
    expected = [(int(age), status) for age, status in status_by_age.items()] + [
        (None, "error")
    ]
    assert_rows_equal(
        check_freshness(raw_tables, now).select("age_seconds", "status"), expected
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_column_profile_has_exact_counts_and_approximate_cardinality(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    profile = jobs.approx_column_profile(spark, data_dir).collect()
    assert len(profile) == 37
    for table, column, *counts, approx_distinct in profile:
        empty_count_sql = f"count(*) FILTER ({column}::VARCHAR = '')"
        metrics_sql = f"count(*), count(*) - count({column}), {empty_count_sql}, count(DISTINCT {column})"
        *exact_counts, exact_distinct = query(
            data_dir, f"SELECT {metrics_sql} FROM {table}"
        ).fetchall()[0]
        assert counts == exact_counts
        assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_heavy_hitters_are_complete_and_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    events = query(
        data_dir,
        "SELECT customer_id::VARCHAR AS customer_id, session_id, page_url FROM web_events",
    )
    rows = events.fetchall()
    counts = Counter(
        cell
        for row in rows
        for cell in zip(events.columns, row, strict=True)
        if cell[1] is not None
    )
    estimates = {
        row[:2]: row.estimated_rows
        for row in jobs.approx_heavy_hitters(spark, data_dir).collect()
    }
    assert {
        cell for cell, count in counts.items() if count >= 0.005 * len(rows)
    } <= estimates.keys()
    for cell, estimate in estimates.items():
        assert counts[cell] >= 0.004 * len(rows)
        assert estimate == pytest.approx(counts[cell], abs=0.001 * len(rows))


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    num_rows, bucket = 1_000_000, F.col("id") % 10_000
    value = (
        F.when(bucket < 3000, None)
        .when(bucket < 4000, "")
        .when(bucket < 4050, "just enough")
        .when(bucket < 4089, "too few")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(num_rows, numPartitions=300).withColumn("text", value)
    heavy_hitters = collect_sorted_rows(find_heavy_hitters(df, ["id", "text"], 0.005))
    assert heavy_hitters == [
        ("text", "", pytest.approx(100_000, abs=1000)),
        ("text", "just enough", pytest.approx(5000, abs=1000)),
    ]
