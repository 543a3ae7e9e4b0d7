"""Test query plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_sorted_rows, session_settings
from tillhouse.analytics import jobs as analytics
from tillhouse.models import jobs as models
from tillhouse.models import intermediate, marts
from tillhouse.models.intermediate import order_items_enriched
from tillhouse.models.warehouse import inputs
from tillhouse.operators.combine import (
    broadcast_if_small,
    join_skewed_to_aggregate,
    join_on_nullable_key,
)
from tillhouse.operators.keyset import key_set
from tillhouse.operators.timeline import asof_join
from tillhouse.plans import jobs as plans
from tillhouse.quality import jobs as quality
from tillhouse.session import JOB_SETTINGS
from tillhouse.streaming.events import ValidationSink

NUM_ROWS = 300_000


@pytest.fixture
def like_a_cluster(spark):
    """Simulate large inputs by disabling automatic broadcast joins and lowering AQE partition size thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with session_settings(spark, settings):
        yield


def create_skewed_df(spark, key):
    return spark.range(NUM_ROWS, numPartitions=8).withColumn(
        key, F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id"))
    )


def test_order_enrichment_uses_skew_join_and_broadcasts_rates(
    spark, small_dir, like_a_cluster
):
    items_df = create_skewed_df(spark, "order_id").selectExpr(
        "id AS order_item_id",
        "order_id",
        "id AS product_id",
        "id AS quantity",
        "1.00 AS unit_price_usd",
    )
    enriched_df = order_items_enriched(
        items_df, *inputs(spark, small_dir, "stg_orders", "int_fx_daily_rates")
    )
    plan = get_executed_plan(marts.fct_orders(enriched_df))
    assert "skew=true" in plan
    assert re.search(r"BroadcastHashJoin \[order_date", plan)


def test_join_to_own_aggregate_uses_skew_join(spark, like_a_cluster):
    df = create_skewed_df(spark, "key")
    joined_df = join_skewed_to_aggregate(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.agg(F.max(F.col("id") + F.col("count")))
    )


def test_asof_join_is_lazy_and_handles_timestamp_skew(spark, like_a_cluster):
    timestamp_sql = (
        "TIMESTAMP_NTZ '2025-01-01 00:00:00' + make_dt_interval(0, 0, 0, tick / 100) AS"
    )
    probes_df = create_skewed_df(spark, "tick").selectExpr(
        "tick % 2 AS key", f"{timestamp_sql} asked_at", "id"
    )
    events_df = (
        spark.range(100)
        .toDF("tick")
        .selectExpr("tick % 2 AS key", f"{timestamp_sql} at")
    )
    asof_join(
        probes_df.where("assert_true(id < 0) IS NULL"),
        events_df,
        ["key"],
        "asked_at",
        "at",
    )
    joined_df = asof_join(probes_df, events_df, ["key"], "asked_at", "at")
    assert "skew=true" in get_executed_plan(joined_df.agg(F.max(F.struct("at", "id"))))


def test_null_join_keys_are_distributed_across_partitions(spark, like_a_cluster):
    df = create_skewed_df(spark, "key").withColumn("key", F.nullif("key", F.lit(7)))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_on_nullable_key(
            df, spark.range(10).selectExpr("id AS key", "id AS found"), "key", ["id"]
        )
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("found"))
            .collect()
        )
    assert (
        sum(row[1] for row in partition_counts),
        sum(row[2] for row in partition_counts),
    ) == (NUM_ROWS, 5)
    assert max(row[1] for row in partition_counts) < NUM_ROWS / 20


def test_validation_distributes_skewed_customer_events_across_partitions(
    spark, tmp_path, monkeypatch, like_a_cluster
):
    events_df = create_skewed_df(spark, "customer_id").selectExpr(
        "id AS event_id",
        "'s' AS session_id",
        "customer_id",
        "'search' AS event_type",
        "'/' AS page_url",
        "'2025-01-01T00:00:00' AS event_timestamp",
        "TIMESTAMP_NTZ '2025-01-02 00:00:00' AS _loaded_at",
    )
    sink = ValidationSink(
        spark, str(tmp_path), spark.range(3, NUM_ROWS).toDF("customer_id")
    )
    partition_counts = []

    def record_partition_counts(df, _):
        partition_counts.extend(
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(sink.clean, "commit", record_partition_counts)
    sink.apply(events_df, 0)
    assert collect_sorted_rows(sink.result(), "verdict", "row_count") == [
        ("ok", NUM_ROWS - 2),
        ("unknown_customer", 2),
    ]
    assert max(partition_counts) < NUM_ROWS / 6


@pytest.mark.parametrize("job", [plans.warehouse_build, quality.quality_marts])
def test_order_lines_join_runs_once_per_job(spark, small_dir, monkeypatch, job):
    row_counter = spark.sparkContext.accumulator(0)
    order_lines = intermediate.order_lines
    counting_udf = F.udf(
        lambda *_: row_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    expected = order_lines(
        *inputs(spark, small_dir, "stg_order_items", "stg_orders")
    ).count()
    counting_filter = counting_udf("quantity", "order_date")
    monkeypatch.setattr(
        intermediate,
        "order_lines",
        lambda *dfs: order_lines(*dfs).where(counting_filter),
    )
    job(spark, small_dir).collect()
    assert row_counter.value == expected


def test_batch_keys_are_pushed_down_as_range_filter(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with key_set(spark.range(5, 8).toDF("order_id")) as keys:
            plan = get_executed_plan(keys.pick(*inputs(spark, small_dir, "stg_orders")))
    assert "GreaterThanOrEqual(order_id,5), LessThanOrEqual(order_id,7)" in plan


def test_session_settings_are_applied_by_jobs_but_not_readers(spark, small_dir):
    session, (config_key,) = spark.newSession(), JOB_SETTINGS
    inputs(session, small_dir, "stg_orders")
    assert session.conf.get(config_key, None) is None
    models.stg_orders(session, small_dir)
    assert session.conf.get(config_key) == JOB_SETTINGS[config_key]


def test_broadcast_if_small_respects_size_threshold(spark, like_a_cluster):
    df = spark.range(100).withColumn("text", F.repeat(F.col("id").cast("string"), 500))
    assert "Broadcast" in get_executed_plan(
        spark.range(10).join(broadcast_if_small(df, max_bytes=200_000), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        spark.range(10).join(broadcast_if_small(df, max_bytes=50_000), "id")
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "ReadSchema: struct<channel:string>" in get_executed_plan(
            models.dim_channels(spark, small_dir)
        )
        assert "PushedFilters: [IsNull(event_id)]" in get_executed_plan(
            quality.check_not_null(spark, small_dir)
        )
        assert "page_url" not in get_executed_plan(
            analytics.pre_order_activity(spark, small_dir)
        )


def test_top_products_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_executed_plan(analytics.top_products(spark, small_dir)),
    )


def test_check_suite_scans_each_table_once(spark, small_dir):
    assert (
        get_executed_plan(quality.source_contract(spark, small_dir)).count("FileScan")
        == 4
    )
