import shutil
from datetime import date, datetime
from random import Random
from unittest.mock import patch

import pytest

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    count_scanned_files,
    stop_at_commit,
    write_tables,
)
from tillhouse.models.warehouse import inputs
from tillhouse.sources.tables import stream_table
from tillhouse.storage.versioned import VersionedTable
from tillhouse.streaming import jobs
from tillhouse.streaming.carts import AbandonedCartSink
from tillhouse.streaming.events import ValidationSink
from tillhouse.streaming.orders import CheckoutOrderSink, union_checkouts_and_orders

LOAD_TIMESTAMP = datetime(2026, 1, 1)


def make_event(event_type, event_at, customer_id=None, event_id=1):
    return event_id, "s", customer_id, event_type, "/", event_at, LOAD_TIMESTAMP


@pytest.mark.parametrize(
    ("job", "streams", "tables_written"),
    [
        (jobs.stream_event_dedup, ["web_events"], 1),
        (jobs.stream_hourly_traffic, ["web_events"], 1),
        (jobs.stream_abandoned_carts, ["web_events"], 2),
        (jobs.stream_event_validation, ["web_events"], 3),
        (jobs.stream_daily_revenue, ["shop_order_items"], 1),
        (jobs.stream_order_status_totals, ["order_updates"], 2),
        (jobs.stream_checkout_orders, ["web_events", "shop_orders"], 2),
    ],
)
def test_handles_out_of_order_data_and_mid_batch_failure(
    spark, tmp_path, job, streams, tables_written
):
    tables = generate_edge_case_tables(seed=4)
    output_dir = str(tmp_path / "out")
    shuffled = {
        name: Random(0).sample(tables[name], len(tables[name])) for name in streams
    }
    data_dir = write_tables(
        tmp_path / "in", **tables | {name: rows[::2] for name, rows in shuffled.items()}
    )
    job(spark, data_dir, output_dir)

    for name, rows in shuffled.items():
        add_parquet_file(data_dir, name, rows[1::2])
    with stop_at_commit(tables_written):
        job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, job.__name__)


@pytest.mark.parametrize(
    "unwritten",
    [["checkpoint/commits"], ["checkpoint/commits", "fct_web_events/_spark_metadata"]],
)
def test_event_fact_recovers_from_failure_between_write_and_commit(
    spark, tmp_path, unwritten
):
    events = generate_edge_case_tables(seed=4)["web_events"]
    output_dir = tmp_path / "out"
    data_dir = write_tables(tmp_path / "in")
    for batch in (events[::2], events[1::2]):
        add_parquet_file(data_dir, "web_events", batch)
        jobs.stream_fct_web_events(spark, data_dir, str(output_dir))

    # Simulate a failure during the second batch by deleting its log entries and their checksums.
    for log_dir in unwritten:
        for filename in ("1", ".1.crc"):
            (output_dir / "streams/event_fact" / log_dir / filename).unlink()
    assert_matches_sql(
        jobs.stream_fct_web_events(spark, data_dir, str(output_dir)),
        data_dir,
        "stream_fct_web_events",
    )


def test_event_fact_writes_one_file_per_day_per_batch_and_supports_partition_pruning(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in")
    for _ in range(4):
        add_parquet_file(
            data_dir,
            "web_events",
            [make_event("search", f"2025-03-0{day}T12:00:00") for day in (1, 2, 3)],
        )
    fact = jobs.stream_fct_web_events(spark, data_dir, str(tmp_path / "out"))
    partition_dirs = sorted(path.split("/")[-2] for path in fact.inputFiles())
    assert partition_dirs == [f"event_date_key=2025030{day}" for day in (1, 2, 3)]
    assert count_scanned_files(fact.where("event_date_key = 20250302")) == 1


def test_carts_and_checkouts_write_one_file_per_day_regardless_of_state_partitions(
    spark, tmp_path
):
    events = [
        (
            1,
            f"s{day}-{session_number}",
            None,
            event_type,
            "/",
            f"2025-03-0{day}T{time}:00",
            LOAD_TIMESTAMP,
        )
        for day in (1, 2, 3)
        for session_number in range(40)
        for event_type, time in [("checkout", "09:00"), ("add_to_cart", "12:00")]
    ]
    data_dir = write_tables(tmp_path / "in", web_events=events)
    output_dir = tmp_path / "out"
    assert jobs.stream_abandoned_carts(spark, data_dir, str(output_dir)).count() == 120
    for table in ("abandoned_carts", "checkout_hours"):
        partition_dirs = sorted(
            path.parent.name
            for path in (output_dir / "streams/carts" / table).rglob("*.parquet")
        )
        assert partition_dirs == [f"day=2025030{day}" for day in (1, 2, 3)]


def test_late_checkout_scans_only_affected_day_partition(spark, tmp_path):
    def make_session_event(month, event_type, time):
        return (
            1,
            f"s{month}",
            None,
            event_type,
            "/",
            f"2025-{month:02}-05T{time}:00",
            LOAD_TIMESTAMP,
        )

    steps = [("checkout", "09:00"), ("add_to_cart", "12:00")]
    events = [
        make_session_event(month, *step) for month in range(1, 13) for step in steps
    ]
    data_dir = write_tables(tmp_path / "in", web_events=events)
    output_dir = str(tmp_path / "out")
    jobs.stream_abandoned_carts(spark, data_dir, output_dir)
    add_parquet_file(
        data_dir, "web_events", [make_session_event(3, "checkout", "13:00")]
    )
    with patch.object(
        VersionedTable, "scan", autospec=True, side_effect=VersionedTable.scan
    ) as scan_spy:
        abandoned_carts = jobs.stream_abandoned_carts(spark, data_dir, output_dir)
    assert {day for call in scan_spy.call_args_list[:-1] for day in call.args[1]} == {
        "20250305"
    }
    assert_rows_equal(
        abandoned_carts.select("session_id"),
        [(f"s{month}",) for month in range(1, 13) if month != 3],
    )


def test_raises_when_output_tables_exist_without_checkpoint(
    spark, awkward_dir, tmp_path
):
    jobs.stream_event_dedup(spark, awkward_dir, str(tmp_path / "whole"))
    shutil.copytree(
        tmp_path / "whole",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        jobs.stream_event_dedup(spark, awkward_dir, str(tmp_path / "restored"))


def test_running_query_retracts_abandoned_cart_when_checkout_arrives(spark, tmp_path):
    first_cart_at = datetime(2025, 5, 1, 23, 30)
    second_cart_at = datetime(2025, 5, 3)
    data_dir = write_tables(tmp_path / "in")
    sink = AbandonedCartSink(spark, str(tmp_path / "out"))
    query = sink.start(
        stream_table(spark, data_dir, "web_events"), interval="100 milliseconds"
    )
    try:
        for event, expected in [
            (
                make_event("add_to_cart", first_cart_at.isoformat()),
                [("s", None, first_cart_at, first_cart_at)],
            ),
            (make_event("checkout", "2025-05-02T00:30:00", customer_id=9), []),
            (
                make_event("add_to_cart", second_cart_at.isoformat()),
                [("s", 9, first_cart_at, second_cart_at)],
            ),
        ]:
            add_parquet_file(data_dir, "web_events", [event])
            # Wait twice: the first call may return after a trigger that listed the directory before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(sink.result(), expected)
    finally:
        query.stop()


def test_late_orders_match_checkouts_across_midnight(spark, tmp_path):
    checkout_at = datetime(2025, 5, 1, 23, 50)
    data_dir = write_tables(
        tmp_path / "in",
        web_events=[make_event("checkout", checkout_at.isoformat(), customer_id=1)],
    )

    def match_checkouts_to_orders():
        streams = (
            stream_table(spark, data_dir, table)
            for table in ("web_events", "shop_orders")
        )
        return CheckoutOrderSink(spark, str(tmp_path / "out"), "day").catch_up(
            union_checkouts_and_orders(*streams)
        )

    assert_rows_equal(match_checkouts_to_orders(), [(1, checkout_at, None, None)])
    for order_id, ordered_at in [
        (5, datetime(2025, 5, 2, 0, 20)),
        (6, datetime(2025, 5, 2, 0, 10)),
    ]:
        add_parquet_file(
            data_dir,
            "shop_orders",
            [(order_id, 1, ordered_at, "placed", "USD", LOAD_TIMESTAMP)],
        )
        assert_rows_equal(
            match_checkouts_to_orders(), [(1, checkout_at, order_id, ordered_at)]
        )


def test_invalid_events_are_quarantined_unmodified(spark, tmp_path):
    event_at = datetime(2025, 5, 1)
    invalid_events = {
        "missing_id": make_event("JUNK", "junk", event_id=None),
        "bad_time": make_event("JUNK", "junk"),
        "bad_type": make_event("Checkout ", event_at.isoformat(), customer_id=5),
        "unknown_customer": make_event("Search", event_at.isoformat(), customer_id=5),
    }
    data_dir = write_tables(
        tmp_path / "in",
        web_events=[
            make_event("Search", event_at.isoformat()),
            *invalid_events.values(),
        ],
    )
    sink = ValidationSink(
        spark, str(tmp_path / "out"), *inputs(spark, data_dir, "shop_customers")
    )
    counts = sink.catch_up(stream_table(spark, data_dir, "web_events"))

    assert_rows_equal(
        counts, [(date(2026, 1, 1), status, 1) for status in ("ok", *invalid_events)]
    )
    assert_rows_equal(sink.clean.read(), [(1, "s", None, "search", "/", event_at)])
    assert_rows_equal(
        sink.quarantine.read(),
        [(*row, status) for status, row in invalid_events.items()],
    )
