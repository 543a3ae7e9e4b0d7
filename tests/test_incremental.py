from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_shop import SNAPSHOT_TIME, generate_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    count_scanned_files,
    query,
    collect_sorted_rows,
    stop_at_commit,
    write_tables,
)
from tillhouse.incremental import jobs, orders
from tillhouse.incremental.events import EventFact
from tillhouse.incremental.loads import even_cuts, split_by_load_time
from tillhouse.models.warehouse import inputs


@pytest.mark.parametrize(
    ("job", "feeds", "split_at"),
    [
        (
            jobs.merge_order_updates,
            ["order_updates"],
            SNAPSHOT_TIME + timedelta(days=2),
        ),
        (
            jobs.incremental_fct_orders,
            ["order_updates", "order_item_updates"],
            SNAPSHOT_TIME + timedelta(days=2),
        ),
        (jobs.incremental_fct_web_events, ["web_events"], datetime(2025, 6, 1)),
    ],
)
def test_incremental_load_resumes_after_interruption_and_is_idempotent(
    spark, tmp_path, job, feeds, split_at
):
    tables = generate_edge_case_tables(seed=2)
    output_dir = str(tmp_path / "out")
    initial_feeds = {
        feed: [row for row in tables[feed] if row[-1] <= split_at] for feed in feeds
    }
    data_dir = write_tables(tmp_path / "in", **tables | initial_feeds)
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, job.__name__)

    for feed in feeds:
        add_parquet_file(
            data_dir, feed, [row for row in tables[feed] if row[-1] > split_at]
        )
    with stop_at_commit(1):
        job(spark, data_dir, output_dir)
    refreshed_df = job(spark, data_dir, output_dir)
    assert_matches_sql(refreshed_df, data_dir, job.__name__)
    assert set(job(spark, data_dir, output_dir).inputFiles()) == set(
        refreshed_df.inputFiles()
    )


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (jobs.merge_order_updates, ["order_updates"]),
        (jobs.incremental_fct_orders, ["order_updates", "order_item_updates"]),
        (jobs.incremental_fct_web_events, ["web_events"]),
    ],
)
def test_processes_late_arriving_files_at_or_before_latest_load_time(
    spark, tmp_path, job, feeds
):
    tables = generate_edge_case_tables(seed=2)
    output_dir = str(tmp_path / "out")
    newest_first = {
        feed: sorted(tables[feed], key=lambda row: row[-1], reverse=True)
        for feed in feeds
    }
    data_dir = write_tables(
        tmp_path / "in",
        **tables | {feed: rows[::2] for feed, rows in newest_first.items()},
    )
    job(spark, data_dir, output_dir)
    for feed, rows in newest_first.items():
        add_parquet_file(data_dir, feed, [(*rows[1][:-1], rows[0][-1]), *rows[3::2]])
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, job.__name__)


def test_overwritten_file_is_reprocessed_without_duplicating_quarantined_rows(
    spark, tmp_path
):
    events = [
        (n, "s", None, "search", "/", "2025-03-01T12:00:00", SNAPSHOT_TIME)
        for n in (None, 1, None, 2)
    ]
    full_table = pq.read_table(
        Path(write_tables(tmp_path / "whole", web_events=events), "web_events.parquet")
    )
    for row_count in (2, 4):
        pq.write_table(full_table[:row_count], tmp_path / "web_events.parquet")
        fact_df = jobs.incremental_fct_web_events(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert collect_sorted_rows(fact_df, "event_id") == [(1,), (2,)]
    assert_rows_equal(
        EventFact(spark, str(tmp_path / "out")).quarantined(), events[::2]
    )


def test_updates_rewrite_only_partitions_with_changed_rows(spark, tmp_path):
    headers = [
        (month, 1, datetime(2025, month, 5), "placed", "USD") for month in range(1, 13)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        shop_orders=[(*header, SNAPSHOT_TIME) for header in headers],
        shop_order_items=[
            (month, month, 1, 1, "2.00", SNAPSHOT_TIME) for month in range(1, 13)
        ],
    )
    files_before = set(
        jobs.incremental_fct_orders(
            spark, data_dir, str(tmp_path / "out"), period="day"
        ).inputFiles()
    )
    updates = [(1, *headers[2][:3], "shipped", "USD"), (2, *headers[7])]
    add_parquet_file(
        data_dir,
        "order_updates",
        [(*update, False, SNAPSHOT_TIME) for update in updates],
    )
    files_after = set(
        jobs.incremental_fct_orders(spark, data_dir, str(tmp_path / "out")).inputFiles()
    )
    assert [path.split("/")[-2] for path in files_before ^ files_after] == [
        "day=20250305"
    ] * 2


def test_item_updates_can_lag_behind_order_updates(spark, tmp_path):
    tables = generate_edge_case_tables(seed=3)
    output_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path / "in", **tables | {"order_item_updates": []})
    jobs.incremental_fct_orders(spark, data_dir, output_dir)
    add_parquet_file(data_dir, "order_item_updates", tables["order_item_updates"])
    assert_matches_sql(
        jobs.incremental_fct_orders(spark, data_dir, output_dir),
        data_dir,
        "incremental_fct_orders",
    )


def test_merge_handles_out_of_order_and_duplicate_batches(spark, awkward_dir, tmp_path):
    snapshot_df, updates_df = inputs(spark, awkward_dir, "stg_orders", "order_updates")
    table = orders.orders_table(spark, str(tmp_path))
    orders.initialize_orders(table, snapshot_df)
    older_df, newer_df = (
        batch_df
        for batch_df, _ in split_by_load_time(
            updates_df, None, even_cuts(updates_df, 2)
        )
    )
    for batch_df in (newer_df, older_df, older_df):
        orders.merge_updates(table, batch_df)
    assert_matches_sql(
        orders.read_active_orders(table), awkward_dir, "merge_order_updates"
    )


def test_corrected_event_moves_partition_without_rewriting_other_partitions(
    spark, tmp_path
):
    def make_event(event_id, event_day, load_day):
        return (
            event_id,
            "s",
            None,
            "search",
            "/",
            f"2025-03-{event_day}T12:00:00",
            datetime(2025, 3, load_day),
        )

    data_dir = write_tables(
        tmp_path / "in", web_events=[make_event(1, 10, 13), make_event(2, 11, 13)]
    )
    files_before = set(
        jobs.incremental_fct_web_events(
            spark, data_dir, str(tmp_path / "out")
        ).inputFiles()
    )
    add_parquet_file(data_dir, "web_events", [make_event(1, 12, 14)])
    fact_df = jobs.incremental_fct_web_events(spark, data_dir, str(tmp_path / "out"))

    assert collect_sorted_rows(fact_df, "event_id", "event_date_key") == [
        (1, 20250312),
        (2, 20250311),
    ]
    assert [
        path.split("/")[-2] for path in files_before & set(fact_df.inputFiles())
    ] == ["day=20250311"]
    assert count_scanned_files(fact_df.where("event_date_key = 20250312")) == 1


def test_null_id_events_are_quarantined_once_when_batch_boundaries_change(
    spark, awkward_dir, tmp_path
):
    with stop_at_commit(2):
        jobs.incremental_fct_web_events(spark, awkward_dir, str(tmp_path))
    fact_df = jobs.incremental_fct_web_events(
        spark, awkward_dir, str(tmp_path), cuts=[datetime(2025, 2, 1)]
    )
    assert_matches_sql(fact_df, awkward_dir, "incremental_fct_web_events")
    null_id_rows = query(
        awkward_dir, "SELECT * FROM web_events WHERE event_id IS NULL"
    ).fetchall()
    assert null_id_rows
    assert_rows_equal(EventFact(spark, str(tmp_path)).quarantined(), null_id_rows)


def test_customer_scd2_history_tracks_nightly_snapshots(spark, tmp_path):
    load_times = [datetime(2026, 1, day) for day in (1, 2, 3)]

    def merge_snapshot(load_index, countries):
        snapshot = [
            (customer_id, "a", "b", "c", country, load_times[0], load_times[load_index])
            for customer_id, country in countries.items()
        ]
        data_dir = write_tables(
            tmp_path / f"in-{len(list(tmp_path.iterdir()))}", shop_customers=snapshot
        )
        return collect_sorted_rows(
            jobs.dim_customers_history(spark, data_dir, str(tmp_path / "out")).drop(
                "first_name", "last_name", "email"
            )
        )

    merge_snapshot(0, {1: "de", 2: "fr"})
    merge_snapshot(1, {1: "us", 2: "FR"})
    history = merge_snapshot(2, {1: "de"})
    assert history == [
        (1, 1, "DE", load_times[0], load_times[1], False),
        (1, 2, "US", load_times[1], load_times[2], False),
        (1, 3, "DE", load_times[2], None, True),
        (2, 1, "FR", load_times[0], None, False),
    ]
    assert merge_snapshot(2, {1: "de"}) == history
    assert merge_snapshot(0, {1: "de", 2: "fr"}) == history


def test_snapshot_merge_rewrites_only_buckets_with_changed_customers(spark, tmp_path):
    def merge_and_list_files(day, changed_ids):
        loaded_at = datetime(2026, 1, day)
        snapshot = [
            (n, "a", "b", "c", "fr" if n in changed_ids else "de", loaded_at, loaded_at)
            for n in range(40)
        ]
        data_dir = write_tables(tmp_path / f"in-{day}", shop_customers=snapshot)
        return set(
            jobs.dim_customers_history(
                spark, data_dir, str(tmp_path / "out"), buckets=4
            ).inputFiles()
        )

    files_before = merge_and_list_files(1, changed_ids=[])
    files_after = merge_and_list_files(2, changed_ids=[7])
    assert (len(files_before), len(files_after - files_before)) == (4, 1)


def test_order_snapshot_diff_compares_normalized_values(spark, tmp_path):
    def write_snapshot(name, *rows):
        return write_tables(
            tmp_path / name,
            shop_orders=[
                (n, 1, SNAPSHOT_TIME, *rest, SNAPSHOT_TIME) for n, *rest in rows
            ],
        )

    old_dir = write_snapshot(
        "old", (1, "placed", "usd"), (2, "placed", "USD"), (3, "placed", "USD")
    )
    new_dir = write_snapshot(
        "new", (1, "PLACED", "USD"), (2, "Shipped", "EUR"), (4, "placed", "USD")
    )
    assert collect_sorted_rows(
        jobs.compare_order_snapshots(spark, old_dir, new_dir)
    ) == [
        (2, "changed", "currency_code,order_status", "placed", "shipped"),
        (3, "deleted", None, "placed", None),
        (4, "inserted", None, None, "placed"),
    ]
