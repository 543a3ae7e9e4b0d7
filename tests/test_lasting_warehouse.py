"""Tests for the persisted warehouse: refresh, FX restatement, account erasure and source volume monitoring."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    query,
    collect_sorted_rows,
    session_settings,
    stop_at_commit,
    write_tables,
)
from tillhouse import schemas
from tillhouse.defaults import CALENDAR
from tillhouse.incremental.jobs import fx_restatement
from tillhouse.incremental.rates import RestatedFact
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.timeseries import Calendar
from tillhouse.plans import erasure, scheduled
from tillhouse.plans.erasure import erase_accounts
from tillhouse.plans.jobs import refresh_warehouse
from tillhouse.quality.jobs import daily_volume_anomalies
from tillhouse.session import create_local_df
from tillhouse.storage.catalog import Catalog

LOAD_TIMESTAMP = datetime(2026, 1, 1)


def test_permanent_views_reflect_refreshed_raw_tables_and_match_models(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    empty_dir = write_tables(tmp_path / "before")
    first_report_df = refresh_warehouse(spark, empty_dir, output_dir, "lasting")
    assert (
        collect_sorted_rows(
            first_report_df.where("layer = 'raw'"), "row_count", "freshness"
        )
        == [(0, "error")] * 7
    )
    describe_sql = "DESCRIBE EXTENDED lasting_intermediate.int_order_items_enriched"
    view_definition = spark.sql(describe_sql).collect()

    data_dir = write_tables(tmp_path / "after", **generate_edge_case_tables(seed=5))
    second_report_df = refresh_warehouse(spark, data_dir, output_dir, "lasting")
    expected = query(
        data_dir,
        "SELECT model, layer, row_count, amount_usd, NULL FROM warehouse_build",
    ).fetchall()
    assert_rows_equal(second_report_df.where("layer != 'raw'"), expected)
    assert (
        collect_sorted_rows(second_report_df.where("layer = 'raw'"), "freshness")
        == [("pass",)] * 7
    )
    assert spark.sql(describe_sql).collect() == view_definition

    reader_session = spark.newSession()
    warehouse = Warehouse.over(spark, output_dir)
    for model in warehouse.models[:9]:
        view_df = reader_session.table(f"lasting_{model.layer}.{model.name}")
        assert view_df.dtypes == warehouse[model.name].dtypes
        assert_rows_equal(view_df, warehouse[model.name].collect())


def test_refresh_report_avoids_redundant_joins_and_scans(spark, tmp_path):
    # Synthetic data with a duplicate order, a duplicate line item, null keys and two FX quotes for one day.
    input_tables = {
        "shop_orders": [
            (order_id, None, LOAD_TIMESTAMP, None, "eur", LOAD_TIMESTAMP)
            for order_id in (1, 1, None)
        ],
        "shop_order_items": [
            (1, order_id, None, 1, "2.00", LOAD_TIMESTAMP) for order_id in (1, 1, None)
        ],
        "web_events": [(*[None] * 6, LOAD_TIMESTAMP)] * 2,
        "fx_rates": [
            ("2026-01-01", "USD", "EUR", rate, LOAD_TIMESTAMP) for rate in (0.9, None)
        ],
    }
    output_dir = str(tmp_path / "out")
    original_inspect = scheduled.inspect
    plans = []

    def inspect_spy(catalog, as_of):
        assert catalog.spark is not spark
        report_df = original_inspect(catalog, as_of)
        plans.append(report_df._jdf.queryExecution().optimizedPlan().toString())
        return report_df

    with patch.object(scheduled, "inspect", inspect_spy):
        report_df = refresh_warehouse(
            spark, write_tables(tmp_path / "in", **input_tables), output_dir, "once"
        )
    metrics = {
        name: tuple(values)
        for name, *values in collect_sorted_rows(
            report_df, "name", "row_count", "amount_usd"
        )
    }
    assert metrics["int_order_items_enriched"] == metrics["fct_order_items"] == (8, 16)
    assert metrics["web_events"] == metrics["stg_web_events"] == (2, None)
    assert metrics["marketing_spend"] == metrics["stg_marketing_spend"] == (0, None)
    assert ["InMemoryRelation [order_item_id" in plan for plan in plans] == [True]
    assert not spark.catalog.isCached("once_intermediate.int_order_items_enriched")

    # Expect two scans: one counts rows for both the raw table and its staging view, the other reads load timestamps.
    plan = get_executed_plan(
        original_inspect(Catalog(spark, output_dir, "once_"), LOAD_TIMESTAMP)
    )
    assert plan.count("FileScan parquet spark_catalog.once_raw.web_events") == 2


def test_fx_restatement_reports_all_changed_orders_after_interruption(
    spark, small_dir, tmp_path
):
    order_tables = {
        table: query(small_dir, f"FROM {table}").fetchall()
        for table in ("shop_orders", "shop_order_items")
    }
    corrected_rows = query(small_dir, "FROM corrected_quotes").fetchall()
    quotes = [
        (day and str(day), "USD", *quote, LOAD_TIMESTAMP)
        for day, *quote in corrected_rows
    ]
    corrected_dir = write_tables(
        tmp_path / "corrected", **order_tables, fx_rates=quotes
    )
    facts = (
        query(data_dir, "FROM fct_orders").fetchall()
        for data_dir in (small_dir, corrected_dir)
    )
    old, new = ({row[1]: row for row in fact} for fact in facts)
    changes = [
        (key, row[3], row[5], old[key][8], row[8], old[key][9], row[9])
        for key, row in new.items()
        if row != old[key]
    ]
    assert changes

    output_dir = str(tmp_path / "out")
    with stop_at_commit(4):
        fx_restatement(spark, small_dir, output_dir)
    for _ in range(2):
        assert_rows_equal(fx_restatement(spark, small_dir, output_dir), changes)
    assert_rows_equal(
        RestatedFact(spark, f"{output_dir}/restated", CALENDAR, "month").fact.read(),
        new.values(),
    )


def test_resumed_erasure_removes_account_data_from_all_files(spark, tmp_path):
    visits = [
        ("theirs", 7),
        ("theirs", None),
        ("theirs", 8),
        ("", 7),
        ("", None),
        (None, None),
        ("other", None),
    ]
    input_tables = {
        "shop_customers": [
            (n, f"name{n}", "b", "c", "de", LOAD_TIMESTAMP, LOAD_TIMESTAMP)
            for n in (7, 8)
        ],
        "shop_orders": [
            (n, n, LOAD_TIMESTAMP, "placed", "USD", LOAD_TIMESTAMP) for n in (7, 8)
        ],
        "shop_order_items": [(n, n, 1, n, "1.00", LOAD_TIMESTAMP) for n in (7, 8)],
        "web_events": [
            (event_id, *visit, "search", "/", None, LOAD_TIMESTAMP)
            for event_id, visit in enumerate(visits)
        ],
    }
    root = tmp_path / "out"
    warehouse = Warehouse.over(spark, write_tables(tmp_path / "in", **input_tables))
    for table_path in (
        "raw/shop_customers",
        "raw/web_events",
        "marts/fct_orders",
        "marts/fct_web_events",
    ):
        layer, name = table_path.split("/")
        warehouse[name].write.parquet(
            str(root / layer / schemas.get_short_name(name)), compression="none"
        )

    accounts_df = create_local_df(spark, [(7,), (7,), (None,)], "customer_id int")
    with stop_at_commit(2):
        erase_accounts(spark, str(root), accounts_df)
    remaining_counts = {
        "customers": 1,
        "fct_orders": 2,
        "fct_web_events": 4,
        "web_events": 4,
    }
    expected_report = [
        (table, 0, 0, row_count, 1) for table, row_count in remaining_counts.items()
    ]
    assert_rows_equal(erase_accounts(spark, str(root), accounts_df), expected_report)
    assert collect_sorted_rows(
        spark.read.parquet(str(root / "marts/fct_web_events")), "event_id"
    ) == [(2,), (4,), (5,), (6,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(root / "marts/fct_orders")), "gross_amount_usd"
    ) == [(7,), (8,)]
    assert not any(b"name7" in path.read_bytes() for path in root.rglob("*.parquet"))
    assert spark.read.parquet(str(root / "erasures/copies/*/*")).isEmpty()


def test_erasure_avoids_shuffle_joins_for_small_account_list(spark, tmp_path):
    events_df = spark.range(100).selectExpr(
        "id event_id", "string(id DIV 2) session_id", "if(id % 2 = 1, id, NULL) id"
    )
    events_df.withColumnRenamed("id", "customer_id").write.parquet(
        str(tmp_path / "raw/web_events")
    )
    original_cleaned, plans = erasure._cleaned, []

    def cleaned_spy(name, marked_df):
        plans.append(get_executed_plan(marked_df))
        return original_cleaned(name, marked_df)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(erasure, "_cleaned", cleaned_spy):
            report_df = erase_accounts(
                spark, str(tmp_path), create_local_df(spark, [(7,)], "customer_id int")
            )
    assert_rows_equal(report_df, [("web_events", 2, 0, 98, 49)])
    assert [
        "SortMergeJoin" in plan or "ShuffledHashJoin" in plan for plan in plans
    ] == [False]


def test_erasure_scans_events_only_for_session_lookup_copy_and_verification(
    spark, tmp_path, monkeypatch
):
    events_df = spark.range(100).selectExpr(
        "id event_id", "string(id DIV 2) session_id", "id customer_id"
    )
    events_df.write.parquet(str(tmp_path / "raw/web_events"))
    rows_read = spark.sparkContext.accumulator(0)
    original_mark = erasure._mark
    counting_filter = F.udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()("event_id")

    def count_and_mark(tables, accounts_df):
        return original_mark(
            {name: df.where(counting_filter) for name, df in tables.items()},
            accounts_df,
        )

    monkeypatch.setattr(erasure, "_mark", count_and_mark)
    report_df = erase_accounts(
        spark, str(tmp_path), create_local_df(spark, [(7,)], "customer_id int")
    )
    assert_rows_equal(report_df, [("web_events", 1, 0, 99, 99)])
    assert rows_read.value == 100 + 100 + 99


@pytest.mark.parametrize("accounts_are_few", [True, False])
def test_erasure_counts_edge_case_rows_and_rewrites_only_affected_tables(
    spark, tmp_path, monkeypatch, accounts_are_few
):
    events_schema = "event_id bigint, session_id string, customer_id bigint"
    orders_schema = "order_id bigint, customer_id bigint"
    # All of account 7's events have a null session ID. Account 9 shares a session with anonymous events.
    event_rows = [
        (1, None, 7),
        (1, None, 7),
        (2, None, None),
        (3, "s", 9),
        (None, "s", None),
        (None, "s", None),
    ]
    input_tables = {
        "web_events": create_local_df(
            spark, [*event_rows, (4, "S", None)], events_schema.upper()
        ),
        "orders": create_local_df(
            spark, [(1, 7), (1, 7), (2, None), (None, 8)], orders_schema.upper()
        ),
        "order_updates": create_local_df(spark, [], orders_schema),
    }
    for name, df in input_tables.items():
        df.write.parquet(str(tmp_path / "raw" / name))
    if not accounts_are_few:
        monkeypatch.setattr(
            erasure, "broadcast_if_small", lambda table: table.hint("merge")
        )

    def run_erasure(*customer_ids):
        report_df = erase_accounts(
            spark,
            str(tmp_path),
            create_local_df(spark, zip(customer_ids), "customer_id int"),
        )
        return collect_sorted_rows(report_df), set(
            tmp_path.glob("raw/order*/*.parquet")
        )

    first_report, order_files = run_erasure(7, 7, None)
    assert first_report == [
        ("order_updates", 0, 0, 0, 0),
        ("orders", 0, 2, 4, 1),
        ("web_events", 2, 0, 5, 1),
    ]
    unchanged = [("order_updates", 0, 0, 0, 0), ("orders", 0, 0, 4, 1)]
    assert run_erasure(7, 9) == ([*unchanged, ("web_events", 3, 0, 2, 0)], order_files)
    assert run_erasure() == ([*unchanged, ("web_events", 0, 0, 2, 0)], order_files)


def test_erasure_fails_if_account_data_remains(spark, tmp_path, monkeypatch):
    events_df = create_local_df(
        spark, [(1, "s", 7)], "event_id bigint, session_id string, customer_id bigint"
    )
    events_df.write.parquet(str(tmp_path / "raw/web_events"))
    monkeypatch.setattr(erasure, "_finish_overwriting", lambda *_: None)
    with pytest.raises(RuntimeError, match="still appear in web_events"):
        erase_accounts(spark, str(tmp_path), events_df)


def test_volume_anomalies_flag_outage_and_sales_spikes_without_lookahead(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.1")
    daily_volumes = daily_volume_anomalies(spark, data_dir).collect()
    anomalies = {
        (row.table_name, row.date_day): row.verdict
        for row in daily_volumes
        if row.verdict in ("low", "high")
    }
    assert anomalies.pop(("shop_orders", date(2025, 4, 9))) == "low"
    for month, day in [(7, 15), (7, 16), (10, 17), (10, 18), (10, 19)]:
        assert anomalies.pop(("shop_orders", date(2025, month, day))) == "high"
    for table in {row.table_name for row in daily_volumes}:
        assert sum(name == table for name, _ in anomalies) <= 20

    assert len(daily_volumes) == 4 * 368
    for row in daily_volumes:
        assert (
            (row.verdict is None)
            == (row.expected_count is None)
            == (row.date_day < date(2025, 1, 28))
        )
    truncated_calendar = Calendar(CALENDAR.start, date(2025, 4, 9))
    assert_rows_equal(
        daily_volume_anomalies(spark, data_dir, truncated_calendar),
        [row for row in daily_volumes if row.date_day <= truncated_calendar.end],
    )
    ((line_count,),) = query(
        data_dir,
        "SELECT count() FROM order_lines WHERE order_date IN (FROM calendar_days)",
    ).fetchall()
    assert (
        sum(
            row.row_count
            for row in daily_volumes
            if row.table_name == "shop_order_items"
        )
        == line_count
    )
