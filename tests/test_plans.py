from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from tests.support import write_tables
from tillhouse import schemas
from tillhouse.analytics.jobs import star_monthly_revenue
from tillhouse.operators.timeseries import Calendar
from tillhouse.plans import jobs
from tillhouse.quality.jobs import source_freshness

TIMESTAMP = datetime(2025, 6, 1)

# Synthetic source data that passes every data quality check.
VALID_SHOP_TABLES = {
    "shop_customers": [(1, "a", "b", "a@shop.test", "de", TIMESTAMP, TIMESTAMP)],
    "shop_products": [(1, "thing", "Toys", "2.00", TIMESTAMP, TIMESTAMP)],
    "shop_orders": [(1, 1, TIMESTAMP, "placed", "EUR", TIMESTAMP)],
    "shop_order_items": [(1, 1, 1, 3, "2.00", TIMESTAMP)],
    "web_events": [(1, "s", 1, "search", "/", TIMESTAMP.isoformat(), TIMESTAMP)],
    "marketing_spend": [("2025-06-01", "mail", "june", "1.00", 10, 1, TIMESTAMP)],
    "fx_rates": [("2024-12-31", "USD", "EUR", 0.9, TIMESTAMP)],
}


def csv_header(table):
    return ",".join(schemas.LOADED_TABLES[table])


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_failed_quality_check_skips_only_downstream_models(spark, tmp_path):
    output_dir = tmp_path / "out"
    first_report = jobs.warehouse_build_gated(
        spark, write_tables(tmp_path / "clean", **VALID_SHOP_TABLES), str(output_dir)
    ).collect()
    assert (
        {row.status for row in first_report},
        len(first_report),
        sum(row.checks_run for row in first_report),
    ) == ({"passed"}, 17, 61)
    assert (
        spark.sql(
            "SELECT gross_amount_local * 10 FROM intermediate__int_order_items_enriched"
        ).first()[0]
        == 54
    )
    customer_files, order_files = (
        list_parquet_files(output_dir / "marts" / table)
        for table in ("dim_customers", "fct_orders")
    )

    tables_with_duplicates = VALID_SHOP_TABLES | {
        "shop_customers": VALID_SHOP_TABLES["shop_customers"] * 2
    }
    second_report = jobs.warehouse_build_gated(
        spark,
        write_tables(tmp_path / "doubled", **tables_with_duplicates),
        str(output_dir),
    ).collect()
    assert set(second_report) - set(first_report) == {
        ("stg_customers", "failed", 3, 1),
        ("dim_customers", "skipped", 0, 0),
        ("fct_order_items", "passed", 8, 0),
        ("fct_orders", "passed", 4, 0),
        ("fct_web_events", "passed", 2, 0),
    }
    assert list_parquet_files(output_dir / "marts/dim_customers") == customer_files
    assert list_parquet_files(output_dir / "marts/fct_orders").isdisjoint(order_files)
    assert (
        spark.table("marts.dim_customers").count()
        == spark.table("marts.fct_orders").count()
        == 1
    )


def test_nightly_rerun_uses_updated_check_time_calendar_and_input(spark, tmp_path):
    output_dir = tmp_path / "out"
    june_calendar = Calendar(date(2025, 6, 1), date(2025, 6, 30))
    data_dir = write_tables(tmp_path / "in", **VALID_SHOP_TABLES)

    def run_nightly(input_dir=data_dir, **options):
        return {
            row[:2]: row.value
            for row in jobs.nightly_run(
                spark, input_dir, str(output_dir), **options
            ).collect()
        }

    run_nightly()
    raw_files = list_parquet_files(output_dir / "raw")
    mart_files = list_parquet_files(output_dir / "marts")
    assert (
        run_nightly(checked_at=datetime(2026, 1, 10, 3))["freshness", "orders"]
        == 349_200
    )
    assert list_parquet_files(output_dir / "marts") == mart_files
    with pytest.raises(
        ValueError, match="built for the calendar 2024-12-31..2026-01-02"
    ):
        star_monthly_revenue(spark, str(output_dir), june_calendar)

    assert run_nightly(calendar=june_calendar)["build", "dim_dates"] == 30
    assert list_parquet_files(output_dir / "raw") == raw_files
    assert star_monthly_revenue(spark, str(output_dir), june_calendar).count() == 1
    assert (
        run_nightly(write_tables(tmp_path / "empty"), calendar=june_calendar)[
            "build", "fct_orders"
        ]
        == 0
    )


def test_load_raw_fails_when_output_is_not_writable(spark, small_dir, tmp_path):
    (tmp_path / "raw").write_text("a file where the schema's folder should be")
    with pytest.raises(Exception, match=str(tmp_path / "raw")):
        jobs.load_raw(spark, small_dir, str(tmp_path))


def test_load_raw_fails_before_writing_when_source_is_missing(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.load_raw(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
