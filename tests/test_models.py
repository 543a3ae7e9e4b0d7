"""Tests for the warehouse models, using a synthetic dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, collect_sorted_rows, write_tables
from tillhouse.models.intermediate import fx_daily_rates
from tillhouse.models.warehouse import Warehouse
from tillhouse.operators.timeseries import Calendar, build_date_spine, forward_fill
from tillhouse.quality.jobs import quality_report
from tillhouse.session import create_local_df

TIMESTAMP = datetime(2026, 1, 5)
QUOTES_SCHEMA = "rate_date date, quote_currency string, rate_to_usd double"


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    orders = [
        (100, 1, "2025-01-03 10:00:00", "DELIVERED", "usd"),
        (101, 2, "2025-01-05 23:59:59", "Shipped", "eur"),
        (102, 1, "2025-01-01 12:00:00", "placed", "jpy"),
        (103, 2, "2025-06-01 00:00:00", "cancelled", "jpy"),
        (104, 1, "2026-02-01 09:00:00", "returned", "eur"),
        (105, 2, "2025-01-07 09:00:00", "placed", "usd"),
        (106, 1, "2025-01-07 09:00:00", "placed", "chf"),
    ]
    prices = {10: "19.99", 11: "1.15"}
    order_items = [
        (100, 10, 2),
        (100, 11, 3),
        (101, 11, 1),
        (101, 11, 1),
        (102, 10, 1),
        (103, 10, 1),
        (104, 10, 1),
        (106, 11, 4),
        (999, 10, 1),
    ]
    quotes = [
        ("2025-01-02", "EUR", 0.92),
        ("2025-01-02", "JPY", 157.0),
        ("2025-01-03", "EUR", 0.9),
        ("2025-01-06", "EUR", 0.95),
    ]
    spend = [
        ("2025-01-03", "META", "1.00", 8),
        ("2025-01-03", "organic", "0.00", 10),
        ("2025-01-04", "meta", "50.00", 0),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        shop_customers=[
            (1, "mary-JANE", "o'NEIL", "MJ@Shop.TEST", "us", TIMESTAMP, TIMESTAMP),
            (2, "bo", "VAN dam", "bo@shop.test", "de", TIMESTAMP, TIMESTAMP),
        ],
        shop_products=[
            (product_id, "thing", "Toys", price, TIMESTAMP, TIMESTAMP)
            for product_id, price in prices.items()
        ],
        shop_orders=[(*order, TIMESTAMP) for order in orders],
        shop_order_items=[
            (item_id, *item, prices[item[1]], TIMESTAMP)
            for item_id, item in enumerate(order_items, 1)
        ],
        fx_rates=[
            (day, "USD", currency, rate, TIMESTAMP) for day, currency, rate in quotes
        ],
        marketing_spend=[
            (day, channel, "winter", amount, 100, clicks, TIMESTAMP)
            for day, channel, amount, clicks in spend
        ],
        web_events=[
            (
                event_id,
                "s",
                customer_id,
                "search",
                "/",
                TIMESTAMP.isoformat(),
                TIMESTAMP,
            )
            for event_id, customer_id in enumerate([1, None, 77])
        ],
    )


@pytest.fixture(scope="module")
def shop(spark, shop_dir):
    return Warehouse.over(spark, shop_dir)


def test_order_items_use_last_known_fx_rate_or_default_to_one(shop):
    expected_rates = [1.0, 1.0, 0.9, 0.9, 1.0, 157.0, 1.0, 1.0]
    expected_amounts = map(
        Decimal, ["39.98", "3.45", "1.04", "1.04", "19.99", "3138.43", "19.99", "4.60"]
    )
    items_df = shop["fct_order_items"].select(
        "order_item_id", "fx_rate", "gross_amount_local"
    )
    assert_rows_equal(
        items_df, zip(range(1, 9), expected_rates, expected_amounts, strict=True)
    )


def test_fct_orders_sums_rounded_amounts_and_excludes_orders_without_items(shop):
    orders = {row.order_id: row for row in shop["fct_orders"].collect()}
    assert sorted(orders) == [100, 101, 102, 103, 104, 106]
    assert orders[100][-4:] == (2, 5, Decimal("43.43"), Decimal("43.43"))
    assert orders[101][-2:] == (Decimal("2.30"), Decimal("2.08"))


def test_dimension_values_are_normalized(shop):
    assert collect_sorted_rows(
        shop["dim_customers"], "full_name", "email", "country_code"
    ) == [
        ("Bo Van Dam", "bo@shop.test", "DE"),
        ("Mary-Jane O'neil", "mj@shop.test", "US"),
    ]
    assert collect_sorted_rows(shop["dim_channels"], "channel_name") == [
        ("meta",),
        ("organic",),
    ]


def test_date_dimension_weeks_start_on_sunday(shop):
    dates_by_key = {row.date_key: tuple(row) for row in shop["dim_dates"].collect()}
    assert (len(dates_by_key), min(dates_by_key), max(dates_by_key)) == (
        368,
        20241231,
        20260102,
    )
    assert dates_by_key[20250105] == (
        20250105,
        date(2025, 1, 5),
        2025,
        1,
        1,
        "Jan",
        5,
        0,
        "Sun",
        True,
    )
    assert [dates_by_key[key][-3:] for key in (20251003, 20251004)] == [
        (5, "Fri", False),
        (6, "Sat", True),
    ]


def test_anonymous_events_have_no_customer_key(shop):
    events = collect_sorted_rows(shop["fct_web_events"], "event_id", "customer_key")
    assert [key is None for _, key in events] == [False, True, False]


def test_quality_report_finds_exactly_the_expected_violations(spark, shop_dir):
    report = quality_report(spark, shop_dir).collect()
    assert len(report) == 61
    assert {tuple(row[:4]) for row in report if row.status == "fail"} == {
        ("stg_order_items", "relationships", "order_id", 1),
        ("int_fx_daily_rates", "not_null", "rate_to_usd", 4),
        ("fct_order_items", "relationships", "order_date_key", 1),
        ("fct_orders", "relationships", "order_date_key", 1),
        ("fct_web_events", "relationships", "customer_key", 1),
    }


def test_daily_rates_keep_duplicate_quotes_and_forward_fill_max_rate(spark):
    dates = [date(2025, 1, day) for day in range(1, 6)]
    quotes = [
        (dates[0], "EUR", 0.5),
        (dates[2], "EUR", 0.9),
        (dates[2], "EUR", 0.8),
        (dates[2], "EUR", None),
        (dates[2], "USD", 2.0),
        (None, "GBP", 0.7),
    ]
    rates_df = fx_daily_rates(
        create_local_df(spark, quotes, QUOTES_SCHEMA), Calendar(dates[1], dates[3])
    )
    expected_eur = [
        (dates[1], "EUR", None),
        (dates[2], "EUR", 0.8),
        (dates[2], "EUR", 0.9),
        (dates[2], "EUR", 0.9),
        (dates[3], "EUR", 0.9),
    ]
    expected_others = [
        (rate_date, currency, rate)
        for rate_date in dates[1:4]
        for currency, rate in (("USD", 1.0), ("GBP", None))
    ]
    assert_rows_equal(rates_df, expected_eur + expected_others)
    assert_rows_equal(
        forward_fill(rates_df, "rate_to_usd", ["currency"], "rate_date"),
        expected_eur + expected_others,
    )


def test_calendar_supports_long_ranges_and_rejects_end_before_start(spark):
    assert (
        build_date_spine(spark, Calendar(date(2000, 1, 1), date(2029, 12, 31))).count()
        == 10958
    )
    with pytest.raises(ValueError, match="before its start"):
        Calendar(date(2025, 1, 2), date(2025, 1, 1))
