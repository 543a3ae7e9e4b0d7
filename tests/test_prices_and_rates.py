"""Check prices and FX rates against hand-calculated results for a synthetic three-day dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, write_tables
from tillhouse.analytics.jobs import product_daily_prices
from tillhouse.models.jobs import orders_at_known_rates
from tillhouse.operators.timeseries import Calendar
from tillhouse.quality.jobs import fx_quote_gaps

FIRST, SECOND, THIRD = DAYS = [date(2025, 6, day) for day in (1, 2, 3)]
BEFORE = date(2025, 5, 20)
CALENDAR = Calendar(FIRST, THIRD)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    loaded_at = datetime(2026, 1, 1)
    orders = [
        (1, BEFORE, "USD"),
        (2, SECOND, "eur"),
        (3, SECOND, "USD"),
        (4, THIRD, "XXX"),
        (5, THIRD, "EUR"),
    ]
    items = [
        (1, 10, "5.00"),
        (1, 11, "7.00"),
        (2, 10, "1.15"),
        (2, 10, "1.15"),
        (3, 12, "3.00"),
        (4, 12, "4.00"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        shop_orders=[
            (order, 1, f"{day} 12:00:00", "placed", currency, loaded_at)
            for order, day, currency in orders
        ],
        shop_order_items=[
            (n, order, product, 1, price, loaded_at)
            for n, (order, product, price) in enumerate(items)
        ],
        fx_rates=[
            (str(SECOND), "USD", "EUR", 0.9, loaded_at),
            (str(SECOND), "USD", "eur", 0.8, loaded_at),
        ],
    )


def test_sale_before_calendar_start_sets_initial_price(spark, shop):
    prices = {
        10: ["5.00", "1.15", "1.15"],
        11: ["7.00"] * 3,
        12: [None, "3.00", "4.00"],
    }
    expected = [
        (day, product, price and Decimal(price))
        for product in prices
        for day, price in zip(DAYS, prices[product])
    ]
    assert_rows_equal(product_daily_prices(spark, shop, CALENDAR), expected)


def test_currency_conversion_rounds_per_line_and_returns_one_row_per_order(spark, shop):
    assert_rows_equal(
        orders_at_known_rates(spark, shop, CALENDAR),
        [
            (1, BEFORE, "USD", 12, 1.0, 12),
            (2, SECOND, "EUR", Decimal("2.30"), 0.9, Decimal("2.08")),
            (3, SECOND, "USD", 3, 1.0, 3),
            (4, THIRD, "XXX", 4, None, None),
            (5, THIRD, "EUR", 0, 0.9, 0),
        ],
    )


def test_fx_quote_gaps_counts_each_order_once_and_reports_no_usd_gaps(spark, shop):
    daily_stats = {
        "USD": [(1.0, False, 0), (1.0, False, 1), (1.0, False, 0)],
        "EUR": [(None, True, 0), (0.9, False, 1), (None, True, 1)],
        "XXX": [(None, True, 0), (None, True, 0), (None, True, 1)],
    }
    expected = [
        (day, currency, *stats)
        for currency in daily_stats
        for day, stats in zip(DAYS, daily_stats[currency])
    ]
    assert_rows_equal(fx_quote_gaps(spark, shop, CALENDAR), expected)
