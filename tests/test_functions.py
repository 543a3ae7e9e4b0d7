from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql import functions as F

from tillhouse.functions import dates, numbers, text
from tillhouse.functions.keys import surrogate_key
from tillhouse.session import create_local_df

DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15, 999999)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input (scalar or tuple) to its expected output."""

    def assert_outputs(column_fn, schema, expected):
        input_df = create_local_df(
            spark,
            [key if isinstance(key, tuple) else (key,) for key in expected],
            schema,
        )
        output_rows = input_df.select(
            column_fn(*map(F.col, input_df.columns))
        ).collect()
        assert (
            dict(zip(expected, (row[0] for row in output_rows), strict=True))
            == expected
        )

    return assert_outputs


def test_title_case_splits_words_only_on_whitespace_and_hyphens(check):
    names = {
        "mary-JANE": "Mary-Jane",
        "o'NEIL": "O'neil",
        " a\tb\x0bc--d ": " A\tB\x0bC--D ",
        "éa B": "Éa b",
    }
    check(text.title_case, "name string", names | {"": "", None: None})


def test_url_product_id_requires_exact_path_match(check):
    non_product_urls = dict.fromkeys(
        ["/p/", "/p/7/", "/P/7", " /p/7", "/p/7\n", "/p/٣", "/p/" + "1" * 19, None]
    )
    check(
        text.url_product_id,
        "url string",
        {"/p/7": 7, "/p/007?a\nb": 7, "/p/7#": 7} | non_product_urls,
    )


def test_url_channel_uses_only_first_utm_source(check):
    untagged_urls = dict.fromkeys(
        ["/?utm_source=&utm_source=b", "/?UTM_SOURCE=a", "/?xutm_source=a", None]
    )
    check(
        text.url_channel,
        "url string",
        {"/?q=1&utm_source=Mail #x": "mail ", "/?utm_source=a&utm_source=b": "a"}
        | untagged_urls,
    )


def test_timestamps_parse_strictly(check):
    valid = {
        "2025-03-09T02:30:15.999999": DST_GAP_TIMESTAMP,
        "2024-02-29 00:00:00.5": datetime(2024, 2, 29, 0, 0, 0, 500000),
    }
    invalid_suffixes = [
        "",
        "T24:00:00",
        "T23:59:60",
        "T1:02:03",
        "T01:02",
        "T01:02:03.",
        "T01:02:03.1234567",
        "T01:02:03Z",
        "T01:02:03\n",
    ]
    invalid = dict.fromkeys(
        ["2025-02-29T00:00:00", *(f"2025-03-09{suffix}" for suffix in invalid_suffixes)]
    )
    check(dates.parse_timestamp, "text string", valid | invalid)


def test_dates_parse_strictly(check):
    invalid = dict.fromkeys(
        ["2025-02-29", "2025-3-9", "2025-03", "2025-03-09 ", "2025-03-09T", "", None]
    )
    check(dates.parse_date, "text string", {"2024-02-29": date(2024, 2, 29)} | invalid)


def test_timestamps_in_dst_gap_are_not_shifted(check):
    check(
        dates.timestamp_text,
        "at timestamp_ntz",
        {DST_GAP_TIMESTAMP: "2025-03-09 02:30:15"},
    )
    check(
        dates.hour_start,
        "at timestamp_ntz",
        {DST_GAP_TIMESTAMP: datetime(2025, 3, 9, 2)},
    )


def test_fractional_seconds_round_down_before_and_after_epoch(check):
    around_epoch = (
        datetime(1970, 1, 1, 0, 0, 0, 500000),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    )
    check(
        lambda a, b: dates.seconds_since_year_zero(a)
        - dates.seconds_since_year_zero(b),
        "a timestamp_ntz, b timestamp_ntz",
        {around_epoch: 1},
    )


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    aware_datetime = datetime(2026, 1, 6, 4, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.timestamp_ntz_literal(aware_datetime)).first()[
        0
    ] == datetime(2026, 1, 6, 2)


def test_date_keys_round_trip(check):
    keys = {date(2025, 1, 5): 20250105, date(999, 12, 31): 9991231, None: None}
    check(dates.date_key, "day date", keys)
    check(dates.key_date, "key int", {key: day for day, key in keys.items()})


def test_surrogate_keys_match_published_values(spark):
    df = create_local_df(
        spark,
        [(1, date(2025, 1, 3), "meta", None)],
        "id bigint, day date, channel string, nothing string",
    )
    assert df.select(
        surrogate_key("id"), surrogate_key("day", "channel"), surrogate_key("nothing")
    ).first() == (
        "c4ca4238a0b923820dcc509a6f75849b",
        "ea6e6412725111affbb574f13f404b79",
        "f14cc5cdce0420f4a5a6b6d9d7b85f39",
    )


def test_to_integer_casts_floats_and_numeric_strings(check):
    check(numbers.to_integer, "value double", {12.0: 12, 2.5: 3, None: None})
    check(
        numbers.to_integer,
        "value string",
        {"12.0": 12, "9223372036854775807": 2**63 - 1},
    )
    with pytest.raises(NumberFormatException):
        check(numbers.to_integer, "value string", {"twelve": None})


def test_currency_conversion_rounds_half_away_from_zero(check):
    cases = {
        ("1.15", 0.9): "1.04",
        ("-1.15", 0.9): "-1.04",
        ("19.99", 157.0): "3138.43",
        ("1e9", 0.123456785): "123456790",
    }
    expected = {
        (Decimal(amount), rate): Decimal(local_amount)
        for (amount, rate), local_amount in cases.items()
    }
    check(numbers.convert, "amount decimal(20,2), rate double", expected)


def test_cost_per_unit_is_zero_without_units(check):
    amount = Decimal("1.00")
    expected = {
        (amount, 8): Decimal("0.13"),
        (-amount, 8): Decimal("-0.13"),
        (amount, 0): 0,
        (amount, -1): 0,
        (amount, None): 0,
        (None, 2): None,
    }
    check(numbers.cost_per, "amount decimal(12,2), units bigint", expected)
