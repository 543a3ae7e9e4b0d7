"""A small synthetic shop dataset in which nearly every row is a tie, a boundary case or deliberately malformed.

Values have low cardinality, so keys repeat and timestamps coincide or fall exactly one window apart. The data is
skewed: a third of the orders, order items and events share one customer, order and session, respectively. Some
timestamps fall in a daylight saving gap.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

SNAPSHOT_TIME = datetime(2026, 1, 5, 2)

_BASE_TIMESTAMPS = [
    datetime(2024, 10, 31, 23, 30),
    datetime(2024, 12, 30, 23, 30),
    datetime(2025, 3, 9, 1, 59, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 9, 30, 23, 59),
    datetime(2025, 11, 2, 1, 15),
    datetime(2026, 1, 2, 23, 30),
]
_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 0, 0.000001, 1, 60, 1800, 1800, 3600, 168 * 3600, 720 * 3600)
]

_NAMES = ["ana-LUA", "d'ORVA", " van\tder  berg ", "", "-é-", "иван", "タハ", "ANA-lua"]
_EMAILS = [
    "a@shop.test",
    " A@Shop.test ",
    "b@shop.test",
    "",
    " ",
    "c@shop.test\t",
    "c@shop.test",
]
_STATUSES = ["placed", "Delivered", "delivered", "RETURNED", "delivered ", ""]
_CURRENCIES = ["USD", "usd", "EUR", "eur", "JPY", "XTS", "EUR "]
_PRICES = ["1.15", "1.16", "19.99", "0.00", "-3.35", "99999999.99"]
_EVENT_TYPES = [
    "product_view",
    "Product_View",
    "add_to_cart",
    "add_to_cart",
    "checkout",
    "checkout ",
    "search",
    None,
]
_URLS = [
    *[
        "/p/1",
        "/p/002#x",
        "/p/3?a=\n",
        "/p/1\n",
        "/P/1",
        "/p/1234567890123456789",
        "",
        None,
        ' "q",\\\r\n',
    ],
    *[
        "/?utm_source=Mail",
        "/p/2?x&utm_source=ads#t",
        "/?utm_source=&utm_source=ads",
        "/?utm_source=Ä b&utm_source=c",
    ],
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30T01:00:00",
    "2025-03-09T24:00:00",
    "2025-03-09",
    "2025-03-09T02:30:00Z",
    "2025-03-09T02:30:00\n",
]
_INVALID_DATES = ["2025-3-9", " 2025-03-09", "2025-02-29", "2025-03-09T00"]
_CSV_FIELDS = [
    "",
    '""',
    "12",
    "12.0",
    '"7"',
    "12",
    "0",
    "999999999999999999",
    "3",
] * 2 + [
    "-1.005",
    " 1",
    '"a,""b"""',
    'a"b',
    "\\",
    '"',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def make_timestamp() -> datetime:
        return choice(_BASE_TIMESTAMPS) + choice(_OFFSETS) + choice(_OFFSETS)

    def make_skewed_id(max_id: int) -> int:
        return 2 if rng.random() < 1 / 3 else rng.randint(-1, max_id)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    def make_customer(customer_id: int) -> tuple:
        email = choice(_EMAILS + [f"{customer_id}@shop.test"] * 7)
        return (
            customer_id,
            choice(_NAMES),
            choice(_NAMES),
            email,
            choice(["de", "DE", "NA"]),
            make_timestamp(),
        )

    def make_order(order_id: int) -> tuple:
        return (
            order_id,
            make_skewed_id(14),
            make_timestamp(),
            choice(_STATUSES),
            choice(_CURRENCIES),
        )

    def make_order_item(item_id: int) -> tuple:
        return (
            item_id,
            make_skewed_id(85),
            rng.randint(1, 14),
            choice([1, 1, 2, 3, 0, -1]),
            choice(_PRICES),
        )

    def make_event() -> tuple:
        event_time = make_timestamp()
        session_number = make_skewed_id(40)
        raw_timestamp = (
            choice(_INVALID_TIMESTAMPS)
            if rng.random() < 0.08
            else event_time.isoformat(choice("T "))
        )
        customer_id = choice(
            [
                None,
                None,
                2,
                session_number % 16,
                (session_number + choice([0, 0, 1])) % 16,
            ]
        )
        loaded_at = (
            event_time
            + choice([-1, 1, 2, 24]) * timedelta(hours=1)
            + choice(_OFFSETS[:5])
        )
        session_id = {-1: None, 0: ""}.get(session_number, f"s{session_number}")
        return (
            choice([None, *range(200)]),
            session_id,
            customer_id,
            choice(_EVENT_TYPES),
            choice(_URLS),
            raw_timestamp,
            loaded_at,
        )

    def make_update(row: tuple, update_id: int) -> tuple:
        return (
            update_id,
            *row,
            rng.random() < 0.25,
            SNAPSHOT_TIME + timedelta(hours=12 * rng.randint(1, 8)),
        )

    def make_spend_row() -> tuple:
        day = choice([str(make_timestamp().date())] * 12 + [None, *_INVALID_DATES])
        amount = choice(["1.00", "0.00", "-0.20", "50.05", None])
        clicks = choice([8, 0, -2, 3, None])
        channel = choice(["Mail", "mail", "ads", "ads ", None])
        return (
            day,
            channel,
            choice(["a", "", None]),
            amount,
            choice([100, None]),
            clicks,
            make_timestamp(),
        )

    def make_product(product_id: int) -> tuple:
        return (
            product_id,
            choice(_NAMES),
            choice(["Toys", "toys", "Home", "Ärt"]),
            choice(_PRICES),
            make_timestamp(),
        )

    def make_csv_line() -> str:
        return ",".join(rng.choices(_CSV_FIELDS, k=choice([6, 6, 6, 6, 5, 7, 0])))

    def make_fx_payload() -> str | None:
        def make_rates() -> dict:
            return {
                currency: choice([0.9, 157, None])
                for currency in rng.sample(_CURRENCIES, rng.randint(0, 3))
            }

        base = choice([{}, {"base": None}, {"base": "eur"}, {"Base": "GBP"}])
        series = {"rates": {"2025-03-07": make_rates(), "x": make_rates()}}
        snapshot = {"date": "2025-03-09", "rates": make_rates()}
        payload = json.dumps(
            base | choice([series, snapshot]), indent=choice([None, 2])
        )
        return choice(
            [
                payload,
                payload,
                payload,
                payload[:-1],
                payload + " x",
                f"[{payload}]",
                None,
                "",
                "<html>",
            ]
        )

    customers = [make_customer(customer_id) for customer_id in range(-1, 13)]
    version_keys = {
        (
            rng.randint(0, 14),
            choice(
                [make_timestamp(), make_timestamp(), SNAPSHOT_TIME + choice(_OFFSETS)]
            ),
        )
        for _ in range(60)
    }
    versions = [
        (customer_id, *choice(customers[:2])[1:], timestamp)
        for customer_id, timestamp in sorted(version_keys)
    ]
    fx_rate_keys = {
        (
            choice([str(make_timestamp().date())] * 12 + _INVALID_DATES),
            choice(_CURRENCIES[:5]),
        )
        for _ in range(45)
    }
    files = ["web_events/a.csv", "marketing_spend/a.csv", "web_events_old/a.csv"]
    return {
        "shop_customers": [(*row, SNAPSHOT_TIME) for row in customers],
        "shop_products": [(*make_product(i), SNAPSHOT_TIME) for i in range(13)],
        "shop_orders": [(*make_order(i), SNAPSHOT_TIME) for i in range(80)],
        "shop_order_items": [(*make_order_item(i), SNAPSHOT_TIME) for i in range(480)],
        "web_events": add_duplicates([make_event() for _ in range(700)]),
        "marketing_spend": add_duplicates([make_spend_row() for _ in range(60)]),
        "fx_rates": [
            (
                day,
                "usd",
                currency,
                choice([0.9, 0.123456789, 157.0, None]),
                make_timestamp(),
            )
            for day, currency in sorted(fx_rate_keys)
        ],
        "customer_versions": add_duplicates(versions),
        "order_updates": add_duplicates(
            [make_update(make_order(make_skewed_id(90)), i) for i in range(70)]
        ),
        "order_item_updates": add_duplicates(
            [make_update(make_order_item(make_skewed_id(520)), i) for i in range(90)]
        ),
        "csv_lines": [
            (i, files[i % 3], i // 3 + 1, make_csv_line()) for i in range(400)
        ],
        "fx_payloads": [
            (i, date(2025, 3, rng.randint(1, 14)), rng.randint(1, 2), make_fx_payload())
            for i in range(40)
        ],
    }
