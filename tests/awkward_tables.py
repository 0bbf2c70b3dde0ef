"""Generators for small test tables that are empty, filled with nulls or filled with edge-case values.

All data is synthetic, including the deliberately corrupted text.
"""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from pyspark.sql.types import StructType

from millrace.sources.tables import SCHEMAS
from tests.support import write_table

_START = datetime(2025, 10, 31, 22)

LABELS = [
    *(None, "", " ", "a", "A", "a ", "Unknown", "category", "미상"),
    *("\N{HALFWIDTH WHITE CIRCLE}", "\N{SEEDLING}", "it's", "x.y`z", "서울", "부산"),
]
NUMERIC_STRINGS = [
    "1",
    " 2",
    "3.",
    ".5",
    "+4",
    "1.29e1",
    "0",
    "-0",
    "-7",
    "1000",
    "007",
    "9223372036854775808",
]
INVALID_NUMERIC_STRINGS = [
    *(None, "", " ", "NA", "12,900", "10%", "15d"),
    *("NaN", "Infinity", "1e999", "0x1p3", "１２", "\t5", "5\n", "."),
]
DATE_STRINGS = [
    *(
        "2025-01-31",
        " 2025-03-09 02:30 ",
        "2025-08-31T23:59:59",
        "2025-09-01",
        "2024-02-29",
        "0987-06-05",
    ),
    *(
        None,
        "",
        "2025-02-30",
        "2025/10/03",
        "2025-10",
        "2025-01-01 24:00",
        "2025-01-01T10:00Z",
        "0000-01-01",
    ),
]
OUTCOMES = [
    "Yes",
    " yes\t",
    "TRUE",
    "1",
    "No",
    "No\xa0",
    "false",
    "0",
    "y",
    "1.0",
    "  ",
    "NA",
    None,
]


def write_empty(folder: Path) -> None:
    """Write every table with no rows."""
    for name in SCHEMAS:
        write_table(folder, name, [])


def write_nulls(folder: Path) -> None:
    """Write every table with three rows that are null in all optional columns."""
    key_columns = {
        "line_id",
        "delivery_id",
        "upload_id",
        "page_id",
        "request_id",
        "reply_id",
        "lookup_id",
    }

    def make_value(table: str, name: str, row_index: int) -> object:
        if name in key_columns or (table, name) in {
            ("sales_wide", "order_id"),
            ("product_requests", "item_id"),
        }:
            return row_index
        if name in {"customer_id", "file_name", "api_name"} or (table, name) == (
            "category_info",
            "category",
        ):
            return f"k{row_index}"
        return _START if name in {"received_at", "fetched_at", "requested_at"} else None

    for table, schema in SCHEMAS.items():
        column_names = StructType.fromDDL(schema).names
        write_table(
            folder,
            table,
            [
                [make_value(table, name, row_index) for name in column_names]
                for row_index in range(3)
            ],
        )


def write_odd(folder: Path, seed: int = 7) -> None:
    """Write every table with a small random dataset of duplicate keys, tied timestamps and boundary values."""
    rng = random.Random(seed)

    def pick(*choices: object) -> object:
        return rng.choice(choices)

    def maybe_replace(value: object, *replacements: object) -> object:
        return value if rng.random() < 0.9 else rng.choice(replacements)

    def make_timestamp() -> datetime:
        return _START + timedelta(hours=rng.randrange(4), days=pick(0, 0, 61))

    def make_double() -> float | None:
        return maybe_replace(
            rng.randrange(-8, 60) / 4, None, nan, inf, -inf, -0.0, 1e12, -1e-300
        )

    def fuzz_fields(fields: dict) -> dict:
        invalid_values = (None, "3", 3.0, 3.5, True, -1, 0, "off", "", [], {}, 1e30)
        return {
            name: maybe_replace(value, value, *invalid_values)
            for name, value in fields.items()
            if rng.random() < 0.98
        }

    def make_body(value: object) -> str | None:
        text = json.dumps(value, ensure_ascii=pick(True, False))
        return maybe_replace(
            text,
            None,
            "",
            text[:-1],
            text + " x",
            text + text,
            f" {text}\n",
            "null",
            "[]",
            "<html>",
        )

    def make_order_line(quantities: list, discounts: list) -> tuple:
        order_id = pick(None, "", "o1", "o2", "O2", "o3", "o4", "o5")
        price = pick(*NUMERIC_STRINGS * 3, *INVALID_NUMERIC_STRINGS)
        return (
            order_id,
            pick(*DATE_STRINGS),
            pick(*LABELS),
            pick(*LABELS),
            pick(*quantities),
            price,
            pick(*discounts),
        )

    def make_subscriber(customer_id: str) -> tuple:
        senior, tenure, calls, monthly_charges, total_charges = (
            pick(*NUMERIC_STRINGS * 3, *INVALID_NUMERIC_STRINGS) for _ in range(5)
        )
        gender, contract, payment = (
            pick(*LABELS, "null", "N/A", "\u3000a\xa0") for _ in range(3)
        )
        return (
            customer_id,
            gender,
            senior,
            tenure,
            contract,
            payment,
            pick("u", "v"),
            calls,
            monthly_charges,
            total_charges,
            pick(*OUTCOMES),
        )

    def make_user() -> object:
        profile = fuzz_fields(
            {
                "country": "XA",
                "tier": maybe_replace("pro", "Pro", "free"),
                "score": maybe_replace(50, 0, 100, 100.5),
            }
        )
        fields = {
            "id": pick(1, 2, "2", 3.0),
            "username": pick(*LABELS[1:]),
            "email": maybe_replace(
                "a@b.example", "a@.", "@b.c", "a@b@c.d", "a.b@c", "a\n@\n."
            ),
            "age": maybe_replace(30, "30", 1, 120, 121),
            "is_active": pick(True, "OFF", 1, 0.0, "y", "T"),
            "signup_date": "never",
            "profile": profile,
            "tags": maybe_replace(["x", "x"], [], ["x", 1, None], [["x"]]),
        }
        return maybe_replace(fuzz_fields(fields), None, [], "deleted", 404)

    def make_product_response() -> dict | None:
        name = pick(
            "",
            "NA",
            ' a,"b"\\ ',
            "line\nbreak",
            "cr\rcrlf\r\n",
            "#x",
            '"',
            "\\",
            "가",
            "\ufeffz",
            "nul\0",
        )
        category = pick("", " É\N{IDEOGRAPHIC SPACE}", "é", "b")
        product = fuzz_fields(
            {"id": 1, "name": name, "category": category, "price": pick(2, "1e-7")}
        )
        status = pick(200, 200, 299, 199, 300, None)
        latency = pick(0, 5, 2000, 2001, None)
        return maybe_replace(
            {"http_status": status, "latency_ms": latency, "body": make_body(product)},
            None,
        )

    def make_service_response(service: str) -> dict:
        hours = pick(0, 1, 2, 2)
        hourly = {
            "time": [
                maybe_replace("2025-03-09T02:30", *DATE_STRINGS) for _ in range(hours)
            ],
            "temperature_c": [
                maybe_replace(1.5, "2", None, True)
                for _ in range(maybe_replace(hours, 1))
            ],
            "precipitation_probability": [
                maybe_replace(100, 101, "0", 0.5) for _ in range(hours)
            ],
        }
        country = {
            "country_name": " A, b",
            "country_code": "",
            "capital": "c",
            "population": "7",
            "area_km2": 1,
        }
        ip_info = dict.fromkeys(["ip", "ip_country", "ip_city", "ip_timezone"], "x")
        return fuzz_fields(
            {"weather": {"hourly": fuzz_fields(hourly)}, "country": country}.get(
                service, ip_info
            )
        )

    accepted_discounts = ["0", "1", "0.25", None, "10%"]
    statuses = [None, "", "200", "500", " 500", "5xx"]
    paths = [None, "", "/", "/?", "?a", "/a?b?c", "/A", "/가", "all"]
    services = ["weather", "country", "ip", "IP"]
    tables = {
        "web_logs": [
            (pick(*LABELS), pick(*DATE_STRINGS), pick(*paths), pick(*statuses), None)
            for _ in range(80)
        ],
        "shop_events": [
            (
                pick(None, 1),
                pick(None, make_timestamp()),
                pick(None, 1, 2, 99),
                pick("purchase", "refund", "Refund"),
                make_double(),
            )
            for _ in range(80)
        ],
        "sales_raw": [
            make_order_line(NUMERIC_STRINGS, accepted_discounts) for _ in range(90)
        ],
        "sales_feed": [
            (
                line_id,
                rng.randrange(20),
                make_timestamp(),
                *make_order_line(
                    [*NUMERIC_STRINGS * 2, None], [*accepted_discounts * 5, "1.5"]
                ),
            )
            for line_id in range(70)
        ],
        "csv_uploads": [(1, "f", None)],
        "category_info": [("a", "first"), ("", None), ("unsold", "other")],
        "sales_wide": [
            (
                order_id,
                pick(*DATE_STRINGS),
                *(pick(*LABELS) for _ in range(4)),
                *(make_double() for _ in range(4)),
            )
            for order_id in range(-5, 115)
        ],
        "telco_churn": [make_subscriber(f"c{index}") for index in range(90)],
        "telco_recent": [
            make_subscriber(customer_id)
            for customer_id in ("NA", "", *map(str, range(30)))
        ],
        "user_pages": [
            (
                page_id,
                make_timestamp(),
                make_body(
                    fuzz_fields(
                        {
                            "count": 2,
                            "results": [make_user() for _ in range(rng.randrange(6))],
                        }
                    )
                ),
            )
            for page_id in range(60)
        ],
        "product_requests": [
            (
                request_id,
                rng.randrange(8),
                make_timestamp(),
                maybe_replace(
                    [make_product_response() for _ in range(rng.randrange(8))], None
                ),
            )
            for request_id in range(120)
        ],
        "forecast_replies": [
            (
                reply_id,
                rng.randrange(30),
                service,
                make_timestamp(),
                make_body(make_service_response(service)),
            )
            for reply_id, service in enumerate(services * 70)
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
