"""Generate a small extract with a high rate of edge cases and dirty data.

All names, addresses and corrupted values are synthetic test data.
"""

from __future__ import annotations

import csv
import hashlib
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import HEADERS, write_extract

LARGE_ID_BASE = 2**40
CUSTOMER_IDS = [None, -3, 0, *range(LARGE_ID_BASE, LARGE_ID_BASE + 30)]
PRODUCT_IDS = [None, -70, 0, 63, 64, *range(LARGE_ID_BASE, LARGE_ID_BASE + 9)]
ORDER_IDS = [None, 0, *range(LARGE_ID_BASE, LARGE_ID_BASE + 160)]
ITEM_IDS = [None, 0, *range(LARGE_ID_BASE, LARGE_ID_BASE + 1100)]

NAMES = [
    None,
    "",
    "  ",
    "Ada",
    " Ada ",
    "ada",
    "Ada\t",
    "Zoë",
    'Bo, "Jr."',
    "山田",
    "😀",
    "�",
]
COUNTRIES = [None, "", "Chile", "Chile ", "chile", "Japan", "Japan", "Japan"]
CATEGORIES = [None, "", "Toys, Games", " Toys, Games", "Audio", "Audio", "AUDIO"]
STATUSES = [
    None,
    "",
    "on hold",
    "Pending",
    "pending",
    " cancelled",
    "completed\t",
    "ANNULÉE",
]
STATUSES += ["completed", " COMPLETED"] * 5
PRICES = [
    None,
    *map(Decimal, ["0.00", "-5.00", "0.50", "4.50", "19.99", "19.99", "99999999.99"]),
]
QUANTITIES = [None, 0, -1, 4_000_000_000_000, *[1, 2, 3] * 5]
DAYS = [
    None,
    date(1970, 1, 1),
    date(2099, 12, 31),
    date(2024, 2, 29),
    date(2025, 10, 1),
]
DAYS += [date(2024, 1, 3) + timedelta(days) for days in range(0, 720, 17)]
DAYS += [date(2025, 9, 20) + timedelta(days) for days in range(20)]

# Load timestamps fall on the jobs' history cutoffs, a microsecond before, and a day or week after.
LOAD_TIMES = [
    datetime(year, month, 1) + offset
    for year, month in [(2024, 6), (2025, 1), (2025, 4), (2025, 7), (2025, 10)]
    for offset in (
        timedelta(microseconds=-1),
        timedelta(0),
        timedelta(days=1),
        timedelta(days=7),
    )
]
RUN_IDS = ["run_001", "run_a", "run_B", "run_c"]


def write_messy_shop(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed(hot_key, values):
        return hot_key if rng.random() < 1 / 3 else choice(values)

    emails = [
        None,
        " ",
        *(f"user{n}@example.com" for n in range(45)),
        " USER1@example.com",
    ]
    row_factories = {
        "customers": lambda: (
            choice(CUSTOMER_IDS),
            choice(NAMES),
            choice(NAMES[:5]),
            sample_skewed("nobody@example.com", emails),
            choice(COUNTRIES),
            choice(DAYS[:6]),
        ),
        "products": lambda: (
            choice(PRODUCT_IDS),
            choice(NAMES),
            choice(CATEGORIES),
            choice(PRICES),
        ),
        "orders": lambda: (
            sample_skewed(LARGE_ID_BASE, ORDER_IDS),
            sample_skewed(LARGE_ID_BASE, [*CUSTOMER_IDS, 404]),
            choice(DAYS),
            choice(STATUSES),
        ),
        "order_items": lambda: (
            sample_skewed(None, ITEM_IDS),
            sample_skewed(LARGE_ID_BASE + 1, [*ORDER_IDS, 404]),
            sample_skewed(LARGE_ID_BASE, [*PRODUCT_IDS, 404]),
            choice(QUANTITIES),
            choice(PRICES),
        ),
    }
    row_counts = {"customers": 110, "products": 50, "orders": 650, "order_items": 2800}
    raw_tables = {}
    for name, row_count in row_counts.items():
        make_row = row_factories[name]
        rows = [
            (*make_row(), f"{name}.csv", choice(LOAD_TIMES), choice(RUN_IDS))
            for _ in range(row_count)
        ]
        reloaded_rows = [
            (*row[:-3], "copy.csv", choice(LOAD_TIMES), row[-1]) for row in rows[::9]
        ]
        raw_tables[name] = [*rows, *reloaded_rows, *rows[::20]]

    def build_csv(name: str, *extra_lines: str) -> list[str]:
        latest_rows = sorted(raw_tables[name], key=lambda row: row[-2:])[-25:]
        records = [row[:-3] for row in latest_rows] + [
            row_factories[name]() for _ in range(12)
        ]
        lines = [_to_csv_line(record) for record in records]
        return [
            HEADERS[name],
            *lines,
            "",
            " \t",
            lines[0],
            "777",
            "00777",
            *extra_lines,
        ]

    initial_files = {f"{name}.csv": build_csv(name) for name in row_factories}
    drops = [
        {
            **initial_files,
            "archive/orders.csv": build_csv("orders"),
            "_notes [1].txt": ["done"],
        },
        {
            "customers.csv": initial_files["customers.csv"],
            "products.csv": build_csv(
                "products", f"{LARGE_ID_BASE},Ada,Audio,4.5", "+5,x,y,0.125,extra,"
            ),
            "orders.csv": build_csv(
                "orders", "1,guest,2025,completed", "2,3,2025-02-30,pending"
            ),
            "order_items.csv": build_csv("order_items"),
        },
        {
            "customers.csv": [
                '"${env:HOME}","email",,"email"',
                *build_csv("customers")[1:],
            ],
            "products.csv": initial_files["products.csv"],
            "Orders.csv": build_csv("orders"),
            "order_items.csv": build_csv("order_items"),
        },
        {
            "customers.csv": [],
            "products.csv": [HEADERS["products"]],
            "orders.csv": ["", *build_csv("orders")[1:]],
            "order_items.csv": build_csv(
                "order_items", f"{2**63},1, 2,1e3,99999999.995"
            ),
        },
    ]
    return write_extract(
        output_dir,
        drops,
        ingestion_file_log=_generate_ingestion_log(
            rng, loaded_before=initial_files["products.csv"]
        ),
        **{f"raw_{name}": rows for name, rows in raw_tables.items()},
    )


def _to_csv_line(values: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_ingestion_log(
    rng: random.Random, loaded_before: list[str]
) -> list[tuple]:
    known_hash = hashlib.sha256(
        "".join(f"{line}\n" for line in loaded_before).encode()
    ).hexdigest()
    rows = [
        (
            "renamed.csv",
            known_hash,
            "RAW_PRODUCTS",
            "run_a",
            "SUCCESS",
            3,
            LOAD_TIMES[0],
            None,
        ),
        (
            "orders.csv",
            known_hash,
            "RAW_ORDERS",
            "run_a",
            "FAILED",
            0,
            LOAD_TIMES[0],
            "two\nlines",
        ),
    ]
    for i in range(60):
        status = rng.choice(["SUCCESS", "FAILED", "FAILED", "success"])
        target_table = rng.choice(["RAW_ORDERS", "RAW_CUSTOMERS", "raw_orders"])
        error = rng.choice([None, f"error {i}"])
        file_hash = rng.choice("ab")
        logged_at = rng.choice(LOAD_TIMES)
        rows.append(
            ("x.csv", file_hash, target_table, f"r{i}", status, 0, logged_at, error)
        )
    return rows
