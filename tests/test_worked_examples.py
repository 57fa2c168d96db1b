"""Tests for reports on a small synthetic shop dataset, with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from starmill.query_index import discover_queries
from tests.builders import HEADERS, at_hour, version, write_extract
from tests.compare import assert_same_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
JAN_2 = date(2025, 1, 2)
FEB_11 = date(2025, 2, 11)
# Ingestion runs on 1 January, 2 January, 11 February and 25 October.
A, B, C, D = (
    {"hour": hour, "run": f"run_{name}"}
    for name, hour in zip("abcd", (0, 24, 984, 7128))
)

CUSTOMERS = [
    version(1, "Ada", "Lind", "ada@example.com", "Sweden", JANUARY, **A),
    version(2, "Bo", "Okoro", None, "Kenya", JANUARY, **A),
    version(1, "Ada", "Lind", " ADA@example.com", "Sweden", JANUARY, **B),
    version(1, "Ada", "Lind", " ADA@example.com", "Norway", JANUARY, **D),
]
PRODUCTS = [
    version(10, "Lamp ", "Decor", Decimal(5), **A),
    version(10, "Lamp ", "Decor", Decimal(5), **B),
]
ORDERS = [
    version(100, 1, JANUARY, "pending", **A),
    version(101, 2, JANUARY, "completed", **A),
    version(100, 1, JANUARY, "completed", **B),
    version(101, 2, JANUARY, "pending", **C),
    version(102, 2, FEB_11, "completed", **C),
]
ITEMS = [
    version(1000, 100, 10, 2, Decimal(5), **A),
    version(1001, 101, 10, 1, Decimal(4), **A),
    version(1002, 102, 99, 3, Decimal(1), **C),
    version(1000, 100, 10, 3, Decimal(5), **D),
]
LOG = [
    ("orders.csv", "x", "RAW_ORDERS", "run_1", "FAILED", 0, at_hour(1), "first"),
    ("orders.csv", "y", "RAW_ORDERS", "run_2", "FAILED", 0, at_hour(2), "second"),
    ("orders.csv", "y", "RAW_ORDERS", "run_3", "SUCCESS", 1, at_hour(4), None),
    ("orders.csv", "z", "RAW_ORDERS", "run_4", "FAILED", 0, at_hour(5), "third"),
]
DROPS = [
    {
        "customers.csv": ["1,Ada", "2,Bo", "3,Cy"],
        "orders.csv": ["", "200,4", "201,4", "202,5"],
    },
    {"customers.csv": ["1,Ada", "2,Bob", "4,Di"]},
]

EXPECTED = {
    "stg_order_items": ITEMS,
    "int_customers_deduped": [
        CUSTOMERS[1],
        version(1, "Ada", "Lind", "ada@example.com", "Norway", JANUARY, **D),
    ],
    "int_products_deduped": [version(10, "Lamp", "Decor", 5, **B)],
    # January closed with orders 100 (10.00) and 101 (4.00). Then 101 reopened; 100 rose to 15.00.
    "revenue_restatement": [(JANUARY, 2, 14, 1, 15, 1), (FEBRUARY, 1, 3, 1, 3, 0)],
    # With two customers, the higher-ranked one scores 1 + floor(5 * 1 / 2); both score 1 on a tie.
    "customer_rfm_scores": [(1, 365, 1, 15, 1, 1, 3), (2, 324, 1, 3, 3, 1, 1)],
    "sales_cube": [
        (level + year_bit, year, *rest)
        for year_bit, year in ((0, 2025), (4, None))
        for level, *rest in [
            (0, "Norway", "Decor", 1, 1, 1, 3, 15),
            (0, "Kenya", None, 1, 1, 1, 3, 3),
            (1, "Norway", None, 1, 1, 1, 3, 15),
            (1, "Kenya", None, 1, 1, 1, 3, 3),
            (2, None, "Decor", 1, 1, 1, 3, 15),
            (2, None, None, 1, 1, 1, 3, 3),
            (3, None, None, 2, 2, 2, 6, 18),
        ]
    ],
    "load_failure_recovery": [
        ("RAW_ORDERS", 1, at_hour(1), "first", 2, 2, at_hour(4), 3 * 3600, True),
        ("RAW_ORDERS", 2, at_hour(5), "third", 1, 1, None, None, None),
    ],
    "source_preview": [
        (1, "customers", 3, 1, "1"),
        (1, "customers", 3, 2, "Ada"),
        (1, "orders", 3, 1, "200"),
        (1, "orders", 3, 2, "4"),
        (2, "customers", 3, 1, "1"),
        (2, "customers", 3, 2, "Ada"),
    ],
    "delivery_turnover": [(2, "customers", 1, 1, 1, 1)],
    "delivery_orphans": [
        (1, "order_customer", 4, 2, 2),
        (1, "order_customer", 5, 1, None),
    ],
    "run_change_summary": [
        ("customers", "run_a", 2, 0, 0, 0),
        ("customers", "run_b", 0, 0, 1, 0),
        ("customers", "run_d", 0, 1, 0, 0),
        ("products", "run_a", 1, 0, 0, 0),
        ("products", "run_b", 0, 0, 0, 1),
        ("orders", "run_a", 2, 0, 0, 0),
        ("orders", "run_b", 0, 1, 0, 0),
        ("orders", "run_c", 1, 1, 0, 0),
        ("order_items", "run_a", 2, 0, 0, 0),
        ("order_items", "run_c", 1, 0, 0, 0),
        ("order_items", "run_d", 0, 1, 0, 0),
    ],
    "purchases_at_customer_country": [
        (100, 1, JANUARY, 15, "Sweden", "Norway"),
        (102, 2, FEB_11, 3, "Kenya", "Kenya"),
    ],
    "failed_checks_by_run": [
        ("run_a", "dim_customers", "email", "not_null", 1),
        ("run_c", "fact_sales", "product_id", "relationships", 1),
    ],
    "orphaned_sales_lines": [(1002, 102, "product_id", 99)],
    "order_lifecycle": [
        (100, "completed", at_hour(0), at_hour(24), at_hour(24), 1, 0, 24),
        (101, "pending", at_hour(0), at_hour(0), at_hour(984), 1, 1, 0),
        (102, "completed", at_hour(984), at_hour(984), at_hour(984), 0, 0, 0),
    ],
    "daily_order_backlog": [
        (JANUARY, "pending", 1, 0, 1),
        (JANUARY, "completed", 1, 0, 1),
        (JAN_2, "pending", 0, 1, 0),
        (JAN_2, "completed", 1, 0, 2),
        (FEB_11, "pending", 1, 0, 1),
        (FEB_11, "completed", 1, 1, 2),
    ],
}


@pytest.fixture(scope="module")
def tiny_shop(tmp_path_factory):
    drops = [
        {
            name: [HEADERS[name.removesuffix(".csv")], *lines]
            for name, lines in drop.items()
        }
        for drop in DROPS
    ]
    return write_extract(
        tmp_path_factory.mktemp("tiny"),
        drops,
        raw_customers=CUSTOMERS,
        raw_products=PRODUCTS,
        raw_orders=ORDERS,
        raw_order_items=ITEMS,
        ingestion_file_log=LOG,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, tiny_shop, name):
    assert_same_rows(discover_queries()[name](spark, tiny_shop), EXPECTED[name])


def test_deployment_preview_reports_customer_and_sales_line_changes(spark, tiny_shop):
    preview_df = discover_queries()["deployment_preview"](spark, tiny_shop)
    assert_same_rows(
        preview_df.filter("changed_rows > 0"),
        [
            ("dim_customers", "country", 2, 1, 0, 0),
            ("fact_sales", "quantity", 3, 1, 0, 0),
            ("fact_sales", "sales_amount", 3, 1, 0, 0),
        ],
    )
