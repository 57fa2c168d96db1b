"""The 31 data quality checks a built environment must pass, and the metrics a refresh reports."""

from __future__ import annotations

from starmill.datasets import ORDER_STATUSES
from starmill.functions.money import LINE_AMOUNT, total
from starmill.models.definitions import MARTS, models_in
from starmill.models.marts import COMPLETED
from starmill.quality.checks import (
    WHOLE_ROW,
    AcceptedValues,
    Check,
    Measure,
    Relationship,
    RowCheck,
    Unique,
    not_null,
)

KNOWN_STATUS = AcceptedValues("int_orders_deduped", "status", ORDER_STATUSES)

# Items can be free, so a price of zero is valid.
POSITIVE_SALES_VALUES = RowCheck(
    "fact_sales",
    WHOLE_ROW,
    "assert_positive_sales_values",
    "quantity <= 0 OR unit_price < 0",
)
SALES_AMOUNT = RowCheck(
    "fact_sales", WHOLE_ROW, "assert_sales_amount", f"sales_amount != {LINE_AMOUNT}"
)


def fact_relationships(fact: str) -> list[Relationship]:
    return [
        Relationship(fact, "customer_id", "dim_customers"),
        Relationship(fact, "product_id", "dim_products"),
    ]


def _fact_checks(fact: str) -> list[Check]:
    return [
        *not_null(
            fact, "order_item_id", "order_id", "customer_id", "product_id", "order_date"
        ),
        Unique(fact, "order_item_id"),
        *fact_relationships(fact),
    ]


SUITE = (
    *not_null("int_orders_deduped", "order_id", "customer_id", "status"),
    KNOWN_STATUS,
    *not_null("dim_customers", "customer_id", "email", "country"),
    Unique("dim_customers", "customer_id"),
    *not_null("dim_products", "product_id", "product_name", "price", "category"),
    Unique("dim_products", "product_id"),
    *_fact_checks("fact_sales"),
    POSITIVE_SALES_VALUES,
    SALES_AMOUNT,
    *_fact_checks("fact_sales_incremental"),
)

MART_SIZES = tuple(
    Measure(model.name, "rows", "count(*)") for model in models_in(MARTS)
)
COMPLETED_REVENUE = Measure("fact_sales", "completed revenue", total(where=COMPLETED))
