"""Refunds, a fifth dataset that some shops export. Also an example of declaring a custom dataset.

Pass ``SHOP_PROJECT + REFUNDS_PROJECT`` to a job to process refunds along with the other datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.analytics.sales import order_totals
from starmill.datasets import ORDER_ITEMS, ORDERS, RUN_ID, Dataset, Field, FieldType
from starmill.functions.columns import to_aliased_columns
from starmill.models.definitions import current_view, define_mart, define_views
from starmill.models.star import Star
from starmill.operators.joins import skew_join
from starmill.plans.project import Project
from starmill.quality.checks import Relationship, Unique, not_null
from starmill.sources.catalog import Description

REFUNDS = Dataset(
    "refunds",
    (
        Field("order_id", FieldType.INTEGER, meaning="The order that was paid back."),
        Field("reason", meaning="Why, in the shop's own words."),
    ),
)


def refunded_orders(star: Star) -> DataFrame:
    """Return the current refund for each order, with order details (null for unmatched orders)."""
    version_counts_df = (
        star.history(REFUNDS)
        .groupBy(REFUNDS.key)
        .agg(*to_aliased_columns(version_count="count(*)"))
    )
    refunds_df = skew_join(
        star.current(REFUNDS), version_counts_df, REFUNDS.key, nulls_match=True
    )
    return refunds_df.join(
        order_totals(star.orders, star.items), ORDERS.key, "left"
    ).selectExpr(
        *REFUNDS.columns,
        RUN_ID,
        "version_count",
        "order_total IS NOT NULL AS order_known",
        *ORDERS.attribute_names,
        "order_total",
    )


REFUNDS_MART = define_mart(
    "fact_refunds",
    REFUNDS.key,
    (REFUNDS, ORDERS, ORDER_ITEMS),
    Description(
        "One row per refunded order, with what that order was worth.",
        {
            **ORDERS.meanings,
            **REFUNDS.meanings,
            RUN_ID: "The run that loaded the present reason.",
            "version_count": "How many versions of the refund have been loaded.",
            "order_known": "Whether the order itself has been loaded.",
            "order_total": "The sum of the order's current lines.",
        },
    ),
    rows=refunded_orders,
)

REFUNDS_PROJECT = Project(
    datasets=(REFUNDS,),
    models=(*define_views(REFUNDS, ORDERS, ORDER_ITEMS), REFUNDS_MART),
    checks=(
        *not_null(REFUNDS_MART.name, REFUNDS.key),
        Unique(REFUNDS_MART.name, REFUNDS.key),
        Relationship(REFUNDS_MART.name, REFUNDS.key, current_view(ORDERS).name),
    ),
)
