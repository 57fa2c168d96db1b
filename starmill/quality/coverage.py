"""Coverage checks for rows dropped from the fact table and keys missing from source exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import INGESTED_AT, Dataset, FieldType
from starmill.functions.columns import literal, to_aliased_columns
from starmill.functions.money import LINE_AMOUNT
from starmill.functions.parsing import parse
from starmill.operators.joins import skew_join


def find_unmatched_orders_and_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return current items with no order (and their lost amount) and orders with no items."""
    orphaned_items = skew_join(
        items, orders.select("order_id"), "order_id", "anti"
    ).selectExpr(
        "'item_without_order' AS problem",
        "order_id",
        "order_item_id",
        "string(NULL) AS status",
        f"{LINE_AMOUNT} AS lost_amount",
        f"{INGESTED_AT} AS loaded_at",
    )
    empty_orders = orders.join(
        items.select("order_id").distinct(), "order_id", "anti"
    ).selectExpr(
        "'order_without_items' AS problem",
        "order_id",
        "status",
        f"{INGESTED_AT} AS loaded_at",
    )
    return orphaned_items.unionByName(empty_orders, allowMissingColumns=True)


def find_unexported_keys(
    history: DataFrame, records: DataFrame, fact: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return stored keys missing from the delivered records, with their sales line counts.

    The loader never deletes, so these keys stay current even if the source has removed them.
    """
    key = dataset.key
    exported_keys = records.selectExpr(
        f"{parse(key, FieldType.INTEGER)} AS {key}"
    ).distinct()
    sales_counts = fact.groupBy(key).agg(*to_aliased_columns(sales_lines="count(*)"))
    return (
        history.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            *to_aliased_columns(
                last_loaded_at=f"max({INGESTED_AT})", version_count="count(*)"
            )
        )
        .join(exported_keys, key, "anti")
        .join(sales_counts, key, "left")
        .selectExpr(
            f"{literal(dataset.name)} AS dataset",
            f"{key} AS business_key",
            "last_loaded_at",
            "version_count",
            "ifnull(sales_lines, 0) AS sales_lines",
        )
    )
