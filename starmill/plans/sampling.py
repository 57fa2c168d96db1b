"""Sampling of the raw layer for development builds, preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Dataset
from starmill.functions.columns import to_aliased_columns
from starmill.models.star import Star
from starmill.operators.joins import skew_join
from starmill.operators.key_ranges import KeyRanges
from starmill.operators.ordering import Ordering
from starmill.session import materialize, run_in_parallel
from starmill.sources.warehouse import Warehouse

# The top 10 bits of the hash split each country into 1,024 evenly sized blocks.
_HASH_ORDERING = Ordering(
    ["country"], "_lot, customer_id", block="shiftright(_lot, 54)"
)


def sample_customers(customers_df: DataFrame, share: float, seed: int) -> DataFrame:
    """Return a stratified sample: ``share`` of each country's customers, at least one per country.

    Customers are ranked by a hash of their ID, so the sample is deterministic for any row order.
    """
    hashed_df = customers_df.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id", "country", f"xxhash64(customer_id, {seed}) AS _lot"
    )
    return (
        _HASH_ORDERING.with_running_sums(hashed_df, _place="1")
        .filter(f"_place <= greatest(1, round(_place_total * {share}))")
        .select("customer_id", "country")
    )


def write_sample(
    star: Star, warehouse: Warehouse, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write sampled customers and their orders, items and products to ``warehouse``.

    All versions of each record are copied, and foreign keys are followed from every version.
    Returns the sampled customers with their order and item counts.
    """

    def copy_history(dataset: Dataset, keys_df: DataFrame) -> DataFrame:
        history_df = KeyRanges.of(keys_df.select(dataset.key)).having(
            star.history(dataset)
        )
        return warehouse.raw(dataset).replace(history_df).read()

    def copy_children(
        dataset: Dataset, parent_df: DataFrame, parent: Dataset
    ) -> DataFrame:
        child_df = KeyRanges.of(parent_df.select(parent.key)).having(
            star.history(dataset)
        )
        return copy_history(dataset, materialize(child_df.select(dataset.key)))

    sampled_customers_df = materialize(
        sample_customers(star.dim_customers, share, seed)
    )
    _, orders_df = run_in_parallel(
        warehouse.spark,
        lambda: copy_history(CUSTOMERS, sampled_customers_df),
        lambda: copy_children(ORDERS, sampled_customers_df, CUSTOMERS),
    )
    items_df = copy_children(ORDER_ITEMS, orders_df, ORDERS)
    copy_history(PRODUCTS, items_df)

    customer_orders_df = orders_df.select("order_id", "customer_id").distinct()
    customer_items_df = skew_join(
        items_df.select("order_item_id", "order_id"), customer_orders_df, "order_id"
    )
    order_counts_df = customer_orders_df.groupBy("customer_id").agg(
        *to_aliased_columns(order_count="count(*)")
    )
    item_counts_df = customer_items_df.groupBy("customer_id").agg(
        *to_aliased_columns(item_count="count(DISTINCT order_item_id)")
    )
    return (
        sampled_customers_df.join(order_counts_df, "customer_id", "left")
        .join(item_counts_df, "customer_id", "left")
        .fillna(0, ["order_count", "item_count"])
    )
