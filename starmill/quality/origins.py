"""Trace failed checks back to the runs that loaded the invalid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmill.datasets import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, RUN_ID
from starmill.functions.columns import (
    literal,
    to_aliased_columns,
    record,
    explode_matching_cases,
)
from starmill.functions.money import LINE_AMOUNT
from starmill.models.star import Star
from starmill.operators.joins import skew_join
from starmill.operators.sets import union_all
from starmill.quality.checks import Check, Relationship, RowLevelCheck


def count_violations_by_run(star: Star, checks: Sequence[Check]) -> DataFrame:
    """Count the rows violating each check, grouped by the run that loaded their current version.

    A sales line has both an order run and an item run, and is attributed to whichever supplied the
    checked column. Uniqueness checks (which are not row-level) and the incremental fact are skipped.
    """
    orders = star.orders.selectExpr(*ORDERS.columns, f"{RUN_ID} AS order_run")
    items = star.items.selectExpr(
        *ORDER_ITEMS.columns, f"{LINE_AMOUNT} AS sales_amount", RUN_ID
    )
    model_dfs = {
        "int_orders_deduped": star.orders,
        "dim_customers": star.current(CUSTOMERS),
        "dim_products": star.current(PRODUCTS),
        "fact_sales": skew_join(items, orders, ORDERS.key),
    }

    def find_violations(model: str) -> DataFrame:
        df, cases = model_dfs[model], []
        for check in (check for check in checks if check.model == model):
            if isinstance(check, Relationship):
                match_flag = f"_known_{check.column}"
                parent_keys = model_dfs[check.parent].selectExpr(
                    check.column, f"true AS {match_flag}"
                )
                df = skew_join(df, parent_keys, check.column, "left")
                cases.append(
                    (
                        f"{check.column} IS NOT NULL AND {match_flag} IS NULL",
                        _origin_struct(check),
                    )
                )
            elif isinstance(check, RowLevelCheck):
                cases.append((check.offending, _origin_struct(check)))
        return df.selectExpr(explode_matching_cases(cases))

    violations = union_all(
        map(find_violations, sorted(model_dfs.keys() & {c.model for c in checks}))
    )
    return violations.groupBy(*violations.columns).agg(
        *to_aliased_columns(offending_rows="count(*)")
    )


def _origin_struct(check: Check) -> str:
    is_order_column = (
        check.model == "fact_sales" and check.column in ORDERS.attribute_names
    )
    return record(
        run_id="order_run" if is_order_column else RUN_ID,
        model=literal(check.model),
        column_name=literal(check.column),
        check_name=literal(check.name),
    )
