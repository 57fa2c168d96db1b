"""Customer lifetime value, RFM scoring, cohort retention and identity resolution.

A guest account can hold a large share of all orders, causing skew. Purchases are therefore
aggregated by day or month before any per-customer window, which bounds the partition size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from starmill.datasets import CUSTOMERS
from starmill.functions.columns import comma_join, literal, to_aliased_columns, record
from starmill.functions.dates import month_index, truncate_to_month
from starmill.functions.money import as_money, money_or_zero, safe_divide, total
from starmill.models.views import build_staging_view
from starmill.operators.clusters import connected_components
from starmill.operators.joins import skew_join
from starmill.operators.ordering import RANGE_BLOCK, Ordering, with_range_blocks
from starmill.session import materialize

# Input expression for each RFM score. Recency is negated so that higher is always better.
_RFM_SCORE_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def compute_lifetime_value(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute order count, revenue and purchase cadence per customer, including non-buyers."""
    prev_order_date = (
        "lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)"
    )
    cadence_measures = {
        "first_order_date": "min(order_date)",
        "last_order_date": "max(order_date)",
        "median_gap_days": "median(gap)",
    }
    totals = (
        purchases.groupBy("customer_id", "order_date")
        .agg(*to_aliased_columns(orders="count(*)", sales_amount=total()))
        .selectExpr("*", f"datediff(order_date, {prev_order_date}) AS gap")
        .groupBy("customer_id")
        .agg(
            *to_aliased_columns(orders="sum(orders)", spent=total(), **cadence_measures)
        )
    )
    return (
        customers.filter("customer_id IS NOT NULL")
        .join(totals, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "country",
            "ifnull(orders, 0) AS order_count",
            f"{money_or_zero('spent')} AS revenue",
            f"{safe_divide('spent', 'orders')} AS mean_order_value",
            *cadence_measures,
        )
    )


def compute_rfm_measures(purchases: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value before ``as_of_date``."""
    return (
        purchases.filter(
            f"customer_id IS NOT NULL AND order_date < {literal(as_of_date)}"
        )
        .groupBy("customer_id")
        .agg(
            *to_aliased_columns(
                recency_days=f"datediff({literal(as_of_date)}, max(order_date))",
                frequency="count(*)",
                monetary=total(),
            )
        )
    )


def compute_rfm_scores(measures: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Bucket each RFM measure by the exact fraction of customers with a strictly worse value.

    Ties get the same score, which ``ntile`` does not guarantee. Only distinct values are ranked,
    to find each bucket's lower bound; customers are then scored without a join.
    """
    measures = materialize(measures)
    measure_structs = comma_join(
        record(score=literal(name), value=as_money(expr))
        for name, expr in _RFM_SCORE_EXPRS.items()
    )
    value_counts = (
        measures.selectExpr(f"inline(array({measure_structs}))")
        .groupBy("score", "value")
        .count()
    )
    lower_bounds = (
        Ordering(["score"], "value", RANGE_BLOCK)
        .with_running_sums(
            with_range_blocks(value_counts, "score", "value"), seen="count"
        )
        .groupBy(
            "score",
            *to_aliased_columns(
                grade=f"1 + {num_buckets} * (seen - count) DIV seen_total"
            ),
        )
        .agg(*to_aliased_columns(start="min(value)"))
        .collect()
    )

    def build_score_expr(score_name: str) -> str:
        bucket_exprs = [
            f"IF({_RFM_SCORE_EXPRS[score_name]} >= {row.start}, {row.grade}, 1)"
            for row in lower_bounds
            if row.score == score_name
        ]
        return f"array_max(array({comma_join(['1', *bucket_exprs])})) AS {score_name}"

    return measures.selectExpr("*", *map(build_score_expr, _RFM_SCORE_EXPRS))


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    months_since = f"{month_index('month')} - {month_index('cohort_month')}"
    return (
        purchases.dropna(subset=["customer_id", "order_date"])
        .groupBy(
            "customer_id", *to_aliased_columns(month=truncate_to_month("order_date"))
        )
        .agg(*to_aliased_columns(sales_amount=total()))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .groupBy("cohort_month", *to_aliased_columns(months_since=months_since))
        .agg(*to_aliased_columns(active_customers="count(*)", revenue=total()))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def resolve_identities(
    customer_history: DataFrame, max_accounts_per_email: int = 10
) -> DataFrame:
    """Cluster accounts that have ever shared an email address, directly or transitively.

    An address used by more than ``max_accounts_per_email`` accounts is treated as a placeholder
    and ignored. The cluster id is the smallest customer id in the cluster.
    """
    accounts = build_staging_view(customer_history, CUSTOMERS).filter(
        "customer_id IS NOT NULL"
    )
    account_emails = (
        accounts.filter("email != ''").select("email", "customer_id").distinct()
    )
    shared_emails = (
        account_emails.groupBy("email")
        .agg(*to_aliased_columns(a="min(customer_id)", holders="count(*)"))
        .filter(f"holders BETWEEN 2 AND {max_accounts_per_email}")
    )
    edges = (
        skew_join(account_emails, shared_emails, "email")
        .selectExpr("a", "customer_id AS b")
        .filter("a != b")
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    clusters = members.groupBy("component").agg(
        *to_aliased_columns(first="min(customer_id)", size="count(*)")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(skew_join(members, clusters, "component"), "customer_id", "left")
        .selectExpr(
            "customer_id",
            "ifnull(first, customer_id) AS cluster_id",
            "ifnull(size, 1) AS cluster_size",
        )
    )
