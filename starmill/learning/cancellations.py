"""Predict the cancellation risk of orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from starmill.functions.columns import literal, to_aliased_columns
from starmill.functions.money import LINE_AMOUNT
from starmill.learning.classifier import predict_probability
from starmill.operators.joins import skew_join
from starmill.session import materialize

FOLDS = 5
# Smoothing weights: the order count at which a group's observed rate and the prior weigh equally.
COUNTRY_PRIOR_WEIGHT = 50
CUSTOMER_PRIOR_WEIGHT = 10

FEATURES = (
    "ln(country_rate / (1 - country_rate))",
    "ln(customer_rate / (1 - customer_rate))",
    "log1p(lines)",
    "lines IS NULL",
    "log1p(least(greatest(amount, 0), 10000))",
    "datediff(order_date, created_at) BETWEEN 0 AND 30",
    "datediff(order_date, created_at) BETWEEN 31 AND 90",
    "created_at IS NULL",
)


def predict_cancellation_risk(
    orders_df: DataFrame,
    items_df: DataFrame,
    customers_df: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Train on closed orders before ``cutoff_date``, and predict ``risk`` for later closed orders.

    Features are the order size, the account age, and the cancellation rates of the customer and
    the customer's country in the training period.
    """
    order_sizes_df = items_df.groupBy("order_id").agg(
        *to_aliased_columns(lines="count(*)", amount=f"sum({LINE_AMOUNT})")
    )
    is_training = f"order_date < {literal(cutoff_date)}"
    closed_orders_df = (
        orders_df.filter("status IN ('completed', 'cancelled')")
        .dropna(subset=["order_id", "order_date"])
        .selectExpr(
            "order_id",
            "customer_id",
            "order_date",
            "status = 'cancelled' AS was_cancelled",
            f"IF({is_training}, pmod(hash(order_id), {FOLDS}), NULL) AS fold",
        )
        .join(order_sizes_df, "order_id", "left")
    )
    accounts_df = customers_df.select("customer_id", "country", "created_at")
    enriched_df = materialize(
        skew_join(closed_orders_df, accounts_df, "customer_id", "left")
    )
    smoothed_rate_expr = "(count_if(was_cancelled) + 1) / (count(*) + 2)"
    global_rate = (
        enriched_df.filter("fold IS NOT NULL").selectExpr(smoothed_rate_expr).first()[0]
    )

    def target_encode(
        df: DataFrame, key: str, output_column: str, prior: str, prior_weight: int
    ) -> DataFrame:
        joined_df = skew_join(
            df,
            _compute_out_of_fold_counts(enriched_df, key),
            [key, "fold"],
            nulls_match=True,
        )
        rate_expr = f"(cancelled + {prior_weight} * {prior}) / (seen + {prior_weight})"
        return joined_df.selectExpr(
            "* EXCEPT (cancelled, seen)", f"{rate_expr} AS {output_column}"
        )

    encoded_df = target_encode(
        enriched_df,
        "country",
        "country_rate",
        f"{global_rate!r}D",
        COUNTRY_PRIOR_WEIGHT,
    )
    encoded_df = target_encode(
        encoded_df,
        "customer_id",
        "customer_rate",
        "country_rate",
        CUSTOMER_PRIOR_WEIGHT,
    )
    encoded_df = materialize(encoded_df)
    predictions_df = predict_probability(
        encoded_df.filter("fold IS NOT NULL"),
        encoded_df.filter("fold IS NULL"),
        FEATURES,
        "was_cancelled",
    )
    return predictions_df.selectExpr("order_id", "was_cancelled", "probability AS risk")


def _compute_out_of_fold_counts(df: DataFrame, key: str) -> DataFrame:
    """Count total (``seen``) and ``cancelled`` out-of-fold training orders per key and fold.

    Excluding an order's own fold prevents target leakage. Holdout orders have a null fold and get
    the counts from all training folds.
    """

    def build_out_of_fold_count(condition: str) -> str:
        in_fold_count = f"count_if(fold IS NOT NULL AND {condition})"
        return f"sum({in_fold_count}) OVER (PARTITION BY {key}) - {in_fold_count}"

    count_columns = to_aliased_columns(
        seen=build_out_of_fold_count("true"),
        cancelled=build_out_of_fold_count("was_cancelled"),
    )
    return df.groupBy(key, "fold").agg(*count_columns)
