"""Customer repurchase prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from starmill.functions.columns import comma_join, literal, to_aliased_columns
from starmill.learning.classifier import predict_probability
from starmill.session import materialize

TRAINING_PERIODS = 3
LOOKBACK_DAYS = (30, 90, 180, 365)

FEATURES = (
    "log1p(recency_days)",
    "least(recency_days, 365)",
    "log1p(least(tenure_days, 1000))",
    "recency_days / tenure_days",
    *(f"log1p(orders_{days}d)" for days in LOOKBACK_DAYS),
)


def predict_repurchase_probability(
    purchases: DataFrame, as_of_date: date, horizon_days: int = 90
) -> DataFrame:
    """Return each existing customer's repurchase ``probability`` and actual outcome for the horizon.

    The model is trained on earlier customer snapshots whose horizons all end before
    ``as_of_date``. Features for all snapshot dates are computed in one pass over the purchases.
    """
    snapshot_dates = [
        as_of_date - timedelta(horizon_days * period)
        for period in range(TRAINING_PERIODS + 1)
    ]
    lookback_aggs = {
        f"orders_{days}d": f"count_if(age BETWEEN 1 AND {days})"
        for days in LOOKBACK_DAYS
    }
    snapshots = materialize(
        purchases.dropna(subset=["customer_id", "order_date"])
        .selectExpr(
            "*",
            f"explode(array({comma_join(map(literal, snapshot_dates))})) AS seen_on",
        )
        .selectExpr("*", "datediff(seen_on, order_date) AS age")
        .groupBy("customer_id", "seen_on")
        .agg(
            *to_aliased_columns(
                recency_days="min(age) FILTER (WHERE age > 0)",
                tenure_days="max(age)",
                bought_again=f"bool_or(-age BETWEEN 0 AND {horizon_days - 1})",
                **lookback_aggs,
            )
        )
        .filter("recency_days IS NOT NULL")
    )
    is_current = f"seen_on = {literal(as_of_date)}"
    scored = predict_probability(
        snapshots.filter(f"NOT {is_current}"),
        snapshots.filter(is_current),
        FEATURES,
        "bought_again",
    )
    return scored.select("customer_id", "recency_days", "bought_again", "probability")
