"""Predefined queries that train on an extract and return predictions for held-out rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics.customers import compute_rfm_measures
from starmill.analytics.queries import SCORING_DATE
from starmill.learning.cancellations import predict_cancellation_risk
from starmill.learning.categories import predict_categories
from starmill.learning.forecast import forecast_demand
from starmill.learning.recommendations import recommend
from starmill.learning.repurchase import predict_repurchase_probability
from starmill.learning.segments import with_segments
from starmill.models.star import Star

HISTORY_START = date(2024, 1, 1)
MID_YEAR = date(2025, 7, 1)
LAST_QUARTER = date(2025, 10, 1)


def customer_segments(
    spark: SparkSession, extract: str, as_of_date: date = SCORING_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return with_segments(
        compute_rfm_measures(Star.of_extract(spark, extract).purchases, as_of_date)
    )


def product_recommendations(
    spark: SparkSession, extract: str, as_of_date: date = LAST_QUARTER
) -> DataFrame:
    """Recommend ten products for each buyer that they had not purchased by ``as_of_date``."""
    return recommend(Star.of_extract(spark, extract).fact_sales, as_of_date)


def order_cancellation_risk(
    spark: SparkSession, extract: str, cutoff_date: date = MID_YEAR
) -> DataFrame:
    """Return the cancellation risk and actual outcome of closed orders from ``cutoff_date`` on."""
    star = Star.of_extract(spark, extract)
    return predict_cancellation_risk(
        star.orders, star.items, star.dim_customers, cutoff_date
    )


def customer_repurchase_model(
    spark: SparkSession, extract: str, as_of_date: date = LAST_QUARTER
) -> DataFrame:
    """Return each buyer's 90-day repurchase probability and actual outcome."""
    return predict_repurchase_probability(
        Star.of_extract(spark, extract).purchases, as_of_date
    )


def category_demand_forecast(
    spark: SparkSession, extract: str, as_of_date: date = LAST_QUARTER
) -> DataFrame:
    """Return each category's forecast and actual daily units for four weeks from ``as_of_date``."""
    star = Star.of_extract(spark, extract)
    return forecast_demand(
        star.fact_sales, star.dim_products, HISTORY_START, as_of_date
    )


def product_category_fill(spark: SparkSession, extract: str) -> DataFrame:
    """Predict categories for unlabelled products and for a 20% holdout of labelled products."""
    products_df = Star.of_extract(spark, extract).dim_products
    return predict_categories(products_df, held_out="product_id % 5 = 0")
