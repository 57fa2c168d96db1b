"""Predefined business reports, computed directly from an extract's raw history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.analytics import baskets, customers, products, sales, sketches
from starmill.datasets import CUSTOMERS
from starmill.models.star import Star
from starmill.sources.extract import read_history
from starmill.sources.warehouse import materialize_as_table

SCORING_DATE = date(2026, 1, 1)


def sales_wide_export(spark: SparkSession, extract: str) -> DataFrame:
    """Write the star schema as one denormalized table for reporting tools."""
    star = Star.of_extract(spark, extract)
    wide_table = sales.build_wide_table(
        star.fact_sales, star.dim_customers, star.dim_products
    )
    return materialize_as_table("sales_wide", wide_table)


def sales_cube(spark: SparkSession, extract: str) -> DataFrame:
    """Aggregate completed sales by year, country and category, with all subtotals."""
    star = Star.of_extract(spark, extract)
    return sales.cube(star.fact_sales, star.dim_customers, star.dim_products)


def daily_sales_trend(spark: SparkSession, extract: str) -> DataFrame:
    """Compute daily revenue from completed orders, with rolling and year-to-date totals."""
    return sales.compute_daily_trend(Star.of_extract(spark, extract).purchases)


def monthly_category_growth(spark: SparkSession, extract: str) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth."""
    star = Star.of_extract(spark, extract)
    return sales.compute_category_growth(star.fact_sales, star.dim_products)


def order_totals(spark: SparkSession, extract: str) -> DataFrame:
    """Aggregate order lines to one row per order."""
    star = Star.of_extract(spark, extract)
    return sales.order_totals(star.orders, star.items)


def order_status_mix(spark: SparkSession, extract: str) -> DataFrame:
    """Count orders by status for each month and country, with the cancellation rate."""
    star = Star.of_extract(spark, extract)
    return sales.compute_status_mix(star.orders, star.dim_customers)


def top_products_per_category(spark: SparkSession, extract: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    star = Star.of_extract(spark, extract)
    return products.get_top_products_per_category(star.fact_sales, star.dim_products)


def product_abc_classes(spark: SparkSession, extract: str) -> DataFrame:
    """Assign each product an ABC class by cumulative revenue share."""
    star = Star.of_extract(spark, extract)
    return products.assign_abc_classes(star.fact_sales, star.dim_products)


def customer_lifetime_value(spark: SparkSession, extract: str) -> DataFrame:
    """Summarize each customer's completed purchases."""
    star = Star.of_extract(spark, extract)
    return customers.compute_lifetime_value(star.purchases, star.dim_customers)


def customer_rfm_scores(
    spark: SparkSession, extract: str, as_of_date: date = SCORING_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    measures = customers.compute_rfm_measures(
        Star.of_extract(spark, extract).purchases, as_of_date
    )
    return customers.compute_rfm_scores(measures)


def cohort_retention(spark: SparkSession, extract: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(Star.of_extract(spark, extract).purchases)


def customer_identity_clusters(spark: SparkSession, extract: str) -> DataFrame:
    """Cluster customer accounts that have ever shared an email address."""
    return customers.resolve_identities(read_history(spark, extract, CUSTOMERS))


def product_pair_affinity(spark: SparkSession, extract: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift."""
    return baskets.compute_pair_affinity(_load_baskets(spark, extract))


def frequent_product_sets(spark: SparkSession, extract: str) -> DataFrame:
    """Find all sets of products that are frequently ordered together."""
    return baskets.find_frequent_itemsets(_load_baskets(spark, extract))


def product_copurchase_rank(spark: SparkSession, extract: str) -> DataFrame:
    """Score products by weighted PageRank in the co-purchase graph."""
    return baskets.compute_copurchase_pagerank(_load_baskets(spark, extract))


def product_communities(spark: SparkSession, extract: str) -> DataFrame:
    """Detect communities in the co-purchase graph and compare them with product categories."""
    dim_products = Star.of_extract(spark, extract).dim_products
    return baskets.detect_product_communities(
        _load_baskets(spark, extract), dim_products
    )


def approx_similar_products(spark: SparkSession, extract: str) -> DataFrame:
    """Find product pairs with similar sets of buyers."""
    return baskets.find_similar_products(Star.of_extract(spark, extract).fact_sales)


def approx_distinct_buyers(spark: SparkSession, extract: str) -> DataFrame:
    """Estimate distinct buyers and orders by month and category, with subtotals."""
    star = Star.of_extract(spark, extract)
    return sketches.estimate_distinct_buyers(star.fact_sales, star.dim_products)


def approx_rolling_active_customers(spark: SparkSession, extract: str) -> DataFrame:
    """Estimate weekly and monthly active customers from a materialized table of daily sketches."""
    activity = sketches.daily_activity(Star.of_extract(spark, extract).orders)
    return sketches.estimate_rolling_active_customers(
        materialize_as_table("daily_activity", activity)
    )


def approx_order_value_quantiles(spark: SparkSession, extract: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per country."""
    star = Star.of_extract(spark, extract)
    return sketches.estimate_order_value_quantiles(star.purchases, star.dim_customers)


def approx_best_sellers(spark: SparkSession, extract: str) -> DataFrame:
    """Estimate each month's most ordered products without counting every product exactly."""
    return sketches.estimate_best_sellers(Star.of_extract(spark, extract).fact_sales)


def _load_baskets(spark: SparkSession, extract: str) -> DataFrame:
    return baskets.build_baskets(Star.of_extract(spark, extract).fact_sales)
