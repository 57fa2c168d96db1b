"""Tests for sketch error bounds and for sample stratification and referential integrity."""

import math
from collections import Counter, defaultdict

import pytest

from starmill.analytics import queries, sketches
from starmill.datasets import CUSTOMERS, DATASETS, ORDER_ITEMS, ORDERS, PRODUCTS
from starmill.models.star import Star
from starmill.plans.queries import dev_environment_sample
from starmill.plans.sampling import sample_customers, write_sample
from tests.builders import read_rows
from tests.compare import assert_same_rows, query_models, collect_rows


@pytest.fixture(params=["messy_shop", "medium_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimated, exact):
    """Assert that the last two columns are within 5% or ±2 and all others match exactly."""
    actual, expected = (
        {row[:-2]: row[-2:] for row in rows} for rows in (estimated, exact)
    )
    assert len(estimated) == len(exact) and actual.keys() == expected.keys()
    for group, counts in expected.items():
        assert actual[group] == pytest.approx(counts, rel=0.05, abs=2)


def test_approx_distinct_buyers_within_tolerance(spark, shop):
    exact_sql = """
        SELECT grouping(month_start, category), month_start, category, count(*),
            count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM completed)
        LEFT JOIN dim_products USING (product_id) GROUP BY CUBE (month_start, category)"""
    estimated = collect_rows(queries.approx_distinct_buyers(spark, shop))
    assert_estimates_close(estimated, query_models(shop, exact_sql))


def test_approx_rolling_active_customers_within_tolerance(spark, shop):
    customers_by_day = defaultdict(list)
    for order_id, customer_id, day, *_ in query_models(shop, "FROM int_orders_deduped"):
        if None not in (order_id, customer_id, day):
            customers_by_day[day].append(customer_id)

    def count_active(end_date, window_days):
        days = [
            day for day in customers_by_day if 0 <= (end_date - day).days < window_days
        ]
        return len({customer for day in days for customer in customers_by_day[day]})

    exact = [
        (day, len(ids), count_active(day, 7), count_active(day, 30))
        for day, ids in customers_by_day.items()
    ]
    assert_estimates_close(
        collect_rows(queries.approx_rolling_active_customers(spark, shop)), exact
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, shop):
    sql = """
        SELECT country, list(value) FROM (
            SELECT any_value(country) AS country, sum(sales_amount) AS value
            FROM completed LEFT JOIN dim_customers USING (customer_id) GROUP BY order_id)
        WHERE value IS NOT NULL GROUP BY country"""
    values_by_country = dict(query_models(shop, sql))
    rows = collect_rows(queries.approx_order_value_quantiles(spark, shop))
    assert_same_rows(
        [row[:2] for row in rows], [(c, len(v)) for c, v in values_by_country.items()]
    )
    for country, n, *estimates in rows:
        values = values_by_country[country]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.005) * n
            assert sum(value <= estimate for value in values) >= (quantile - 0.005) * n


def test_approx_best_sellers_within_error_bounds(spark, shop):
    sql = "SELECT date_trunc('month', order_date)::DATE, product_id FROM fact_sales"
    exact = Counter(line for line in query_models(shop, sql) if None not in line)
    monthly_totals = Counter(month for month, _ in exact.elements())
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_best_sellers(spark, shop))
    }
    assert estimated.keys() >= {
        key for key, n in exact.items() if n >= 0.002 * monthly_totals[key[0]]
    }
    for key, (estimate, month_lines) in estimated.items():
        assert month_lines == monthly_totals[key[0]]
        assert abs(estimate - exact[key]) <= 0.001 * month_lines <= exact[key]


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END AS product_id"
    fact_df = spark.range(200_000).selectExpr(
        product_expr, "DATE'2025-01-05' AS order_date"
    )
    [best_seller] = sketches.estimate_best_sellers(fact_df).collect()
    assert (
        best_seller.product_id == -1 and abs(best_seller.estimated_lines - 400) <= 200
    )


def test_stratified_sample_selects_ten_percent_per_country(spark, shop):
    population_sql = "SELECT country, count(*) FROM dim_customers WHERE customer_id NOT NULL GROUP BY 1"
    sample_counts = Counter(
        row.country for row in dev_environment_sample(spark, shop).collect()
    )
    for country, n in query_models(shop, population_sql):
        assert (
            max(1, math.floor(0.09 * n))
            <= sample_counts[country]
            <= math.ceil(0.11 * n)
        )


def test_sampling_is_order_independent_and_unbiased_by_id(spark):
    customers_df = spark.range(2000).selectExpr(
        "id AS customer_id", "'Chile' AS country"
    )
    sampled = collect_rows(sample_customers(customers_df, 0.1, seed=0))
    assert_same_rows(
        sample_customers(customers_df.repartition(3), 0.1, seed=0), sampled
    )
    assert 70 <= sum(customer_id < 1000 for customer_id, _ in sampled) <= 130


def test_sample_follows_foreign_keys_across_all_versions(spark, messy_shop, warehouse):
    raw = {dataset: read_rows(messy_shop, dataset.raw_table) for dataset in DATASETS}

    def get_child_keys(dataset, parent_keys):
        return {row[0] for row in raw[dataset] if row[1] in parent_keys} - {None}

    sampled = collect_rows(write_sample(Star.of_extract(spark, messy_shop), warehouse))
    for customer_id, _, order_count, item_count in sampled:
        order_ids = get_child_keys(ORDERS, {customer_id})
        assert (order_count, item_count) == (
            len(order_ids),
            len(get_child_keys(ORDER_ITEMS, order_ids)),
        )
    keys = {CUSTOMERS: {row[0] for row in sampled}}
    keys[ORDERS] = get_child_keys(ORDERS, keys[CUSTOMERS])
    keys[ORDER_ITEMS] = get_child_keys(ORDER_ITEMS, keys[ORDERS])
    keys[PRODUCTS] = {
        row[2] for row in raw[ORDER_ITEMS] if row[0] in keys[ORDER_ITEMS]
    } - {None}
    for dataset, rows in raw.items():
        assert_same_rows(
            warehouse.history(dataset), [r for r in rows if r[0] in keys[dataset]]
        )
