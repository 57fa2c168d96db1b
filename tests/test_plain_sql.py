"""Tests that each query with a plain SQL equivalent returns exactly the same results."""

import pytest

from starmill.models.queries import fact_sales
from starmill.plain_sql import load_plain_sql
from starmill.query_index import discover_queries
from starmill.session import materialize
from tests.compare import assert_matches_plain_sql, scalable_steps_only

QUERIES_WITH_PLAIN_SQL = [
    name for name, query in discover_queries().items() if load_plain_sql(query)
]


@pytest.fixture(scope="module")
def comparisons(spark, messy_shop, start_selected):
    with scalable_steps_only():
        yield start_selected(
            lambda query: assert_matches_plain_sql(spark, query, messy_shop)
        )


@pytest.mark.parametrize("name", QUERIES_WITH_PLAIN_SQL)
def test_query_matches_plain_sql_on_messy_data(comparisons, name):
    comparisons[name].result()


def test_fact_sales_matches_plain_sql_on_realistic_data(spark, small_shop):
    assert_matches_plain_sql(spark, fact_sales, small_shop)


def test_cross_join_is_detected_even_when_materialized(spark):
    with scalable_steps_only(), pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
