"""Check that every query succeeds on an empty extract with no exported or loaded data."""

import pytest

from starmill.query_index import discover_queries

# Reports that return a fixed number of rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "build_star_schema": 13,
    "ci_gated_build": 44,
    "column_profile": 19,
    "deploy_production": 5,
    "deployment_preview": 16,
    "fact_merge_restart": 5,
    "gated_release": 10,
    "model_catalog": 99,
    "publish_environments": 52,
    "quality_suite": 31,
    "source_freshness": 4,
}


@pytest.fixture(scope="module")
def results(spark, empty_shop, start_selected):
    return start_selected(lambda query: query(spark, empty_shop).collect())


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_input(results, name):
    assert len(results[name].result()) == FIXED_ROW_COUNTS.get(name, 0)
