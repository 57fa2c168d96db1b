"""Test that ML models beat baselines on held-out data, handle edge cases and avoid data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from starmill.analytics.queries import customer_rfm_scores
from starmill.datasets import DATASETS
from starmill.learning import queries
from starmill.learning.queries import HISTORY_START, LAST_QUARTER, MID_YEAR
from starmill.plain_sql import load_plain_sql
from tests.builders import read_rows, version, write_extract
from tests.compare import assert_same_rows, query_models, collect_rows, run_sql

PURCHASES_SQL = """
    SELECT DISTINCT customer_id, product_id, order_date FROM completed
    WHERE customer_id NOT NULL AND order_date NOT NULL"""
CLOSED_ORDERS_SQL = """
    SELECT order_id, o.status = 'cancelled', o.order_date, count(f.order_id)
    FROM int_orders_deduped o LEFT JOIN fact_sales f USING (order_id)
    WHERE order_id NOT NULL AND o.order_date NOT NULL AND o.status IN ('completed', 'cancelled')
    GROUP BY ALL"""


@pytest.fixture(params=["messy_shop", "medium_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def mean_squared_error(predictions, labels):
    return np.mean((np.array(labels, float) - predictions) ** 2)


def test_segments_have_lower_inertia_than_monetary_score_groups(spark, shop):
    rfm_rows = sorted(run_sql(shop, load_plain_sql(customer_rfm_scores))[1])
    rows = sorted(collect_rows(queries.customer_segments(spark, shop)))
    assert [row[:4] for row in rows] == [row[:4] for row in rfm_rows]
    features = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_centroid_distances(labels):
        _, labels = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return squared_distances[
            np.arange(len(features)), labels
        ], squared_distances.min(axis=1)

    assigned_distances, nearest_distances = compute_centroid_distances(
        [row[-1] for row in rows]
    )
    assert {row[-1] for row in rows} == set(range(5))
    assert np.mean(assigned_distances <= nearest_distances) >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.8 * compute_centroid_distances([row[-1] for row in rfm_rows])[0].sum()
    )


def test_recommendations_are_unpurchased_ranked_and_beat_popularity_baseline(
    spark, shop
):
    past_purchases, held_out = defaultdict(set), set()
    for customer, product, day in query_models(
        shop, f"{PURCHASES_SQL} AND product_id NOT NULL"
    ):
        if day < LAST_QUARTER:
            past_purchases[customer].add(product)
        else:
            held_out.add((customer, product))
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    recommendations = defaultdict(list)
    for customer, *entry in sorted(
        collect_rows(queries.product_recommendations(spark, shop))
    ):
        recommendations[customer].append(entry)
    assert recommendations.keys() <= past_purchases.keys()
    hits = baseline_hits = 0
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, products in past_purchases.items():
        candidates = [
            product for product in popularity_ranking if product not in products
        ]
        entries = recommendations[customer]
        recommended = {product for _, product, _ in entries}
        assert [rank for rank, _, _ in entries] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        assert len(recommended) == len(entries) and recommended <= set(candidates)
        hits += sum((customer, product) in held_out for product in recommended)
        baseline_hits += sum(
            (customer, product) in held_out for product in candidates[:10]
        )
    if len(past_purchases) >= 1000:
        assert hits > baseline_hits


def test_cancellation_risk_beats_base_rate_and_order_size_baselines(spark, shop):
    closed_orders = sorted(query_models(shop, CLOSED_ORDERS_SQL))
    held_out = [order for order in closed_orders if order[2] >= MID_YEAR]
    rows = sorted(collect_rows(queries.order_cancellation_risk(spark, shop)))
    assert [row[:2] for row in rows] == [order[:2] for order in held_out]
    _, labels, risks = zip(*rows)
    assert all(0 <= risk <= 1 for risk in risks)
    if len(rows) >= 1000:
        base_rate = np.mean(
            [order[1] for order in closed_orders if order[2] < MID_YEAR]
        )
        assert mean_squared_error(risks, labels) < mean_squared_error(base_rate, labels)
        order_sizes = [order[3] for order in held_out]
        assert area_under_roc(risks, labels) > area_under_roc(order_sizes, labels)


def test_repurchase_probability_is_informative(spark, shop):
    purchase_ages = defaultdict(list)
    for customer, _, day in query_models(shop, PURCHASES_SQL):
        purchase_ages[customer].append((LAST_QUARTER - day).days)
    expected = [
        (
            customer,
            min(age for age in ages if age > 0),
            any(-90 < age <= 0 for age in ages),
        )
        for customer, ages in purchase_ages.items()
        if max(ages) > 0
    ]
    rows = collect_rows(queries.customer_repurchase_model(spark, shop))
    assert_same_rows([row[:3] for row in rows], expected)
    _, recency, labels, probabilities = zip(*rows)
    assert all(0 <= probability <= 1 for probability in probabilities)
    if len(rows) >= 1000:
        assert mean_squared_error(probabilities, labels) <= 0.9 * np.var(labels)
        recency_auc = area_under_roc(-np.array(recency), labels)
        assert area_under_roc(probabilities, labels) >= recency_auc - 0.02


def test_forecast_beats_seasonal_naive_baseline(spark, shop):
    sql = """
        SELECT category, order_date, sum(quantity)
        FROM completed JOIN dim_products USING (product_id)
        WHERE quantity > 0 AND category NOT NULL AND order_date NOT NULL GROUP BY ALL"""
    demand = Counter({row[:2]: row[2] for row in query_models(shop, sql)})
    categories = {
        category for category, day in demand if HISTORY_START <= day < LAST_QUARTER
    }
    expected_keys = [
        (category, LAST_QUARTER + timedelta(n))
        for category in categories
        for n in range(28)
    ]
    rows = collect_rows(queries.category_demand_forecast(spark, shop))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, demand[key]) for key in expected_keys]
    )
    error = naive_error = 0
    for category, day, actual, forecast in rows:
        same_weekday = LAST_QUARTER + timedelta((day - LAST_QUARTER).days % 7 - 7)
        assert 0 <= forecast < float("inf")
        error += abs(actual - forecast)
        naive_error += abs(actual - demand[category, same_weekday])
    assert error <= naive_error


def test_predicted_categories_beat_majority_class_baseline(spark, shop):
    category_by_product = dict(
        query_models(
            shop,
            "SELECT product_id, category FROM dim_products WHERE product_id NOT NULL",
        )
    )
    train_labels = {
        product: label
        for product, label in category_by_product.items()
        if label and product % 5
    }
    rows = collect_rows(queries.product_category_fill(spark, shop))
    assert_same_rows(
        [row[:2] for row in rows], category_by_product.items() - train_labels.items()
    )
    assert all(
        prediction in train_labels.values() and 0 <= confidence <= 1
        for _, _, prediction, confidence in rows
    )
    held_out = [(label, prediction) for _, label, prediction, _ in rows if label]
    if len(held_out) >= 100:
        [(majority_class, _)] = Counter(train_labels.values()).most_common(1)
        error_count = sum(label != prediction for label, prediction in held_out)
        assert error_count <= sum(label != majority_class for label, _ in held_out) / 2


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.customer_segments, 2),
        (queries.product_recommendations, 0),
        (queries.order_cancellation_risk, 1),
        (queries.customer_repurchase_model, 2),
        (queries.product_category_fill, 1),
    ],
)
def test_models_handle_minimal_training_data(spark, tmp_path, query, rows):
    day = MID_YEAR - timedelta(1)
    extract = write_extract(
        tmp_path,
        raw_products=[version(1, "Lamp", "Decor", None), version(2, None, None, None)],
        raw_orders=[
            *(version(n, n, day, "completed") for n in (1, 2)),
            version(3, None, MID_YEAR, "cancelled"),
        ],
        raw_order_items=[version(n, n, 1, 1, None) for n in (1, 2)],
    )
    result = collect_rows(query(spark, extract))
    assert len(result) == rows and all(row[-1] is not None for row in result)


@pytest.mark.parametrize(
    ("query", "first_hidden_day", "outcome"),
    [
        (queries.order_cancellation_risk, MID_YEAR, "was_cancelled"),
        (queries.customer_repurchase_model, LAST_QUARTER, "bought_again"),
        (queries.category_demand_forecast, LAST_QUARTER, "actual_units"),
        (queries.product_recommendations, LAST_QUARTER, ""),
    ],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, small_shop, tmp_path, query, first_hidden_day, outcome
):
    tables = {
        dataset.raw_table: read_rows(small_shop, dataset.raw_table)
        for dataset in DATASETS
    }
    flipped_status = {"completed": "cancelled", "cancelled": "completed"}
    tables["raw_orders"] = [
        (
            key,
            customer,
            day,
            flipped_status.get(status, status) if is_held_out else status,
            *lineage,
        )
        for key, customer, day, status, *lineage in tables["raw_orders"]
        for is_held_out in [day is not None and day >= first_hidden_day]
    ]
    predictions = collect_rows(query(spark, small_shop).drop(outcome))
    assert_same_rows(
        query(spark, write_extract(tmp_path, **tables)).drop(outcome), predictions
    )
