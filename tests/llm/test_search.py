from itertools import zip_longest

import numpy as np
import pytest

from starmill.llm import queries
from starmill.llm.search import (
    ColumnarVectors,
    quantize_vectors,
    prune_candidates,
    top_k,
)
from tests.compare import assert_matches_plain_sql, assert_same_rows
from tests.llm.corpus import documents, with_clashing_columns


def vectors(spark, rows, element_type="bigint"):
    return documents(spark, rows, f"vec_id bigint, embedding array<{element_type}>")


def find_top_k_brute_force(query_rows, candidate_rows, k, metric):
    for query_id, query in query_rows:
        scored = []
        for vec_id, vector in candidate_rows:
            pairs = list(zip_longest(query, vector, fillvalue=0))
            product = sum(a * b for a, b in pairs)
            distance = sum((a - b) ** 2 for a, b in pairs)
            cost, score = (
                (-product, product)
                if metric == "inner_product"
                else (distance, distance)
            )
            scored += [(cost, vec_id, score)] * (vec_id != query_id)
        for rank, (_, vec_id, score) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, score


@pytest.mark.parametrize("metric", ["inner_product", "squared_distance"])
@pytest.mark.parametrize("element", ["bigint", "double"])
def test_top_k_matches_brute_force_across_multiple_blocks(spark, metric, element):
    rng = np.random.default_rng(1)
    shape = 900, 40
    embeddings = (
        rng.integers(-2, 3, shape) if element == "bigint" else rng.normal(size=shape)
    )
    rows = list(enumerate(embeddings.tolist()))
    rows += [(1000 + n, rows[0][1]) for n in range(300)]
    rows += [rows[7], (2000, [0] * 40), (2001, rows[3][1][:5]), (2050, [])]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    result_df = top_k(
        with_clashing_columns(
            vectors(spark, query_rows + query_rows[:1], element), "score", "row"
        ),
        with_clashing_columns(vectors(spark, rows, element), "query_id"),
        7,
        metric,
        exclude_self=True,
        query_block=10,
        candidate_block=500,
    )
    assert_same_rows(result_df, find_top_k_brute_force(query_rows, rows, 7, metric))


def test_pruning_keeps_exactly_the_pairs_meeting_threshold():
    points = np.random.default_rng(2).normal(size=(500, 96)) * 0.9 ** np.arange(96)
    scores = points[:20] @ points.T
    thresholds = np.sort(scores)[:, -3]
    result = prune_candidates(
        ColumnarVectors(points[:20]), ColumnarVectors(points), thresholds
    )
    assert np.array_equal(result, np.nonzero(scores >= thresholds[:, None]))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (None, [1.0, 1.0]),
        (2, None),
        (3, [1.0, None]),
    ]
    rows += [(4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0])]
    quantized_df = quantize_vectors(vectors(spark, rows, "double"), 64)
    expected = [(0, 1, 1, 31 * 64), (1, 1, 0, 31 * 64)]
    assert_same_rows(top_k(quantized_df, quantized_df, 20, exclude_self=True), expected)


def test_large_integer_scores_are_exact_or_saturate_on_overflow(spark):
    queries_df = vectors(spark, [(0, [2**30, 1])])
    rows = [(1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0]), (4, [-(2**62), 0])]
    candidates_df = vectors(spark, rows)
    expected = [(0, 1, 3, 2**63 - 1), (0, 2, 2, 2**60 + 1)]
    assert_same_rows(top_k(queries_df, candidates_df, 2), expected)


def test_handles_empty_queries_or_candidates(spark):
    df = vectors(spark, [(0, [1, 2])])
    assert (
        top_k(df, df.limit(0), 3).collect() == top_k(df.limit(0), df, 3).collect() == []
    )


def test_report_matches_plain_sql(spark, small_shop):
    assert_matches_plain_sql(spark, queries.nearest_embeddings, small_shop)
