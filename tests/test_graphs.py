"""Test co-occurrence and graph operators against brute force, with large groups and long chains."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from starmill.analytics import queries
from starmill.analytics.baskets import build_baskets, detect_product_communities
from starmill.operators import clusters, overlaps, pagerank
from starmill.operators.clusters import detect_communities, connected_components
from starmill.operators.itemsets import frequent_itemsets
from starmill.session import create_small_dataframe
from tests.builders import version, write_extract
from tests.compare import assert_same_rows, query_models, collect_rows


@pytest.fixture(scope="module")
def groups():
    """Return many small groups sharing a hot item, plus large groups, two of equal size."""
    rng = random.Random(11)
    items = [-65, -1, *range(40), *range(2**40, 2**40 + 30)]
    small_groups = [{0, *rng.sample(items[n % 60 : n % 60 + 6], 2)} for n in range(150)]
    large_groups = [
        set(rng.sample(items, size)) for size in (9, 12, 15, 20, 40, 40, 70)
    ]
    return [*small_groups, *large_groups, {777}, {1}]


@pytest.fixture
def low_size_limits(monkeypatch):
    monkeypatch.setattr(overlaps, "SMALL_GROUP", 2)
    monkeypatch.setattr(overlaps, "LARGE_GROUP", 8)
    monkeypatch.setattr(overlaps, "SHARED_UNION_DEPTH", 3)
    monkeypatch.setattr(pagerank, "LARGE_GROUP", 8)
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_ITEMS", 0)


def members_of(spark, groups):
    rows = [
        (group_id, item)
        for group_id, group in enumerate(groups)
        for item in [*group, None]
    ]
    return overlaps.build_memberships(
        create_small_dataframe(spark, rows * 2, "g bigint, i bigint"), "g", "i"
    )


def read_baskets(extract):
    sql = "SELECT list(product_id) FROM completed WHERE product_id NOT NULL GROUP BY order_id"
    return [set(products) for (products,) in query_models(extract, sql)]


def naive_pagerank(groups, iterations):
    edges = Counter(pair for group in groups for pair in permutations(group, 2))
    degrees, weights = Counter(), Counter()
    for (item, _), weight in edges.items():
        degrees[item] += 1
        weights[item] += weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        next_scores = dict.fromkeys(weights, 0.15 / len(weights))
        for (source, target), weight in edges.items():
            next_scores[target] += 0.85 * scores[source] * weight / weights[source]
        scores = next_scores
    return [(item, degrees[item], weights[item], scores[item]) for item in weights]


def naive_itemsets(groups, min_support):
    groups_by_item = defaultdict(set)
    for group_id, group in enumerate(groups):
        for item in group:
            groups_by_item[item].add(group_id)
    frequent, level = {}, {
        (item,): group_ids for item, group_ids in groups_by_item.items()
    }
    while level:
        level = {
            (*items, item): common
            for items, group_ids in level.items()
            for item in groups_by_item
            if item > items[-1]
            and len(common := group_ids & groups_by_item[item]) >= min_support
        }
        frequent |= level
    non_maximal = {
        subset for items in frequent for subset in combinations(items, len(items) - 1)
    }
    return [
        (list(items), len(group_ids), items not in non_maximal)
        for items, group_ids in frequent.items()
    ]


@pytest.mark.parametrize(("min_shared", "min_jaccard"), [(1, 0), (3, 0), (2, 0.3)])
def test_overlapping_pairs_match_brute_force_with_large_groups(
    spark, groups, low_size_limits, min_shared, min_jaccard
):
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared and n / (item_counts[a] + item_counts[b] - n) >= min_jaccard
    ]
    result_df = overlaps.find_overlapping_pairs(
        members_of(spark, groups), min_shared, min_jaccard
    )
    assert_same_rows(result_df, expected)


def test_huge_groups_are_not_expanded_into_pairs(spark):
    """Expanding these two groups into pairs would produce ten billion rows."""
    size = 100_000
    large_df = spark.range(2 * size).selectExpr(
        f"id DIV {size} AS g", f"id % {size} * 64 AS i"
    )
    small_df = create_small_dataframe(spark, [(9, 0), (9, 64)], "g bigint, i bigint")
    memberships_df = overlaps.build_memberships(large_df.union(small_df), "g", "i")
    assert_same_rows(
        overlaps.find_overlapping_pairs(memberships_df, 3), [(0, 64, 3, 3, 3)]
    )
    counts_df = overlaps.count_neighbours(memberships_df).groupBy("neighbours").count()
    assert_same_rows(counts_df, [(size - 1, size)])


def test_pagerank_and_neighbours_with_large_groups(
    spark, groups, low_size_limits, as_if_large
):
    memberships_df = members_of(spark, groups)
    result_df = overlaps.count_neighbours(memberships_df).join(
        pagerank.group_pagerank(memberships_df, 3), "item"
    )
    assert_same_rows(result_df, naive_pagerank(groups, 3))


def test_copurchase_rank(spark, messy_shop):
    expected = naive_pagerank(read_baskets(messy_shop), 20)
    assert_same_rows(queries.product_copurchase_rank(spark, messy_shop), expected)


def test_finds_frequent_itemsets_of_all_sizes(spark, low_size_limits):
    groups = [{1, 2, 3, 4}] * 2 + [{1, 2, 5}, {2, 5}, {6, 7}, set(range(30))]
    assert_same_rows(
        frequent_itemsets(members_of(spark, groups), 3), naive_itemsets(groups, 3)
    )


def test_frequent_product_sets(spark, tmp_path):
    rng = random.Random(4)
    statuses = ["completed", " Completed", "completed", "cancelled", None]
    orders = [version(n or None, 1, None, rng.choice(statuses)) for n in range(150)]
    products = [None, -5, 9, 9, 9, 10, 10, 2**40, 2**40, 77]
    items = [
        version(n or None, rng.randrange(155), rng.choice(products), 0, None)
        for n in range(900)
    ]
    extract = write_extract(tmp_path, raw_orders=orders, raw_order_items=items * 2)
    expected = [
        (",".join(map(str, itemset)), len(itemset), support, is_maximal)
        for itemset, support, is_maximal in naive_itemsets(read_baskets(extract), 20)
    ]
    assert {size for _, size, _, _ in expected} >= {2, 3}
    assert_same_rows(queries.frequent_product_sets(spark, extract), expected)


def collect_clusters(df):
    members = defaultdict(set)
    for node, cluster in collect_rows(df):
        members[cluster].add(node)
    return sorted(map(sorted, members.values()))


@pytest.mark.parametrize("batch_size", [20, clusters.EDGES_PER_BATCH])
def test_connected_components_with_long_chain_and_hub(
    spark, as_if_large, configure, monkeypatch, batch_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    monkeypatch.setattr(clusters, "EDGES_PER_BATCH", batch_size)
    chain = list(range(2**40, 2**40 + 600))
    random.Random(2).shuffle(chain)
    edges = [*zip(chain, chain[1:]), *((-1, n) for n in range(300))]
    edges += [(900, 901), (901, 900), (950, 950)]
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert collect_clusters(result_df) == [
        list(range(-1, 300)),
        [900, 901],
        [950],
        sorted(chain),
    ]


def test_communities_split_at_low_weight_edges(spark):
    cliques = [range(0, 5), range(10, 14), range(20, 22)]
    edges = [(a, b, 10) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(4, 10, 1), (13, 20, 1)]
    result_df = detect_communities(
        create_small_dataframe(spark, edges, "a bigint, b bigint, weight bigint")
    )
    assert collect_clusters(result_df) == [list(clique) for clique in cliques]


def test_communities_merge_until_modularity_stops_improving(spark):
    """Use two disconnected 16-node trees in which each level can only merge communities in pairs."""
    edges = [
        (start, start + 2**level, 100 - 10 * level)
        for level in range(4)
        for start in range(0, 32, 2 ** (level + 1))
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, (100, 101, 10**6)], "a bigint, b bigint, weight bigint"
    )
    assert collect_clusters(detect_communities(edges_df)) == [
        list(range(16)),
        list(range(16, 32)),
        [100, 101],
    ]
    subtrees = [list(range(start, start + 8)) for start in range(0, 32, 8)]
    assert collect_clusters(detect_communities(edges_df, resolution=200)) == [
        *subtrees,
        [100],
        [101],
    ]


def test_non_core_products_are_assigned_communities_by_basket_vote(spark):
    orders = [[1, 2]] * 3 + [[3, 4]] * 3 + [[5, 1], [5, 3, 4], [5, 3], [6, 5], [7, 8]]
    orders += [[product] for product in range(100, 130)]
    lines = [
        (order_id, product, "completed")
        for order_id, order in enumerate(orders)
        for product in order
    ]
    fact_df = create_small_dataframe(
        spark, lines, "order_id bigint, product_id bigint, status string"
    )
    products_df = create_small_dataframe(
        spark, [], "product_id bigint, category string"
    )
    result_df = detect_product_communities(build_baskets(fact_df), products_df).select(
        "product_id", "community_id"
    )
    assert collect_clusters(result_df) == [[1, 2], [3, 4, 5, 6], [7, 8]]


@pytest.mark.parametrize("shop", ["messy_shop", "small_shop"])
def test_product_community_attributes_match_members(spark, request, shop):
    extract = request.getfixturevalue(shop)
    baskets = read_baskets(extract)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = queries.product_communities(spark, extract).collect()
    assert sorted(row.product_id for row in rows) == sorted(set().union(*pair_counts))
    support = Counter(product for basket in baskets for product in basket)
    expected_counts = {
        (a, b): support[a] * support[b] / len(baskets) for a, b in pair_counts
    }
    core_pairs = [
        pair
        for pair, count in pair_counts.items()
        if count >= max(3, 3 * expected_counts[pair])
    ]
    assert {row.product_id for row in rows if row.is_core} == set().union(*core_pairs)
    for row in rows:
        members = [other for other in rows if other.community_id == row.community_id]
        category_counts = Counter(
            member.category for member in members if member.category
        )
        assert row.community_size == len(members)
        assert row.community_id == min(member.product_id for member in members)
        assert category_counts[row.main_category] == max(
            category_counts.values(), default=0
        )


def test_communities_recover_categories_without_labels(spark, medium_shop):
    rows = queries.product_communities(spark, medium_shop).collect()
    ranked_df = queries.product_copurchase_rank(spark, medium_shop).select("product_id")
    assert_same_rows(ranked_df, [[row.product_id] for row in rows])
    labelled_rows = [row for row in rows if row.category]
    core_rows = [row for row in labelled_rows if row.is_core]
    assert (
        10 <= len({row.community_id for row in labelled_rows}) <= len(labelled_rows) / 5
    )
    assert sum(row.in_main_category for row in core_rows) > 0.8 * len(core_rows)
    assert sum(row.in_main_category for row in labelled_rows) > 0.7 * len(labelled_rows)
