import random
from collections import Counter, defaultdict

import pytest

from starmill.llm.documents import lot
from starmill.llm.mixing import Recipe, mix, plan_mix
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    sources = rng.choices(["B", "a", "b", "é", None], [10, 3, 4, 1, 2], k=900)
    rows = [
        (n, "w\t" * int(rng.lognormvariate(3, 1.2)), source)
        for n, source in enumerate(sources)
    ]
    return documents(spark, rows, SCHEMA)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # Weights 3, 1, 2 and 3 split 300 words. Capping "B" at 20 pushes null past its cap of 100.
    sizes = {"B": 10, "a": 70, "b": 70, None: 50}
    rows = [
        (n, "word " * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan_rows = plan_mix(documents(spark, rows, SCHEMA)).collect()
    targets = {row.source: row.target for row in plan_rows}
    assert targets == pytest.approx({"B": 20, "a": 60, "b": 120, None: 100})
    assert {row.source: row.source_size for row in plan_rows} == sizes


def test_weights_are_assigned_round_robin_across_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("starmill.operators.joins.MAX_BROADCAST_ROWS", 0)
    rows = [
        (n, "four words of text", f"host{n:04}" if n < 599 else None)
        for n in range(600)
    ]
    plan_rows = plan_mix(documents(spark, rows, SCHEMA)).collect()
    # Every three sources share 18 words: the first is capped at 8, the others split 10 as 1:2.
    expected = {n: [8, 10 / 3, 20 / 3][n % 3] for n in range(600)}
    assert {row.doc_id: row.target for row in plan_rows} == pytest.approx(expected)


def test_each_sample_is_prefix_of_pareto_ranking(corpus, as_if_large):
    plan_rows = plan_mix(corpus).selectExpr("*", f"{lot(0)} AS drawn").collect()
    sampled_sources = 0
    for rows in group_by_source(plan_rows).values():
        full_copies, remainder = divmod(rows[0].target, rows[0].source_size)
        assert sum(row.inclusion * row.size for row in rows) == pytest.approx(remainder)
        ranking = sorted(
            (row for row in rows if row.inclusion),
            key=lambda row: row.drawn
            / (1 - row.drawn)
            * (1 - row.inclusion)
            / row.inclusion,
        )
        size_errors = [
            abs(sum(row.size for row in ranking[:n]) - remainder)
            for n in range(len(ranking) + 1)
        ]
        sampled_ids = {
            row.doc_id for row in ranking[: size_errors.index(min(size_errors))]
        }
        assert all(
            row.copies == full_copies + (row.doc_id in sampled_ids) <= 2 for row in rows
        )
        assert sum(row.copies * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=0.03
        )
        sampled_sources += len({row.inclusion for row in ranking}) > 10
    assert sampled_sources >= 2


def test_mix_matches_planned_copies_regardless_of_partitioning(corpus):
    config = Recipe(
        {"a": 1, None: 1.5}, total_share=0.3, max_copies=3, length_bias=0, seed=4
    )
    plan_rows = plan_mix(corpus, config).collect()
    result = mix(
        with_clashing_columns(corpus.repartition(5), "size", "copies"), config
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        {r.doc_id: r.copies for r in plan_rows}
    )
    assert {(row.source, row.size) for row in result} == {("a", "mine"), (None, "mine")}
    assert_clashing_columns_preserved(result)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " \n", "empty"),
        (3, "w " * 500_000, "long"),
        (4, None, "long"),
    ]
    rows += [(None, "a b", "twins")] * 2
    plan_rows = plan_mix(
        documents(spark, rows, SCHEMA), Recipe([1], total_share=1.6)
    ).collect()
    assert Counter((row.doc_id, row.size, row.copies) for row in plan_rows) == {
        (1, 0, 0): 1,
        (2, 0, 0): 1,
        (3, 500_000, 2): 1,
        (4, 0, 1): 1,
        (None, 2, 2): 2,
    }
    assert plan_mix(documents(spark, [], SCHEMA)).collect() == []
