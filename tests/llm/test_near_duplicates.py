import random
from fractions import Fraction
from itertools import combinations

import pytest

from starmill.llm import near_duplicates, queries
from starmill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    find_duplicate_groups,
)
from tests.compare import assert_matches_plain_sql, assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    prose,
    spaced_words,
    with_clashing_columns,
)


def find_near_duplicates_brute_force(rows, similarity):
    shingles = {}
    shingle_size = similarity.shingle_words
    for doc_id, text in rows:
        words = spaced_words(text)
        offsets = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in offsets
        }
    group_ids, threshold = {doc_id: doc_id for doc_id in shingles}, Fraction(
        str(similarity.threshold)
    )
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if (
            group_ids[a] != group_ids[b]
            and len(set_a & set_b) >= threshold * len(set_a | set_b) > 0
        ):
            low, high = sorted([group_ids[a], group_ids[b]])
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [(n, len(shingles[n]), group_ids[n], n == group_ids[n]) for n in shingles]


def variants(rng: random.Random, words: list[str], count: int, max_edits: int):
    for _ in range(count):
        edited = list(words)
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(edited))
            replacement = rng.choice([[], ["the"], [f"w{rng.random()}"]])
            edited[pos : pos + 1] = replacement
        yield " ".join(edited)


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(3, 0.85), Similarity(1, 0.7, 32)]
)
def test_groups_match_brute_force_near_threshold(spark, similarity):
    rng, texts = random.Random(8), []
    for seed in range(40):
        length = rng.choice([8, 30, 70, 300])
        texts += variants(
            rng, generate_words(seed, length), rng.randint(1, 14), 1 + length // 20
        )
    words = generate_words(100, 900)
    shared_prefix = prose(101, 80)
    texts += [" ".join(words[start : start + 200]) for start in range(0, 700, 13)]
    texts += [
        f"{shared_prefix} {prose(200 + n, rng.randint(4, 40))}" for n in range(80)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    result_df = find_duplicate_groups(documents(spark, rows), similarity)
    assert_same_rows(result_df, find_near_duplicates_brute_force(rows, similarity))


def one_crowd() -> list[str]:
    return list(variants(random.Random(9), generate_words(1, 100), 800, 7))


def two_crowds_that_touch() -> list[str]:
    words_a = generate_words(2, 200)
    words_b = words_a[:185] + generate_words(3, 15)
    rng, texts = random.Random(9), []
    for words in (words_a, words_b) * 600:
        pos = rng.randrange(len(words))
        texts.append(" ".join([*words[:pos], f"w{rng.random()}", *words[pos + 1 :]]))
    return texts


@pytest.mark.parametrize("texts", [one_crowd, two_crowds_that_touch])
def test_comparison_count_is_linear_in_cluster_size(spark, monkeypatch, texts):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    rows = list(enumerate(texts()))
    result_df = find_duplicate_groups(documents(spark, rows), Similarity(3, 0.85))
    assert_same_rows(
        result_df, find_near_duplicates_brute_force(rows, Similarity(3, 0.85))
    )
    assert sum(pair_counts) < 12 * len(rows)


def test_handles_edge_case_rows(spark, as_if_large):
    words = generate_words(1, 22)
    long_text = prose(2, 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One  TWO"),
        (5, "one\ttwo"),
        (6, "É"),
        (7, "é"),
        (10, " ".join(words)),
        (11, " ".join(words[:19])),
        (12, " ".join(words[4:])),
        (20, long_text),
        (21, f"{long_text} more"),
        (22, f"{prose(2, 100_000)} {prose(3, 50_000)}"),
        (None, "one two"),
        (None, "alone"),
        (30, "twice"),
        (30, "twice"),
        (5, "other words"),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows), "size")
    similarity = Similarity(3, 0.85)
    group_ids = [1, 2, 3, 4, 4, 6, 7, 10, 10, 12, 20, 20, 22, 4, None, 30, 30, 5]
    assert_same_rows(
        find_duplicate_groups(corpus_df, similarity).drop("n_shingles"),
        [
            (doc_id, group_id, doc_id == group_id)
            for (doc_id, _), group_id in zip(rows, group_ids)
        ],
    )
    deduplicated_rows = drop_near_duplicates(corpus_df, similarity).collect()
    expected = {row for row, group_id in zip(rows, group_ids) if row[0] == group_id}
    assert_same_rows([(row.doc_id, row.text) for row in deduplicated_rows], expected)
    assert_clashing_columns_preserved(deduplicated_rows)


def test_keeps_one_row_per_duplicated_document(spark, as_if_large):
    expected = [
        (1, "same words", "books"),
        (None, "no id", "web"),
        (3, None, None),
        (4, "once", "web"),
    ]
    duplicates = [
        (1, "same words", "web"),
        *[(2, "Same words", "books")] * 2,
        *expected[:3] * 50,
    ]
    corpus_df = documents(
        spark, duplicates + expected, "doc_id bigint, text string, source string"
    )
    assert_same_rows(drop_near_duplicates(corpus_df), expected)


def test_handles_empty_input(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="would miss links"):
        Similarity(threshold=0.5, sketch_size=8)


def test_report_matches_plain_sql(spark, medium_shop):
    assert_matches_plain_sql(spark, queries.near_duplicate_groups, medium_shop)
