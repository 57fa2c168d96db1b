import random

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm import decontamination, queries
from starmill.llm.arrays import TokenizedTexts
from starmill.llm.decontamination import decontaminate, find_contamination
from tests.compare import assert_matches_plain_sql, assert_same_rows
from tests.llm.corpus import (
    alphanumeric_words,
    assert_clashing_columns_preserved,
    documents,
    get_executed_plan,
    prose,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def find_contamination_brute_force(rows, items, ngram_size):
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = alphanumeric_words(item_text)
            size = min(ngram_size, len(item_words))
            ngrams = [
                item_words[start : start + size]
                for start in range(len(item_words) - size + 1)
                if size
            ]
            for start in range(len(words)):
                if words[start : start + size] in ngrams:
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 1500])
def test_contamination_matches_brute_force_on_random_texts(spark, max_broadcast_bytes):
    rng = random.Random(3)

    def generate_text(num_words: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "É", "é", "7", "\N{KELVIN SIGN}", "k"], k=num_words
        )
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(n, generate_text(rng.randint(2, 9))) for n in range(14)]
    items += [
        items[0],
        (None, generate_text(3)),
        (20, None),
        (21, "..."),
        (22, items[1][1]),
    ]
    rows = [(n, generate_text(rng.randint(0, 60))) for n in range(150)]
    rows += [rows[5], (None, items[2][1]), (200, None), (201, "")]
    corpus = documents(spark, rows)
    benchmark = documents(spark, items, ITEM_SCHEMA)
    actual = find_contamination(corpus, benchmark, 4, max_broadcast_bytes)
    expected = find_contamination_brute_force(rows, items, 4)
    assert_same_rows(actual.select("doc_id", "n_words", "n_hit", "item_ids"), expected)


def test_removes_contaminated_documents_or_spans(spark):
    item, filler = prose(1, 25), prose(2, 200_000)
    rows = [(1, f"Ça va? {item.upper()}. Then more."), (2, f"{filler} {item}")]
    rows += [(3, filler), (4, None)]
    corpus = with_clashing_columns(documents(spark, rows), "n_hit")
    items = documents(spark, [("q1", item)], "item_id string, text string")
    benchmark = with_clashing_columns(items)
    clean_rows = decontaminate(corpus, benchmark).collect()
    assert sorted((row.doc_id, row.n_hit) for row in clean_rows) == [
        (3, "mine"),
        (4, "mine"),
    ]
    redacted_rows = decontaminate(corpus, benchmark, remove="spans").collect()
    texts = {row.doc_id: row.text for row in redacted_rows}
    assert texts == {1: "Ça va? …. Then more.", 2: f"{filler} …", 3: filler, 4: None}
    assert_clashing_columns_preserved(redacted_rows)
    (result,) = find_contamination(corpus.filter("doc_id = 1"), benchmark).collect()
    assert (result.n_hit, result.hit_spans, result.item_ids) == (25, [(2, 27)], ["q1"])


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    def make_colliding_hashes(hashes, length):
        return np.zeros(max(len(hashes) - length + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", make_colliding_hashes)
    index = decontamination._NgramIndex.of(
        pa.table({"window": ["a b", "c d"], "item_id": [1, 2]})
    )
    tokens = TokenizedTexts.split(
        pa.array(["a c d b a", "b"]), decontamination._TRANSLATION_TABLE
    )
    assert index.occurrences(tokens)[:2].tolist() == [[1], [3]]


def test_handles_empty_corpus_or_benchmark(spark):
    corpus = documents(spark, [(1, "a b")])
    benchmark = documents(spark, [(1, "a b")], ITEM_SCHEMA)
    assert find_contamination(corpus.limit(0), benchmark).collect() == []
    result = find_contamination(corpus, benchmark.limit(0))
    assert_same_rows(result, [(1, "a b", 2, 0, [], [], "a b")])


def test_report_matches_plain_sql_without_a_shuffle(spark, small_shop):
    assert_matches_plain_sql(spark, queries.benchmark_overlap, small_shop)
    assert "Exchange" not in get_executed_plan(
        queries.benchmark_overlap(spark, small_shop)
    )
