import random
from functools import cache

import pytest

from starmill.llm.lines import deduplicate_lines, generate_deletion_variants
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)


@cache
def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, char_b in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (char_a != char_b)
            )
    return row[-1]


def deduplicate_lines_brute_force(rows, max_edits):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), []
        for index, line in enumerate(line.strip(" \t\r") for line in lines):
            candidates = (
                other for other in seen if abs(len(other) - len(line)) <= max_edits
            )
            if line and any(distance(line, other) <= max_edits for other in candidates):
                removed_indices.append(index)
            seen |= {line} - {""}
        retained_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), removed_indices


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_deduplication_matches_brute_force_on_random_lines(spark, max_edits):
    rng = random.Random(max_edits)

    def generate_line() -> str:
        num_runs = rng.randint(0, 8)
        return "".join(
            rng.choice("abé😀 ") * rng.choice([1, 1, 2, 7]) for _ in range(num_runs)
        )

    def mutate_line(line: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "b", "é"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    base_lines = [generate_line() for _ in range(150)]
    texts = [
        "\n".join(mutate_line(rng.choice(base_lines)) for _ in range(6))
        for _ in range(80)
    ]
    rows = list(zip(rng.sample(range(-50, 50), 80), texts))
    result_df = deduplicate_lines(documents(spark, rows), max_edits)
    assert_same_rows(result_df, deduplicate_lines_brute_force(rows, max_edits))


def test_deletion_variant_hash_matches_hash_of_equivalent_line():
    (_, line_hashes, _), (line_indices, variant_hashes, _) = generate_deletion_variants(
        ["cart", "art", "crt", "cat", "car"], 1
    )
    assert variant_hashes[line_indices == 0].tolist() == line_hashes[1:].tolist()


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_handles_edge_case_rows(spark, as_if_large, monkeypatch, broadcast_limit):
    monkeypatch.setattr("starmill.llm.documents.MAX_BROADCAST_KEYS", broadcast_limit)
    long_line = prose(1, 30_000)
    repeated_chars = "z" * 200_000
    rows = [
        (None, "a shared footer\nonly without an id"),
        (1, None),
        (2, ""),
        (3, "\n\na shared footer\r\n  \n  a shared footer"),
        (3, "\n\na shared footer\r\n  \n  a shared footer"),
        (4, f"{long_line}.\n{repeated_chars}"),
        (5, f"{long_line}!\n{repeated_chars}z\n{long_line}??"),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows), "lines", "n", "n_lines")
    result = deduplicate_lines(corpus_df).collect()
    assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.removed_lines) for row in result],
        [
            (None, "only without an id", 2, [0]),
            (1, None, 0, []),
            (2, "", 0, []),
            *[(3, "\n\na shared footer\r\n  ", 5, [4])] * 2,
            (4, rows[5][1], 2, []),
            (5, f"{long_line}??", 3, [0, 1]),
        ],
    )
    assert_clashing_columns_preserved(result)


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
