"""End-to-end CLI tests that chain commands, each reading the previous command's output."""

import os

import pytest

from starmill.llm import cli, queries
from starmill.llm.token_files import read_tokens
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_words, prose

SCHEMA = "doc_id bigint, text string, lang string, source string"
LETTERS = {"aa": "abdeghi", "bb": "klmnopu"}


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda name: spark)

    def run_command(name: str, input_path: str, *options) -> str:
        cli.main([name, input_path, str(tmp_path / name), *map(str, options)])
        return str(tmp_path / name)

    return run_command


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name: str, rows, schema: str) -> str:
        documents(spark, rows, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


def test_pipeline_from_raw_documents_to_tokens(spark, run, table):
    languages = [*LETTERS] * 10
    clean_rows = [
        (n, prose(n, 80, letters=LETTERS[lang]), lang, "web")
        for n, lang in enumerate(languages)
    ]
    # The junk text and the password are synthetic test data.
    junk_rows = [
        (n, "### ".join(generate_words(n, 60)).upper(), None, "web")
        for n in range(30, 40)
    ]
    notice = "MIT License\npassword=notarealpassword"
    dirty_rows = [
        (20, f"{prose(20, 200, letters='abdeghi')}\n{notice}\n{notice}", None, "web")
    ]
    dirty_rows += [(21, f"{clean_rows[1][1]} once more", None, "web")]
    raw_path = table("raw", clean_rows + junk_rows + dirty_rows, SCHEMA)
    label_rows = [(row[0], int(row in clean_rows)) for row in clean_rows + junk_rows]
    labels_path = table("labels", label_rows, "doc_id bigint, quality int")
    benchmark_path = table(
        "benchmark", [(1, clean_rows[0][1])], "item_id bigint, text string"
    )

    stage_path = run(
        "filter-quality",
        raw_path,
        "--model",
        run("fit-quality", raw_path, "--labels", labels_path),
    )
    stage_path = run(
        "identify-languages", stage_path, "--model", run("fit-languages", raw_path)
    )
    for command in (
        "dedup-lines",
        "dedup-documents",
        "redact-secrets",
        "scan-licenses",
    ):
        stage_path = run(command, stage_path)
    stage_path = run("decontaminate", stage_path, "--benchmark", benchmark_path)
    cleaned_row = spark.read.parquet(stage_path).filter("doc_id = 20").first()
    assert cleaned_row.text.split("\n")[1:] == ["MIT License", "[REDACTED]"]
    assert (cleaned_row.lang_pred, cleaned_row.licenses) == ("aa", ["mit"])

    stage_path = run("mix", stage_path, "--weights", '{"web": 1}', "--total-share", 2)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    tokens_path = run(
        "write-tokens", stage_path, "--tokenizer", tokenizer_path, "--end-id", 2
    )
    assert_same_rows(
        read_tokens(spark, tokens_path).select("doc_id"),
        [[n] for n in range(1, 21)] * 2,
    )


def test_nearest_neighbor_search(spark, run, table):
    rows = [(1, [0.0]), (2, [1.0]), (3, [3.0])]
    vectors_path = table("vectors", rows, "vec_id bigint, embedding array<double>")
    options = (
        "--queries",
        vectors_path,
        "--k",
        1,
        "--metric",
        "squared_distance",
        "--exclude-self",
    )
    neighbors = spark.read.parquet(run("nearest", vectors_path, *options))
    assert_same_rows(neighbors, [(1, 1, 2, 1), (2, 1, 1, 1), (3, 1, 2, 4)])
