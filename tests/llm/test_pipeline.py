import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from starmill.llm.token_files import read_tokens
from starmill.session import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, generate_words, prose, with_clashing_columns

SCHEMA = "doc_id bigint, text string, source string"
BENCHMARK_ITEM = prose(900, 30)
CLEAN_DOCS = [(n, prose(n, 120), ["books", "web", None][n % 3]) for n in range(40)]
CLEAN_DOCS += [(None, prose(50, 120), "web"), (51, prose(51, 40_000), "news")]
# Synthetic low-quality, duplicate and benchmark-contaminated documents.
LOW_QUALITY_DOCS = [
    (n, "### ".join(generate_words(n, 90)).upper(), "web") for n in range(100, 120)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (200, CLEAN_DOCS[2][1], "web"),
    (201, f"{CLEAN_DOCS[3][1]} and more", "books"),
]
CONTAMINATED_DOCS = [
    (300, f"{prose(300, 80)} {BENCHMARK_ITEM} {prose(301, 20)}", "books")
]


def write_corpus(spark, corpus_dir, rows) -> str:
    labels = [(row[0], int(row not in LOW_QUALITY_DOCS)) for row in rows]
    tables = {
        "documents": with_clashing_columns(
            documents(spark, rows, SCHEMA), "score", "size"
        ),
        "labels": documents(spark, labels, "doc_id bigint, quality int"),
        "benchmark": documents(
            spark, [(1, BENCHMARK_ITEM), (2, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
    )


def test_stages_filter_expected_rows_and_match_end_to_end_run(spark, corpus, tmp_path):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus)))
    _, filtered_df, deduplicated_df, decontaminated_df, mixed_df, tokens_df = results
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    for df, extra_rows in (
        (filtered_df, DUPLICATE_DOCS + CONTAMINATED_DOCS),
        (deduplicated_df, CONTAMINATED_DOCS),
        (decontaminated_df, []),
    ):
        assert_same_rows(df.select("doc_id", "text", "source"), CLEAN_DOCS + extra_rows)
    assert (
        mixed_df.count() > decontaminated_df.count()
        and mixed_df.subtract(decontaminated_df).isEmpty()
    )
    assert_same_rows(tokens_df.select("doc_id"), mixed_df.select("doc_id").collect())

    assert_same_rows(
        corpus_pipeline.run(spark, corpus, str(tmp_path)), tokens_df.collect()
    )
    assert read_tokens(spark, str(tmp_path)).count() == mixed_df.count()


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    calls = []

    def filter_docs(spark, docs_df, corpus_dir):
        calls.append(filter_docs)
        return docs_df.filter("doc_id IN (7, 8)")

    def fail_once(spark, docs_df, corpus_dir):
        calls.append(fail_once)
        return docs_df.filter(f"1 / (doc_id - {4 * len(calls)}) < 0")

    stages = [("first", filter_docs), ("second", fail_once), corpus_pipeline.STAGES[-1]]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        corpus_pipeline.run(spark, corpus, work=str(tmp_path))
    resumed_df = corpus_pipeline.run(spark, corpus, work=str(tmp_path))
    assert_same_rows(resumed_df.select("doc_id"), [[7], [8]])
    assert calls == [filter_docs, fail_once, fail_once]


def test_null_and_empty_texts_pass_through_downstream_stages(spark, corpus):
    docs_df = documents(
        spark, [(1, None, "web"), (2, "", "web"), (3, "a few words", "web")], SCHEMA
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs_df = materialize(stage(spark, docs_df, corpus))
    assert {(row.doc_id, row.n_tokens) for row in docs_df.collect()} == {
        (1, 1),
        (2, 1),
        (3, 4),
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
