"""Predefined reports on a corpus, which is a directory with one ``<table>.parquet`` per table.

The tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Each report applies one
operator to a full table. Long results are replaced by hashes to make runs easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.columns import comma_join, literal, to_aliased_columns
from starmill.llm import (
    credentials,
    decontamination,
    language,
    licenses,
    lines,
    mixing,
    near_duplicates,
    quality,
    search,
    token_files,
)
from starmill.llm.convnet import ByteConvNet
from starmill.llm.documents import in_fold, read_corpus_table
from starmill.llm.license_rules import BASE_PHRASES, RULES
from starmill.llm.tokenizing import Encoder
from starmill.session import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Holdout folds, excluded from training so they can be used to measure classifier accuracy.
QUALITY_HOLDOUT = {"fold": 2, "folds": 4}
LANGUAGE_HOLDOUT = {"fold": 1, "folds": 3}


def nearest_embeddings(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top 20 other vectors by integer inner product for every 20th embedding."""
    vectors = search.quantize_vectors(
        read_corpus_table(spark, corpus, "embeddings"), scale=64
    )
    return search.top_k(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20, exclude_self=True
    )


def quality_model(spark: SparkSession, corpus: str) -> ByteConvNet:
    """Train the quality classifier on the corpus labels, excluding the holdout fold."""
    labels = read_corpus_table(spark, corpus, "labels").filter(
        ~in_fold(**QUALITY_HOLDOUT)
    )
    return quality.fit_quality_model(_read_documents(spark, corpus), labels)


def quality_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    scored = quality.score_quality(
        _read_documents(spark, corpus), quality_model(spark, corpus)
    )
    return scored.select(
        "doc_id",
        in_fold(**QUALITY_HOLDOUT).alias("held_out"),
        "score",
        *to_aliased_columns(predicted=f"int(score >= {quality.THRESHOLD}D)"),
    )


def deduplicated_lines(spark: SparkSession, corpus: str) -> DataFrame:
    """Remove lines that are within edit distance 1 of an earlier line in the corpus."""
    return lines.deduplicate_lines(_read_documents(spark, corpus)).selectExpr(
        "doc_id", "text", "n_lines", "size(removed_lines) AS n_removed", "removed_lines"
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and summarize the matched items."""
    benchmark = read_corpus_table(spark, corpus, "benchmark")
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return decontamination.find_contamination(
        _read_documents(spark, corpus), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Count the words sampled from each document for a data mix 1.5 times the corpus size."""
    return mixing.plan_mix(_read_documents(spark, corpus, "source")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "inclusion",
    )


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the spans of suspected secrets in each document without exposing their values."""

    def format_spans(findings: str) -> str:
        spans_expr = (
            f"transform({findings}, s -> concat_ws(':', s.kind, s.start, s.end))"
        )
        return f"array_join({spans_expr}, ',')"

    def count_secrets(condition: str) -> str:
        return f"bigint(size(filter(secrets, s -> {condition})))"

    kinds = credentials.HEURISTIC_KINDS
    heuristic_findings = (
        f"filter(secrets, s -> s.kind IN ({comma_join(map(literal, kinds))}))"
    )
    return credentials.find_secrets(_read_documents(spark, corpus)).selectExpr(
        "doc_id",
        *(
            f"{count_secrets(f's.kind = {literal(kind)}')} AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(heuristic_findings)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        f"{count_secrets('s.confirmed')} AS n_confirmed",
    )


def write_and_checksum_tokens(
    documents: DataFrame,
    store_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, then read it back to get each document's offset and checksum.

    ``store_path`` defaults to scratch storage, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = documents.sparkSession
    store_path = store_path or create_scratch_folder(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    encoder = Encoder.from_file(tokenizer_path, END_OF_DOCUMENT, by_piece=True)
    token_files.write_tokens(documents, encoder, store_path)
    return token_files.read_tokens(spark, store_path).select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32")
    )


def token_positions(spark: SparkSession, corpus: str) -> DataFrame:
    """Tokenize the corpus to ORC files and return each document's token offset and checksum."""
    return write_and_checksum_tokens(_read_documents(spark, corpus))


def near_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.85."""
    config = near_duplicates.Similarity(shingle_words=3, threshold=0.85)
    return near_duplicates.find_duplicate_groups(_read_documents(spark, corpus), config)


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, training on labelled documents outside the holdout fold."""
    documents = _read_documents(spark, corpus, "lang")
    is_holdout = in_fold(**LANGUAGE_HOLDOUT)
    model = language.fit_language_model(documents.filter(~is_holdout))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def license_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Report the licenses detected in each document and where the three ``BASE_PHRASES`` match."""

    def format_labels(labels: str) -> str:
        return f"array_join(sort_array(array_distinct({labels})), ',')"

    base_rule_ids = (
        str(index) for index, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    )
    base_expr = f"filter(detections, found -> found.rule IN ({comma_join(base_rule_ids)})) AS base"
    scanned = licenses.scan_licenses(_read_documents(spark, corpus)).selectExpr(
        "*", base_expr
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first)) AS first_word",
        "bigint(array_max(base.first)) AS last_word",
        f"{format_labels('base.label')} AS base_labels",
        f"{format_labels('concat(base.label, licenses)')} AS labels",
        "score",
    )


def _read_documents(spark: SparkSession, corpus: str, *extra_columns: str) -> DataFrame:
    return read_corpus_table(spark, corpus, "documents").select(
        "doc_id", "text", *extra_columns
    )
