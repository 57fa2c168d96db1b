"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

``sf_dir`` is a corpus folder with the tables ``documents``, ``labels`` and ``benchmark``. Each
stage consumes the previous stage's full output, and all but the last preserve the document schema.

    spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_TOKEN_FOLDER [--work FOLDER]
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmill.llm import decontamination, mixing, near_duplicates, quality, queries
from starmill.llm.documents import read_corpus_table
from starmill.session import Scratch, create_session
from starmill.sources.table import Table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus labels."""
    return quality.filter_by_quality(docs, queries.quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as repeated rows."""
    return mixing.mix(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write token ids to ORC, then read them back to return each row's location and checksum."""
    return queries.write_and_checksum_tokens(docs, store)


STAGES = [
    ("quality_filter", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_output", write_token_ids),
]


def run(
    spark: SparkSession, sf_dir: str, store: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on the corpus documents and return the final stage's result.

    Intermediate results are checkpointed as Parquet on shared storage, so losing an executor only
    reruns its active tasks. Each checkpoint is released once the next stage finishes. If ``work``
    is set, checkpoints persist there and a rerun on the same corpus resumes after the last
    completed stage. Token files go to the new folder ``store``, or to scratch storage by default.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, output_stage) = STAGES
    with Scratch(spark) as scratch:
        for name, stage in preprocessing_stages:
            if work is None:
                docs = scratch.store(stage(spark, docs, sf_dir), docs)
            else:
                checkpoint = Table(spark, f"{work}/{name}")
                docs = (
                    checkpoint
                    if checkpoint.exists()
                    else checkpoint.replace(stage(spark, docs, sf_dir))
                ).read()
        return output_stage(spark, docs, sf_dir, store)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("store", help="a new folder for the token files")
    parser.add_argument(
        "--work", help="keep each stage's documents here, and resume from them"
    )
    args = parser.parse_args()
    token_manifest = run(
        create_session("corpus-pipeline"), args.corpus, args.store, args.work
    )
    token_manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
