"""One command per corpus job. Each reads Parquet and writes to a folder that must not exist yet."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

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
from starmill.llm.tokenizing import Encoder
from starmill.session import create_session


def nearest(rows: DataFrame, args: Namespace) -> DataFrame:
    """Find the exact best matches of each query vector."""
    return search.top_k(
        _read_parquet(rows, args.queries), rows, args.k, args.metric, args.exclude_self
    )


def fit_quality(rows: DataFrame, args: Namespace) -> DataFrame:
    """Learn a quality classifier from labelled documents."""
    model = quality.fit_quality_model(rows, _read_parquet(rows, args.labels))
    return quality.model_to_rows(rows.sparkSession, model)


def filter_quality(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that a quality classifier accepts."""
    model = quality.model_from_rows(_read_parquet(rows, args.model))
    if args.annotate:
        return quality.score_quality(rows, model)
    return quality.filter_by_quality(rows, model, args.min_score)


def dedup_lines(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove the lines that are within a few edits of an earlier one."""
    return lines.deduplicate_lines(rows, args.max_edits)


def dedup_documents(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    similarity = near_duplicates.Similarity(
        args.shingle_words, args.similarity, args.sketch_size
    )
    if args.annotate:
        return near_duplicates.find_duplicate_groups(rows, similarity)
    return near_duplicates.drop_near_duplicates(rows, similarity)


def decontaminate(rows: DataFrame, args: Namespace) -> DataFrame:
    """Remove the passages of a benchmark, or the documents that have any."""
    benchmark = _read_parquet(rows, args.benchmark)
    if args.annotate:
        return decontamination.find_contamination(rows, benchmark, args.window)
    return decontamination.decontaminate(rows, benchmark, args.remove, args.window)


def mix(rows: DataFrame, args: Namespace) -> DataFrame:
    """Repeat and sample documents so that the sources reach their weights."""
    recipe = mixing.Recipe(
        args.weights, args.total_share, args.max_copies, seed=args.seed
    )
    return (mixing.plan_mix if args.annotate else mixing.mix)(rows, recipe)


def redact_secrets(rows: DataFrame, args: Namespace) -> DataFrame:
    """Mask keys, tokens and passwords."""
    if args.annotate:
        return credentials.find_secrets(rows)
    return credentials.redact_secrets(rows, args.confirmed_only)


def fit_languages(rows: DataFrame, args: Namespace) -> DataFrame:
    """Learn languages from the documents that have a lang."""
    return language.count_features(rows)


def identify_languages(rows: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's language."""
    return language.identify_languages(
        rows, language.LanguageModel.of(_read_parquet(rows, args.model))
    )


def scan_licenses(rows: DataFrame, args: Namespace) -> DataFrame:
    """Add the licenses that each document names."""
    return licenses.scan_licenses(rows)


def write_tokens(rows: DataFrame, args: Namespace) -> None:
    """Encode the documents into a store of ORC files."""
    encoder = Encoder.from_file(args.tokenizer, args.end_id, args.by_piece)
    token_files.write_tokens(rows, encoder, args.output)


def make_parser() -> ArgumentParser:
    def number(default: float) -> dict:
        return {
            "type": type(default),
            "default": default,
            "help": "default: %(default)s",
        }

    def switch(meaning: str) -> dict:
        return {"action": "store_true", "help": meaning}

    similarity = near_duplicates.Similarity()
    recipe = mixing.Recipe()
    options = {
        "input": {"help": "the documents, or the vectors to search"},
        "output": {"help": "a new folder"},
        "--queries": {"required": True, "help": "rows of vec_id and embedding"},
        "--labels": {"required": True, "help": "rows of doc_id and quality"},
        "--benchmark": {"required": True, "help": "rows of item_id and text"},
        "--model": {"required": True, "help": "what the fitting command wrote"},
        "--tokenizer": {
            "required": True,
            "help": "a local file of the tokenizers library",
        },
        "--end-id": {
            "required": True,
            "type": int,
            "help": "the id that ends each document",
        },
        "--weights": {
            "required": True,
            "type": json.loads,
            "help": 'like {"web": 3, "code": 1}',
        },
        "--metric": {"choices": search.METRICS, "default": search.METRICS[0]},
        "--remove": {"choices": ("documents", "spans"), "default": "documents"},
        "--k": number(20),
        "--min-score": number(quality.THRESHOLD),
        "--max-edits": number(1),
        "--shingle-words": number(similarity.shingle_words),
        "--similarity": number(similarity.threshold),
        "--sketch-size": number(similarity.sketch_size),
        "--window": number(decontamination.NGRAM_SIZE),
        "--total-share": number(recipe.total_share),
        "--max-copies": number(recipe.max_copies),
        "--seed": number(recipe.seed),
        "--annotate": switch(
            "write the findings for every document instead of acting on them"
        ),
        "--exclude-self": switch("let no vector answer the query with its own id"),
        "--confirmed-only": switch("mask only what parses as a key, token or login"),
        "--by-piece": switch(
            "encode each distinct word once, if the tokenizer drops white space"
        ),
    }
    commands = {
        nearest: ("--queries", "--k", "--metric", "--exclude-self"),
        fit_quality: ("--labels",),
        filter_quality: ("--model", "--min-score", "--annotate"),
        dedup_lines: ("--max-edits",),
        dedup_documents: (
            "--shingle-words",
            "--similarity",
            "--sketch-size",
            "--annotate",
        ),
        decontaminate: ("--benchmark", "--window", "--remove", "--annotate"),
        mix: ("--weights", "--total-share", "--max-copies", "--seed", "--annotate"),
        redact_secrets: ("--confirmed-only", "--annotate"),
        fit_languages: (),
        identify_languages: ("--model",),
        scan_licenses: (),
        write_tokens: ("--tokenizer", "--end-id", "--by-piece"),
    }
    parser = ArgumentParser(prog="python -m starmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, names in commands.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=command)
        for name in ("input", "output", *names):
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = make_parser().parse_args(argv)
    result = args.run(create_session("starmill-corpus").read.parquet(args.input), args)
    if result is not None:
        result.write.parquet(args.output)


def _read_parquet(beside: DataFrame, path: str) -> DataFrame:
    return beside.sparkSession.read.parquet(path)
