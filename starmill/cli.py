"""Command-line interface with one subcommand per job. A failed job exits with status 1."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starmill.datasets import DATASETS
from starmill.history import maintenance
from starmill.ingestion import loader
from starmill.ingestion.quarantine import QUARANTINE, quarantine_files
from starmill.models.star import Star
from starmill.plans import runs
from starmill.plans.environment import Environment
from starmill.plans.inventory import build_data_dictionary
from starmill.plans.sampling import write_sample
from starmill.quality.deliveries import validate_folder
from starmill.query_index import discover_queries
from starmill.reports import JobFailed, Report
from starmill.session import create_session, create_small_dataframe
from starmill.sources.catalog import NameTaken
from starmill.sources.landing import list_dataset_files
from starmill.sources.warehouse import Warehouse
from starmill.streaming.drops import DropIngestion, read_ready_drops

MAX_DISPLAY_ROWS = 100

_DATASET_BY_NAME = {dataset.name: dataset for dataset in DATASETS}


def refresh(spark: SparkSession, args: Namespace) -> Report:
    """Ingest a file drop, build all models and run data quality checks."""
    return runs.refresh(
        _make_warehouse(spark, args), args.folder, args.target, validate=args.validate
    )


def ingest(spark: SparkSession, args: Namespace) -> Report:
    """Append new and changed rows from a file drop to the raw history."""
    warehouse = _make_warehouse(spark, args)
    report = loader.ingest_folder(warehouse, args.folder, force=args.force)
    warehouse.publish_raw()
    return report


def bulk_load(spark: SparkSession, args: Namespace) -> Report:
    """Reset the raw layer and load all records from the given file drops."""
    warehouse = _make_warehouse(spark, args)
    report = loader.bulk_load(warehouse, args.folders)
    warehouse.publish_raw()
    return report


def watch(spark: SparkSession, args: Namespace) -> None:
    """Ingest each folder in a landing area once it has a READY marker file."""
    drops = read_ready_drops(spark, args.landing_area)
    DropIngestion(_make_warehouse(spark, args)).start(
        drops, every=args.every
    ).awaitTermination()


def validate(spark: SparkSession, args: Namespace) -> Report:
    """Preview a file drop and validate it against the delivery rules without loading it."""
    return validate_folder(spark, args.folder)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split a file drop into typed records and quarantined records with rejection reasons."""
    tables = quarantine_files(
        spark, list_dataset_files(spark, [args.folder]), args.into
    )
    tables[QUARANTINE].read().show(MAX_DISPLAY_ROWS)


def build(spark: SparkSession, args: Namespace) -> None:
    """Build and publish all models for a target."""
    _make_environment(spark, args).build(full_refresh=args.full_refresh)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge recent changes into a target's incremental fact table without rebuilding models."""
    _make_environment(spark, args).merge_fact()


def check(spark: SparkSession, args: Namespace) -> Report:
    """Run data quality checks on a built target."""
    return runs.check_environment(_make_environment(spark, args))


def ci(spark: SparkSession, args: Namespace) -> Report:
    """Build and test in the CI schemas, skipping anything downstream of a failed check."""
    return runs.run_gated_build(_make_warehouse(spark, args))


def deploy(spark: SparkSession, args: Namespace) -> Report:
    """Build directly in production and run data quality checks on the result."""
    return runs.deploy(_make_warehouse(spark, args))


def release(spark: SparkSession, args: Namespace) -> Report:
    """Deploy to production only if a CI build of the same history passes."""
    return runs.release(_make_warehouse(spark, args), full_refresh=args.full_refresh)


def set_aside(spark: SparkSession, args: Namespace) -> None:
    """Move keys that would fail a data quality check from the raw history into quarantine."""
    warehouse = _make_warehouse(spark, args)
    quarantined_count = maintenance.quarantine_invalid_keys(warehouse)
    warehouse.publish_raw()
    print(
        f"{quarantined_count} rows set aside. Rebuild each target with --full-refresh."
    )


def describe(spark: SparkSession, args: Namespace) -> None:
    """Show the data dictionary of a built target."""
    environment = _make_environment(spark, args)
    environment.attach()
    data_dictionary = build_data_dictionary(environment).drop(
        "schema_name", "model_description"
    )
    data_dictionary.show(data_dictionary.count(), truncate=False)


def rollback(spark: SparkSession, args: Namespace) -> None:
    """Remove rows loaded by the given runs from the raw history."""
    warehouse = _make_warehouse(spark, args)
    run_ids = create_small_dataframe(
        spark, [[run_id] for run_id in args.run_ids], "run_id string"
    )
    effects = maintenance.roll_back(warehouse, run_ids)
    warehouse.publish_raw()
    effects.groupBy("dataset", "effect").count().show()
    print("Rebuild each target with --full-refresh; a merge does not see removed rows.")


def pack(spark: SparkSession, args: Namespace) -> None:
    """Compact files from past loads into each raw table's key ranges."""
    warehouse = _make_warehouse(spark, args)
    maintenance.compact_raw_files(warehouse)
    warehouse.publish_raw()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a dataset's raw history to remove redundant row versions."""
    warehouse = _make_warehouse(spark, args)
    dataset = _DATASET_BY_NAME[args.dataset]
    maintenance.compact_history(warehouse.raw(dataset), dataset)
    warehouse.publish_raw()


def unused(spark: SparkSession, args: Namespace) -> None:
    """List data folders no longer referenced by any table. Nothing is deleted."""
    for folder in _make_warehouse(spark, args).unused_folders():
        print(folder)


def sample(spark: SparkSession, args: Namespace) -> None:
    """Copy a sample of customers and all their related rows into a development warehouse."""
    write_sample(
        Star(_make_warehouse(spark, args).history),
        Warehouse(spark, args.into),
        args.share,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on an extract or a warehouse."""
    result = discover_queries()[args.name](spark, args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def make_parser() -> ArgumentParser:
    arg_specs = {
        "folder": {"help": "the folder of one drop"},
        "folders": {"nargs": "+", "help": "the folders of the drops, oldest first"},
        "landing_area": {"help": "the folder in which drops appear"},
        "run_ids": {"nargs": "+"},
        "dataset": {"choices": _DATASET_BY_NAME},
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "%(choices)s",
        },
        "source": {"help": "an extract or a warehouse"},
        "--warehouse": {"required": True, "help": "where the tables are stored"},
        "--catalog-prefix": {"default": "", "help": "goes before every schema name"},
        "--target": {"default": "dev", "help": "the environment (default: dev)"},
        "--into": {"required": True, "help": "where to write"},
        "--output": {"help": "a new Parquet folder for the whole result"},
        "--share": {"type": float, "default": 0.1},
        "--every": {"help": "keep polling, for example '1 minute'"},
        "--force": {
            "action": "store_true",
            "help": "also load files that have loaded before",
        },
        "--validate": {
            "action": "store_true",
            "help": "require the delivery rules to pass",
        },
        "--full-refresh": {
            "action": "store_true",
            "help": "rebuild the incremental fact",
        },
    }
    warehouse_args = ("--warehouse", "--catalog-prefix")
    args_by_command = {
        refresh: ("folder", *warehouse_args, "--target", "--validate"),
        ingest: ("folder", *warehouse_args, "--force"),
        bulk_load: ("folders", *warehouse_args),
        watch: ("landing_area", *warehouse_args, "--every"),
        validate: ("folder",),
        quarantine: ("folder", "--into"),
        build: (*warehouse_args, "--target", "--full-refresh"),
        merge: (*warehouse_args, "--target"),
        check: (*warehouse_args, "--target"),
        ci: warehouse_args,
        deploy: warehouse_args,
        release: (*warehouse_args, "--full-refresh"),
        set_aside: warehouse_args,
        describe: (*warehouse_args, "--target"),
        rollback: ("run_ids", *warehouse_args),
        pack: warehouse_args,
        compact: ("dataset", *warehouse_args),
        unused: warehouse_args,
        sample: (*warehouse_args, "--into", "--share"),
        query: ("name", "source", "--output"),
    }
    parser = ArgumentParser(prog="starmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in args_by_command.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=command)
        for name in arg_names:
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = make_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        if report := args.run(create_session(), args):
            print(*report.details(), sep="\n")
            report.raise_on_failure()
    except (JobFailed, FileNotFoundError, NameTaken) as error:
        print(f"Failed: {error}", file=sys.stderr)
        return 1
    return 0


def _make_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.catalog_prefix)


def _make_environment(spark: SparkSession, args: Namespace) -> Environment:
    return Environment(_make_warehouse(spark, args), args.target)
