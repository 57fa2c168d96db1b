"""Validation rules applied to a delivery before it is loaded.

The rules run on the raw text and resolve columns by header name, so they are stricter than the
model checks. For example, the status ``Pending`` fails here but passes after cleaning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from starmill.functions.columns import (
    comma_join,
    literal,
    to_aliased_columns,
    record,
    explode_matching_cases,
)
from starmill.functions.parsing import normalize_key, is_positive_number
from starmill.operators.sets import union_all
from starmill.quality.checks import not_in_predicate
from starmill.reports import Report
from starmill.session import create_small_dataframe
from starmill.sources.landing import LandedFile, list_dataset_files, get_drop_name
from starmill.sources.records import FileLayout, read_first_record, group_by_layout

NOT_NULL = "not_null"
UNIQUE = "unique"
POSITIVE = "positive"
ACCEPTED_VALUES = "accepted_values"
MISSING_FILE = "missing_file"
EMPTY_FILE = "empty_file"
MISSING_COLUMN = "missing_column"
FAILED, PASSED = "failed", "passed"


@dataclass(frozen=True)
class Rule:
    dataset: Dataset
    column: str
    name: str
    accepted: tuple[str, ...] = ()

    def offended_by(self, field: str) -> str:
        """Return a SQL predicate matching violations. Does not apply to uniqueness rules."""
        if self.name == NOT_NULL:
            return f"{field} IS NULL"
        if self.name == POSITIVE:
            return f"NOT {is_positive_number(field)}"
        return not_in_predicate(field, self.accepted)


# Errors are reported in the order the rules are listed.
RULES = (
    Rule(CUSTOMERS, "customer_id", NOT_NULL),
    Rule(CUSTOMERS, "customer_id", UNIQUE),
    Rule(CUSTOMERS, "email", NOT_NULL),
    Rule(PRODUCTS, "product_id", NOT_NULL),
    Rule(PRODUCTS, "product_id", UNIQUE),
    Rule(PRODUCTS, "price", POSITIVE),
    Rule(ORDERS, "order_id", NOT_NULL),
    Rule(ORDERS, "order_id", UNIQUE),
    Rule(ORDERS, "customer_id", NOT_NULL),
    Rule(ORDERS, "status", ACCEPTED_VALUES, ORDER_STATUSES),
    Rule(ORDER_ITEMS, "order_id", NOT_NULL),
    Rule(ORDER_ITEMS, "order_item_id", UNIQUE),
    Rule(ORDER_ITEMS, "product_id", NOT_NULL),
    Rule(ORDER_ITEMS, "quantity", POSITIVE),
    Rule(ORDER_ITEMS, "unit_price", POSITIVE),
)

_EVERY_RECORD = "record"
_FINDING_KEY = ("drop", "dataset", "column_name", "rule_name")


@dataclass(frozen=True)
class RuleResult:
    """A rule's outcome. ``failures`` counts violating records, or is None if it could not run."""

    rule: Rule
    outcome: str
    failures: int | None = None

    def __str__(self) -> str:
        rule = self.rule
        suffix = f" in {self.failures} records" if self.failures else ""
        return f"{rule.name} on {rule.column} of {rule.dataset.file_name}: {self.outcome}{suffix}"


@dataclass(frozen=True)
class DeliveryReport(Report):
    """Validation results for one drop, with each file's record count and first record."""

    drop: str
    record_counts: dict[str, int]
    previews: dict[str, tuple[str | None, ...]]
    verdicts: Sequence[RuleResult]

    @property
    def first_error(self) -> RuleResult | None:
        """The first failure, if any. Missing or empty files take priority over rule violations."""
        file_errors = [
            r for r in self.verdicts if r.outcome in (MISSING_FILE, EMPTY_FILE)
        ]
        failed_results = [r for r in self.verdicts if r.outcome != PASSED]
        return next(iter(file_errors or failed_results), None)

    @property
    def error(self) -> str | None:
        return str(self.first_error) if self.first_error else None

    def details(self) -> list[str]:
        file_summaries = [
            f"{dataset}: {count} records, starting with {self.previews[dataset]}"
            for dataset, count in self.record_counts.items()
        ]
        return [*file_summaries, *map(str, self.verdicts)]


def validate_folder(spark: SparkSession, folder: str) -> DeliveryReport:
    """Validate one drop against all rules without loading it."""
    (report,) = validate_folders(spark, [folder])
    return report


def validate_folders(
    spark: SparkSession, folders: Sequence[str]
) -> list[DeliveryReport]:
    """Validate drops against all rules, scanning each file once. Drop names must be unique."""
    files = list_dataset_files(spark, folders)
    layouts = group_by_layout(spark, files)
    layout_lookup = {
        (file.drop, layout.dataset): layout
        for layout in layouts
        for file in layout.files
    }
    counts_df = (
        _count_findings(spark, layouts, RULES, count_records=True)
        .groupBy(*_FINDING_KEY)
        .agg(
            *to_aliased_columns(
                failures=f"sum(occurrences - int(rule_name = '{UNIQUE}'))"
            )
        )
    )
    counts = {
        tuple(finding_key): failures for *finding_key, failures in counts_df.collect()
    }

    def get_record_count(drop: str, dataset: Dataset) -> int:
        return counts.get((drop, dataset.name, "", _EVERY_RECORD), 0)

    def evaluate_rule(drop: str, rule: Rule) -> RuleResult:
        layout = layout_lookup.get((drop, rule.dataset))
        if layout is None:
            return RuleResult(rule, MISSING_FILE)
        if not get_record_count(drop, rule.dataset):
            return RuleResult(rule, EMPTY_FILE)
        if layout.column_for(rule.column) is None:
            return RuleResult(rule, MISSING_COLUMN)
        failures = counts.get((drop, rule.dataset.name, rule.column, rule.name), 0)
        return RuleResult(rule, FAILED if failures else PASSED, failures)

    def build_report(drop: str) -> DeliveryReport:
        drop_files = [file for file in files if file.drop == drop]
        return DeliveryReport(
            drop,
            record_counts={
                file.dataset.name: get_record_count(drop, file.dataset)
                for file in drop_files
            },
            previews={
                file.dataset.name: read_first_record(spark, file) for file in drop_files
            },
            verdicts=[evaluate_rule(drop, rule) for rule in RULES],
        )

    return [build_report(get_drop_name(spark, folder)) for folder in folders]


def find_invalid_values(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Count occurrences of each distinct value that violates a rule other than uniqueness."""
    rules = [rule for rule in RULES if rule.name != UNIQUE]
    findings = _count_findings(
        spark, group_by_layout(spark, files), rules, count_records=False
    )
    return findings.withColumnRenamed("value", "invalid_value")


def find_duplicate_keys(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Find duplicate keys per file. One variant means exact duplicates; more means a conflict."""
    layout_dfs = [
        layout.read(spark).selectExpr(
            "drop",
            f"{literal(layout.dataset.name)} AS dataset",
            f"{normalize_key(key)} AS key_text",
            f"array({comma_join(column for column in layout.columns if column != key)}) AS others",
        )
        for layout in group_by_layout(spark, files)
        if (key := layout.column_for(layout.dataset.key))
    ]
    schema = "drop string, dataset string, key_text string, others array<string>"
    return (
        union_all(layout_dfs or [create_small_dataframe(spark, [], schema)])
        .groupBy("drop", "dataset", "key_text", "others")
        .agg(*to_aliased_columns(copies="count(*)"))
        .groupBy("drop", "dataset", "key_text")
        .agg(*to_aliased_columns(occurrences="sum(copies)", variants="count(*)"))
        .filter("occurrences > 1")
    )


def _count_findings(
    spark: SparkSession,
    layouts: Sequence[FileLayout],
    rules: Sequence[Rule],
    count_records: bool,
) -> DataFrame:
    """Count occurrences of each invalid value, or of every value for uniqueness rules."""
    dfs = [
        create_small_dataframe(
            spark, [], comma_join(f"{name} string" for name in (*_FINDING_KEY, "value"))
        )
    ]
    for layout in layouts:
        cases = [
            _build_rule_case(rule, field)
            for rule in rules
            if rule.dataset == layout.dataset
            and (field := layout.column_for(rule.column))
        ]
        if count_records:
            cases.append(("true", _finding_struct("", _EVERY_RECORD, "string(NULL)")))
        if cases:
            dataset_expr = f"{literal(layout.dataset.name)} AS dataset"
            dfs.append(
                layout.read(spark).selectExpr(
                    "drop", dataset_expr, explode_matching_cases(cases)
                )
            )
    return (
        union_all(dfs)
        .groupBy(*_FINDING_KEY, "value")
        .agg(*to_aliased_columns(occurrences="count(*)"))
    )


def _build_rule_case(rule: Rule, field: str) -> tuple[str, str]:
    if rule.name == UNIQUE:
        return "true", _finding_struct(rule.column, rule.name, normalize_key(field))
    return rule.offended_by(field), _finding_struct(rule.column, rule.name, field)


def _finding_struct(column: str, rule_name: str, value: str) -> str:
    return record(
        column_name=literal(column), rule_name=literal(rule_name), value=value
    )
