"""Declarative data quality checks on models. A check passes if it has no violations.

Nulls violate only not-null checks; all other checks ignore them.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.columns import (
    comma_join,
    literal,
    to_aliased_columns,
    record,
    explode_matching_cases,
)
from starmill.functions.money import as_money
from starmill.operators.joins import skew_join
from starmill.operators.key_blocks import KeyBlocks
from starmill.operators.key_ranges import KeyRanges, has_integer_keys
from starmill.operators.sets import union_all
from starmill.reports import Report
from starmill.session import create_small_dataframe

ReadModel = Callable[[str], DataFrame]

WHOLE_ROW = "*"


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality rule on one column of a model, or on entire rows."""

    model: str
    column: str

    @property
    @abstractmethod
    def name(self) -> str:
        """The check type, as shown in reports."""

    @property
    def reads(self) -> set[str]:
        return {self.model}

    @abstractmethod
    def violations(self, read: ReadModel) -> DataFrame:
        """Return the check's violations, using ``read`` to load models by name."""

    def failures(self, read: ReadModel) -> DataFrame:
        """Return a DataFrame whose ``failures`` column sums to the number of violations."""
        return self.violations(read).selectExpr("1L AS failures")

    def __str__(self) -> str:
        return f"{self.name} on {self.model}.{self.column}"


@dataclass(frozen=True)
class RowCheck(Check):
    """Row-level check. Each row matching the SQL predicate ``offending`` is one violation."""

    label: str
    offending: str

    @property
    def name(self) -> str:
        return self.label

    def violations(self, read: ReadModel) -> DataFrame:
        return read(self.model).filter(self.offending)


def not_null(model: str, *columns: str) -> list[RowCheck]:
    return [
        RowCheck(model, column, "not_null", f"{column} IS NULL") for column in columns
    ]


@dataclass(frozen=True)
class Unique(Check):
    """Uniqueness check. Each value that occurs more than once is one violation."""

    name = "unique"

    def violations(self, read: ReadModel) -> DataFrame:
        non_null_df = read(self.model).filter(f"{self.column} IS NOT NULL")
        duplicate_keys = KeyBlocks.of(non_null_df.select(self.column)).repeated_keys(
            non_null_df
        )
        candidates_df = (
            duplicate_keys.narrow(non_null_df) if duplicate_keys else non_null_df
        )
        return value_counts(candidates_df, self.column).filter("occurrences > 1")


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Accepted values check. Each distinct value not in ``values`` is one violation."""

    values: tuple[str, ...]
    name = "accepted_values"

    @property
    def offending(self) -> str:
        return not_in_predicate(self.column, self.values)

    def violations(self, read: ReadModel) -> DataFrame:
        return value_counts(read(self.model).filter(self.offending), self.column)


# Checks that can be evaluated on a single row, using their ``offending`` predicate.
RowLevelCheck = RowCheck | AcceptedValues


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check.

    Each row whose value is missing from the same column of the ``parent`` model is one violation.
    """

    parent: str
    name = "relationships"

    @property
    def reads(self) -> set[str]:
        return {self.model, self.parent}

    def violations(self, read: ReadModel) -> DataFrame:
        return self._orphans(read(self.model), read)

    def failures(self, read: ReadModel) -> DataFrame:
        keys_df = read(self.model).select(self.column)
        if has_integer_keys(keys_df) and (
            parent_keys := _get_broadcastable_keys(read, self.parent, self.column)
        ):
            return parent_keys.lacking(keys_df.dropna()).selectExpr("1L AS failures")
        # Pre-aggregate to shuffle one row per key instead of every fact row.
        key_counts_df = value_counts(keys_df, self.column)
        return self._orphans(key_counts_df, read).selectExpr("occurrences AS failures")

    def _orphans(self, df: DataFrame, read: ReadModel) -> DataFrame:
        parent_keys_df = read(self.parent).select(self.column)
        return skew_join(
            df.filter(f"{self.column} IS NOT NULL"), parent_keys_df, self.column, "anti"
        )


@dataclass(frozen=True)
class Measure:
    """A count or amount to report for a model, computed in the same scan as the checks."""

    model: str
    name: str
    aggregate: str


@dataclass(frozen=True)
class QualityReport(Report):
    """Violation counts for every check that ran, including those that passed."""

    failures: dict[Check, int]
    figures: dict[Measure, Decimal] = field(default_factory=dict, kw_only=True)

    @property
    def failed(self) -> list[Check]:
        return [check for check, count in self.failures.items() if count]

    @property
    def error(self) -> str | None:
        if not self.failed:
            return None
        names = comma_join(map(str, self.failed))
        return f"{len(self.failed)} of {len(self.failures)} checks failed: {names}"

    def details(self) -> list[str]:
        return [
            *(
                f"{check}: {count or 'no'} failures"
                for check, count in self.failures.items()
            ),
            *(
                f"{measure.name} of {measure.model}: {value.normalize():f}"
                for measure, value in self.figures.items()
            ),
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            [
                (check.model, check.column, check.name, count, count == 0)
                for check, count in self.failures.items()
            ],
            "model string, column_name string, check_name string, failures bigint, passed boolean",
        )


def run_checks(
    checks: Sequence[Check], read: ReadModel, measures: Sequence[Measure] = ()
) -> QualityReport:
    """Run all checks and measures as a single query.

    Each model's row checks and measures share one scan, along with any of its relationship checks
    whose parent keys can be broadcast.
    """
    if not checks and not measures:
        return QualityReport({})
    read = cache(read)
    result_dfs = []
    aggregates_by_model = defaultdict(list)
    metrics = list(dict.fromkeys([*checks, *measures]))
    flagged_dfs, predicates = _add_parent_flags(
        [metric for metric in metrics if isinstance(metric, Relationship)], read
    )
    predicates |= {
        metric: metric.offending for metric in metrics if isinstance(metric, RowCheck)
    }
    for index, metric in enumerate(metrics):
        if metric in predicates or isinstance(metric, Measure):
            agg_expr = (
                metric.aggregate
                if isinstance(metric, Measure)
                else f"count_if({predicates[metric]})"
            )
            aggregates_by_model[metric.model].append(
                record(number=str(index), value=as_money(agg_expr))
            )
        else:
            result_dfs.append(
                metric.failures(read).selectExpr(
                    f"{index} AS number", "failures AS value"
                )
            )
    for model, aggregates in aggregates_by_model.items():
        result_dfs.append(
            flagged_dfs.get(model, read(model)).selectExpr(
                f"inline(array({comma_join(aggregates)}))"
            )
        )
    totals = union_all(result_dfs).groupBy("number").sum("value").collect()
    totals_by_metric = {metrics[index]: total for index, total in totals}
    return QualityReport(
        {check: int(totals_by_metric.get(check, 0)) for check in checks},
        figures={measure: totals_by_metric[measure] for measure in measures},
    )


def find_violating_rows(checks: Iterable[RowCheck], read: ReadModel) -> DataFrame:
    """Return ``model, column_name, row_key`` for every check that each row violates.

    Each model is scanned once, and its first column is used as the row key.
    """
    violation_dfs = []
    for model, row_checks in _group_row_checks_by_model(checks).items():
        df = read(model)
        cases = [
            (check.offending, record(column_name=literal(check.column)))
            for check in row_checks
        ]
        violation_dfs.append(
            df.filter(
                " OR ".join(f"({check.offending})" for check in row_checks)
            ).selectExpr(
                f"{literal(model)} AS model",
                explode_matching_cases(cases),
                f"{df.columns[0]} AS row_key",
            )
        )
    return union_all(violation_dfs)


def find_orphans(checks: Sequence[Relationship], read: ReadModel) -> DataFrame:
    """Return orphaned rows with ``column_name, missing_id``, once per unmatched foreign key.

    All checks must be on the same model, which is processed in a single pass.
    """
    (model,) = {check.model for check in checks}
    df, cases = read(model), []
    columns = df.columns
    for check in checks:
        flag_column = f"_known_{check.column}"
        parent_keys_df = (
            read(check.parent)
            .selectExpr(check.column, f"true AS {flag_column}")
            .distinct()
        )
        df = skew_join(df, parent_keys_df, check.column, "left")
        orphan_struct = record(
            column_name=literal(check.column), missing_id=check.column
        )
        cases.append(
            (f"{check.column} IS NOT NULL AND {flag_column} IS NULL", orphan_struct)
        )
    return df.selectExpr(*columns, explode_matching_cases(cases))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(*to_aliased_columns(occurrences="count(*)"))


def not_in_predicate(column: str, values: Iterable[str]) -> str:
    return f"{column} NOT IN ({comma_join(map(literal, values))})"


def _get_broadcastable_keys(
    read: ReadModel, model: str, column: str
) -> KeyRanges | None:
    """Return a model's keys if they are integers and fit in executor memory, otherwise None."""
    keys_df = read(model).select(column)
    key_ranges = KeyRanges.of(keys_df) if has_integer_keys(keys_df) else None
    return key_ranges if key_ranges and key_ranges.can_broadcast else None


def _add_parent_flags(
    checks: Sequence[Relationship], read: ReadModel
) -> tuple[dict[str, DataFrame], dict[Check, str]]:
    """Add a parent-exists flag column for each check whose parent keys can be broadcast.

    Returns the flagged DataFrames by model name and the violation predicates by check.
    """
    get_parent_keys = cache(partial(_get_broadcastable_keys, read))
    flagged_dfs = {}
    predicates = {}
    for index, check in enumerate(checks):
        df = flagged_dfs.get(check.model, read(check.model))
        column = check.column
        if has_integer_keys(df.select(column)) and (
            parent_keys := get_parent_keys(check.parent, column)
        ):
            flagged_dfs[check.model] = parent_keys.mark(df, f"_known_{index}")
            predicates[check] = f"{column} IS NOT NULL AND NOT _known_{index}"
    return flagged_dfs, predicates


def _group_row_checks_by_model(checks: Iterable[Check]) -> dict[str, list[RowCheck]]:
    checks_by_model = defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            checks_by_model[check.model].append(check)
    return checks_by_model
