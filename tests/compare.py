"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from starmill.plain_sql import load_plain_sql, with_shared_definitions

# Physical plan nodes that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns))


def run_sql(extract: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against an extract and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(extract).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def query_models(extract: str, statement: str) -> list[tuple]:
    """Return the rows of a DuckDB query that may use any model or the ``completed`` sales lines."""
    full_sql = with_shared_definitions(f"-- uses: models/current_models\n{statement}")
    return run_sql(extract, full_sql)[1]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert equal rows, ignoring order. Doubles use a tolerance; other values must be exact."""
    actual_rows = _sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_plain_sql(
    spark: SparkSession, query: Callable, extract: str
) -> None:
    columns, expected = run_sql(extract, load_plain_sql(query))
    result = query(spark, extract)
    assert result.columns == columns
    assert_scalable(result)
    assert_same_rows(result, expected)


def assert_scalable(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in UNSCALABLE_NODES if node in plan], plan


@contextmanager
def scalable_steps_only() -> Iterator[None]:
    """Assert that intermediate writes and actions, which the final plan omits, are scalable."""

    def with_plan_check(action: Callable, get_df: Callable) -> Callable:
        def wrapper(instance, *args, **kwargs):
            assert_scalable(get_df(instance))
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        for cls, method_names, get_df in (
            (DataFrameWriter, ("parquet", "orc", "text"), lambda writer: writer._df),
            (ClassicDataFrame, ("collect", "count", "toArrow"), lambda df: df),
        ):
            for name in method_names:
                monkeypatch.setattr(
                    cls, name, with_plan_check(getattr(cls, name), get_df)
                )
        yield


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, float(f"{v:.6g}") if isinstance(v, float) else v)
            for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
