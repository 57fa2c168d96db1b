"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmill.session import create_small_dataframe

# Column names that collide with the operators' intermediate columns.
CLASHING_NAMES = (
    "key node value rank lot line place cut weight summary words first a.b".split()
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return create_small_dataframe(spark, list(rows), schema).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_clashing_columns_preserved(rows: list) -> None:
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def generate_words(
    seed: int, count: int, letters: str = "abdeghiklmnoprstu"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 11))) for _ in range(count)]


def prose(seed: int, count: int, **kwargs) -> str:
    return " ".join(generate_words(seed, count, **kwargs))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
