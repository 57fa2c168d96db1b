"""Helpers for reading, keying, annotating and sampling corpus documents."""

from __future__ import annotations

import pickle
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, struct

from starmill.functions.columns import to_aliased_columns
from starmill.llm.arrays import iter_batch_slices
from starmill.operators.joins import skew_join
from starmill.operators.key_ranges import MAX_BROADCAST_KEYS
from starmill.session import apply_default_settings
from starmill.sources.extract import table_path
from starmill.sources.filesystem import escape_glob

# Bytes of text a task processes at a time, sized so that temporary arrays fit in the CPU cache.
SUB_BATCH_BYTES = 256 << 10

# Maximum size of the Arrow batches Spark sends to Python, and the config key that controls it.
ARROW_BATCH_BYTES = 2 << 20
ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

SANITIZED_TEXT = "make_valid_utf8(ifnull(text, ''))"

# Composite key that distinguishes documents with null or duplicate ids. Sorts by id, nulls last.
DOCUMENT_KEY = "struct(doc_id IS NULL AS no_id, doc_id, xxhash64(text) AS text_hash)"


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table at ``<corpus_dir>/<name>.parquet``."""
    return spark.read.parquet(escape_glob(table_path(corpus_dir, name)))


def in_fold(fold: int, folds: int) -> Column:
    """Return a predicate for a deterministic, hash-based fold. A null ``doc_id`` is in no fold."""
    return expr(f"crc32(binary(string(doc_id))) % {folds} <=> {fold}")


def lot(seed: int) -> str:
    """Return SQL for a pseudorandom number in (0, 1) that is deterministic per seed and document."""
    return (
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id, text), 12) + 0.5D) / {2**52}D"
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    sub_batch_bytes: int = SUB_BATCH_BYTES,
) -> Column:
    """Apply a vectorised function to sub-batches of whole, non-null texts and ``extra_cols``."""

    def apply_in_sub_batches(*columns: pa.Array) -> pa.Array:
        slices = iter_batch_slices(
            pc.binary_length(columns[0]).to_numpy(), sub_batch_bytes
        )
        results = [
            func(*(column[batch_slice] for column in columns)) for batch_slice in slices
        ]
        release_memory()
        return pa.concat_arrays(results)

    limit_arrow_batch_size()
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    text_udf = arrow_udf(apply_in_sub_batches, return_type).asNondeterministic()
    return text_udf(expr(SANITIZED_TEXT), *extra_cols)


def limit_arrow_batch_size() -> None:
    """Cap the session's Arrow batch size unless the user has already configured it.

    Each task holds several off-heap copies of a batch, and text fills Spark's 64 MB default.
    """
    apply_default_settings(
        SparkSession.active(), {ARROW_BATCH_CONFIG_KEY: ARROW_BATCH_BYTES}
    )


def release_memory() -> None:
    """Return unused memory to the OS so that reused Python workers do not stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, along with any code it needs from this package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def make_temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex[:16]}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    struct_name = make_temp_column_name()
    return _flatten_struct(df.withColumn(struct_name, struct_col), struct_name)


def with_lookup(df: DataFrame, key_expr: str, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, matching its first column to ``key_expr`` and adding the others."""
    join_key = make_temp_column_name()
    struct_name = make_temp_column_name()
    key_col, *value_cols = lookup_df.columns
    packed_df = lookup_df.select(
        col(key_col).alias(join_key), struct(*value_cols).alias(struct_name)
    )
    keyed_df = df.withColumn(join_key, expr(key_expr))
    joined_df = skew_join(keyed_df, packed_df, join_key, "left", nulls_match=True)
    return _flatten_struct(joined_df.drop(join_key), struct_name)


def with_texts(keys_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join the ``text`` for each ``key`` onto ``keys_df``, which must be unique on ``key``.

    ``keys_df`` is read up to three times. If its key hashes are few enough to broadcast, only the
    matching texts are shuffled.
    """
    if keys_df.count() <= MAX_BROADCAST_KEYS:
        key_hashes_df = broadcast(keys_df.selectExpr("xxhash64(key) AS wanted_hash"))
        texts_df = texts_df.join(
            key_hashes_df, expr("xxhash64(key) = wanted_hash"), "semi"
        )
    return texts_df.dropDuplicates(["key"]).join(keys_df, "key")


def sample_balanced(
    df: DataFrame, label_col: str, max_bytes: int, seed: int = 0
) -> DataFrame:
    """Randomly sample whole documents, splitting a ``max_bytes`` text budget evenly across labels.

    A single pass sums text sizes over random strata of increasing size, and each label keeps the
    strata that fit its budget. No text is shuffled. Empty texts and null labels are excluded.
    """
    stratified_df = df.filter(f"{label_col} IS NOT NULL AND text != ''").selectExpr(
        label_col, "text", f"floor(8 * log2({lot(seed)})) AS stratum"
    )
    strata_df = stratified_df.groupBy(label_col, "stratum").agg(
        *to_aliased_columns(size="sum(octet_length(text))")
    )
    strata = strata_df.toArrow().sort_by("stratum")
    labels = strata[label_col].to_pylist()
    sizes = strata["size"].to_pylist()
    label_budget = max_bytes / max(len(set(labels)), 1)
    used_bytes = Counter()
    keep_mask = []
    for label, size in zip(labels, sizes):
        keep_mask.append(used_bytes[label] + size <= label_budget)
        used_bytes[label] += size * keep_mask[-1]
    selected_strata = strata.filter(pa.array(keep_mask, pa.bool_())).select(
        [label_col, "stratum"]
    )
    selected_df = broadcast(df.sparkSession.createDataFrame(selected_strata))
    return stratified_df.join(selected_df, [label_col, "stratum"], "semi").drop(
        "stratum"
    )


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )
