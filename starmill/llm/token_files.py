"""ORC storage for token ids, for training jobs that read by stripe or look up single documents.

A token store is a directory with this layout::

    documents/part-*.orc    doc_id, shard, offset, n_tokens, ids; one shard per file
    shards/part-*.orc       shard, first_token; written last, so it marks the store as complete

Files and their rows are sorted by ``doc_id``. ORC stores the ids with integer run-length encoding
in stripes that can be read in parallel. Row indexes and Bloom filters on ``doc_id`` let a lookup
skip files, stripes and row groups based on their metadata.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id

from starmill.functions.columns import to_aliased_columns
from starmill.llm.arrays import lengths_to_offsets, iter_batch_slices
from starmill.llm.documents import (
    DOCUMENT_KEY,
    SANITIZED_TEXT,
    limit_arrow_batch_size,
    release_memory,
    share,
)
from starmill.llm.tokenizing import Encoder
from starmill.operators.joins import broadcast_if_small
from starmill.sources.filesystem import escape_glob

STRIPE_BYTES = 32 << 20
DOCUMENTS_PER_ROW_GROUP = 1000

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_token bigint"
_ENCODE_BATCH_BYTES = 4 << 20


def write_tokens(
    documents: DataFrame,
    encoder: Encoder,
    store_path: str,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each document in full and write a new token store. Never overwrites a store.

    A single shuffle range-partitions the documents by id into ``shards`` partitions. By default,
    Spark chooses the partition count.

    Null or empty text is stored as just the end-of-document id. Null document ids sort last.
    Different texts with the same id are ordered by hash, and duplicate rows are preserved.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = documents.sparkSession
    shared_encoder = share(spark, encoder)
    limit_arrow_batch_size()
    release_memory()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for batch_slice in iter_batch_slices(sizes, _ENCODE_BATCH_BYTES):
                doc_id, shard, texts = batch[batch_slice].columns
                ids = shared_encoder.value.encode(texts)
                counts = pc.list_value_length(ids).cast(pa.int64())
                offsets = tokens_written + lengths_to_offsets(counts.to_numpy())
                tokens_written = offsets[-1]
                yield pa.record_batch(
                    dict(
                        doc_id=doc_id,
                        shard=shard,
                        offset=offsets[:-1],
                        n_tokens=counts,
                        ids=ids,
                    )
                )
        release_memory()

    sort_keys = "no_id", "doc_id", "text_hash"
    # Use the source partition id as the last range key so duplicate rows can span shards.
    keyed_df = documents.selectExpr(
        f"inline(array({DOCUMENT_KEY}))", "text"
    ).withColumn("origin", spark_partition_id())
    (
        keyed_df.repartitionByRange(*([shards] if shards else []), *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "bigint(doc_id)",
            "spark_partition_id() AS shard",
            f"{SANITIZED_TEXT} AS text",
        )
        .mapInArrow(encode_batches, _DOCUMENTS_SCHEMA)
        .write.option("compression", "zstd")
        .option("orc.write.format", "0.12")
        .option("orc.stripe.size", stripe_bytes)
        .option("orc.rows.between.memory.checks", DOCUMENTS_PER_ROW_GROUP)
        .option("orc.create.index", True)
        .option("orc.row.index.stride", DOCUMENTS_PER_ROW_GROUP)
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(f"{store_path}/documents")
    )
    by_shard = _read_orc(spark, f"{store_path}/documents", _DOCUMENTS_SCHEMA).groupBy(
        "shard"
    )
    first_token_expr = "sum(sum(n_tokens)) OVER (ORDER BY shard) - sum(n_tokens)"
    by_shard.agg(*to_aliased_columns(first_token=first_token_expr)).write.orc(
        f"{store_path}/shards"
    )


def read_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` are pushed down to the ORC reader, and ``ids`` is decoded only if used.
    """
    shards = broadcast_if_small(
        _read_orc(spark, f"{store_path}/shards", _SHARDS_SCHEMA)
    )
    documents = _read_orc(spark, f"{store_path}/documents", _DOCUMENTS_SCHEMA).join(
        shards, "shard"
    )
    return documents.selectExpr(
        "doc_id", "first_token + offset AS start", "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the CRC-32 of a token id array encoded as little-endian unsigned 32-bit integers."""

    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    limit_arrow_batch_size()
    return arrow_udf(checksums, "bigint")(ids)


def _read_orc(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).orc(escape_glob(path))
