"""Exact top-k search by columnar branch and bound (de Vries et al., 2002; Kuffo et al., 2025).

Queries and candidates are hash-partitioned into blocks of bounded size, and each task searches one
query block against one candidate block. Within a task, vectors use a columnar layout and scores
accumulate one dimension block at a time. The norms of the remaining dimensions bound how much they
can contribute, so candidates that cannot reach a query's k-th best score are pruned and the rest
are compacted.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from starmill.session import materialize

METRICS = ("inner_product", "squared_distance")
DIMENSION_BLOCK = 16

_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
# Gathering one pair's values costs about as much as scoring this many pairs by dense matrix product.
_GATHER_COST = 32
# Relax the floating-point bounds by a margin much larger than their rounding error.
_PRUNING_TOLERANCE = 1e-9
_FINITE = "forall(embedding, x -> abs(double(x)) < double('inf') IS TRUE)"


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``vec_id`` and an ``embedding`` whose components are all finite."""
    return vectors.filter(f"vec_id IS NOT NULL AND {_FINITE}").select(
        "vec_id", "embedding"
    )


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Drop invalid vectors and quantize each component ``x`` to the integer ``floor(scale * x)``."""
    quantize_expr = (
        f"transform(embedding, x -> floor({scale} * double(x))) AS embedding"
    )
    return filter_valid_vectors(vectors).selectExpr("vec_id", quantize_expr)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = False,
    query_block: int = 8_192,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` best candidates per query.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored.
    Candidates are ranked by highest inner product or lowest squared distance, with ties broken by
    the smaller id. ``exclude_self`` skips candidates that have the same id as the query.

    Integer vectors get exact integer scores, clamped to the 64-bit range. Rows rejected by
    ``filter_valid_vectors`` are ignored. Shorter vectors are zero-padded. Duplicate candidates are
    ranked once per occurrence. Queries that share an id produce a single ranking of the best
    matches across their distinct vectors.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, candidates)
    ]
    sql_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    columns = (
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{sql_type}>) AS embedding",
    )
    query_df = _with_row_ids(
        filter_valid_vectors(queries).selectExpr(*columns).distinct()
    )
    candidate_df = _with_row_ids(filter_valid_vectors(candidates).selectExpr(*columns))
    n_query_blocks = query_df.count() // query_block + 1
    n_candidate_blocks = candidate_df.count() // candidate_block + 1
    tile_keys = "query_block", "candidate_block"
    query_df = query_df.selectExpr(
        "*",
        _hash_block_expr(n_query_blocks, tile_keys[0]),
        _explode_blocks_expr(n_candidate_blocks, tile_keys[1]),
    )
    candidate_df = candidate_df.selectExpr(
        "*",
        _explode_blocks_expr(n_query_blocks, tile_keys[0]),
        _hash_block_expr(n_candidate_blocks, tile_keys[1]),
    )
    search = partial(
        _search_tile, k=k, by_distance=metric != METRICS[0], exclude_self=exclude_self
    )
    top_k_per_tile = (
        query_df.groupBy(*tile_keys)
        .cogroup(candidate_df.groupBy(*tile_keys))
        .applyInArrow(
            lambda a, b: search(a, b),
            f"query_id bigint, vec_id bigint, score {sql_type}",
        )
    )
    order_by = "score DESC" if metric == METRICS[0] else "score"
    rank_expr = (
        f"row_number() OVER (PARTITION BY query_id ORDER BY {order_by}, vec_id) AS rank"
    )
    return top_k_per_tile.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _with_row_ids(vectors: DataFrame) -> DataFrame:
    """Add and materialize row ids, so duplicate rows do not skew the block sizes."""
    return materialize(vectors.selectExpr("*", "monotonically_increasing_id() AS row"))


def _hash_block_expr(n_blocks: int, alias: str) -> str:
    return f"int(pmod(xxhash64(row), {n_blocks})) AS {alias}"


def _explode_blocks_expr(n_blocks: int, alias: str) -> str:
    return f"explode(sequence(0, {n_blocks - 1})) AS {alias}"


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    by_distance: bool,
    exclude_self: bool,
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    embeddings = pa.concat_arrays(
        [table["embedding"].combine_chunks() for table in (queries, candidates)]
    )
    query_vectors, candidate_vectors = np.split(
        _pad_vectors(embeddings), [len(query_ids)]
    )
    # Start with small batches to tighten the pruning thresholds before the large ones.
    bounds = [k << step for step in range((_CANDIDATE_BATCH_SIZE // k).bit_length())]
    bounds = sorted(
        {
            *bounds,
            *range(
                0, len(candidate_ids) + _CANDIDATE_BATCH_SIZE, _CANDIDATE_BATCH_SIZE
            ),
        }
    )
    candidate_batches = [
        (a, ColumnarVectors(candidate_vectors[a:b]))
        for a, b in zip(bounds, bounds[1:])
        if a < len(candidate_ids)
    ]
    results = [(query_ids[:0], candidate_ids[:0], np.empty(0, query_vectors.dtype))]
    for query_start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
        query_slice = slice(query_start, query_start + _QUERY_BATCH_SIZE)
        batch_ids = query_ids[query_slice]
        batch_vectors = query_vectors[query_slice]
        query_batch = ColumnarVectors(query_vectors[query_slice])
        accumulator = _TopKAccumulator(len(batch_vectors), k, query_vectors.dtype)
        for candidate_start, candidate_batch in candidate_batches:
            query_idx, candidate_idx = prune_candidates(
                query_batch, candidate_batch, accumulator.thresholds, by_distance
            )
            candidate_idx += candidate_start
            if exclude_self:
                not_self = batch_ids[query_idx] != candidate_ids[candidate_idx]
                query_idx = query_idx[not_self]
                candidate_idx = candidate_idx[not_self]
            accumulator.offer(
                query_idx,
                candidate_idx,
                _compute_signed_scores(
                    batch_vectors[query_idx],
                    candidate_vectors[candidate_idx],
                    by_distance,
                ),
            )
        scores = 0 - accumulator.merit if by_distance else accumulator.merit
        results.append(
            (batch_ids[accumulator.query], candidate_ids[accumulator.candidate], scores)
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


class ColumnarVectors:
    """Vectors in columnar layout. ``mass[b]`` holds their L2 norms over blocks ``b`` onward."""

    def __init__(self, vectors: np.ndarray):
        transposed = np.ascontiguousarray(vectors.T, np.float64)
        self.blocks = transposed.reshape(-1, DIMENSION_BLOCK, len(vectors))
        squared_norms = np.vstack(
            [(self.blocks**2).sum(axis=1), np.zeros(len(vectors))]
        )
        self.mass = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def prune_candidates(
    queries: ColumnarVectors,
    candidates: ColumnarVectors,
    thresholds: np.ndarray,
    by_distance: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs whose score can reach the query's threshold.

    The score is the inner product or the negated squared distance. Squared distance equals
    ``|q|^2 + |x|^2 - 2 * dot(q, x)``, so both metrics reduce to a minimum inner product. By the
    Cauchy-Schwarz inequality, the remaining dimensions add at most the product of their norms.
    """
    query_norms = queries.mass[0]
    candidate_norms = candidates.mass[0]
    tolerance = _PRUNING_TOLERANCE * (query_norms + candidate_norms.max()) ** 2
    # Each pair's partial inner product minus the minimum it must reach.
    margin = queries.blocks[0].T @ candidates.blocks[0]
    if by_distance:
        thresholds = (thresholds + query_norms**2) / 2
        margin -= candidate_norms**2 / 2
    margin += (tolerance - thresholds)[:, None]
    # While many pairs are active, a dense matrix product is cheaper than gathering them.
    for blocks_done in range(1, len(queries.blocks) + 1):
        is_active = margin >= np.outer(
            -queries.mass[blocks_done], candidates.mass[blocks_done]
        )
        if (
            blocks_done == len(queries.blocks)
            or np.count_nonzero(is_active) * _GATHER_COST < is_active.size
        ):
            break
        margin += queries.blocks[blocks_done].T @ candidates.blocks[blocks_done]
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(is_active), len(candidate_norms)
    )
    margin = margin[query_idx, candidate_idx]
    for block in range(blocks_done, len(queries.blocks)):
        left = queries.blocks[block][:, query_idx]
        right = candidates.blocks[block][:, candidate_idx]
        margin += np.einsum("dp,dp->p", left, right)
        is_active = (
            margin
            >= -queries.mass[block + 1][query_idx]
            * candidates.mass[block + 1][candidate_idx]
        )
        query_idx = query_idx[is_active]
        candidate_idx = candidate_idx[is_active]
        margin = margin[is_active]
    return query_idx, candidate_idx


class _TopKAccumulator:
    """Tracks the ``k`` highest-scoring candidates per query, breaking ties by lower index."""

    def __init__(self, queries: int, k: int, dtype: np.dtype):
        self.k = k
        self.query = self.candidate = np.empty(0, np.int64)
        self.merit = np.empty(0, dtype)
        self.thresholds = np.full(queries, -np.inf)

    def offer(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        query_idx = np.append(self.query, query_idx)
        candidate_idx = np.append(self.candidate, candidate_idx)
        scores = np.append(self.merit, scores)
        order = np.lexsort([candidate_idx, -scores, query_idx])
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        kth_idx = order[rank == self.k - 1]
        top_k_idx = order[rank < self.k]
        self.thresholds[query_idx[kth_idx]] = scores[kth_idx]
        self.query, self.candidate, self.merit = (
            query_idx[top_k_idx],
            candidate_idx[top_k_idx],
            scores[top_k_idx],
        )


def _pad_vectors(vectors: pa.Array) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to a multiple of ``DIMENSION_BLOCK``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    width = -(-lengths.max(initial=1) // DIMENSION_BLOCK) * DIMENSION_BLOCK
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def _compute_signed_scores(
    left: np.ndarray, right: np.ndarray, by_distance: bool
) -> np.ndarray:
    """Compute each row pair's final score in the input dtype, signed so that higher is better."""

    def score_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return -((a - b) ** 2).sum(axis=1) if by_distance else (a * b).sum(axis=1)

    scores = score_pairs(left, right)
    if scores.dtype.kind == "i":
        float_scores = score_pairs(left.astype(float), right.astype(float))
        limit = np.iinfo(np.int64).max
        scores[float_scores >= limit], scores[float_scores <= -limit] = limit, -limit
    return scores
