"""Connected components and community detection for undirected graphs with integer node ids."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from starmill.functions.columns import to_aliased_columns
from starmill.operators.joins import skew_join
from starmill.session import Scratch, materialize

# A task needs about 100 MB to process this many edges.
EDGES_PER_BATCH = 1_000_000

_SYMMETRIC_EDGES_EXPR = (
    "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each endpoint of the edges ``a, b``.

    A component is identified by one of its nodes. Each iteration splits the edges into bounded
    batches regardless of their endpoints, so high-degree nodes cause no skew. Nodes connected
    within a batch are contracted into a representative, and the next iteration runs on the
    contracted graph. Representatives are chosen by a reseeded hash each time, which shrinks any
    graph by a constant factor in expectation (Bögeholz, Brand and Todor, 2020), so even a path
    graph takes only a logarithmic number of iterations.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, mappings = scratch.store(edges.selectExpr("bigint(a)", "bigint(b)")), []
        while (edge_count := edges.count()) or not mappings:
            batched = edges.coalesce(edge_count // EDGES_PER_BATCH + 1)
            mappings.append(
                scratch.store(_choose_representatives(batched, seed=len(mappings)))
            )
            if edge_count < EDGES_PER_BATCH:
                break
            relabeled = relabel_nodes(edges, mappings[-1], "a", "b").filter("a != b")
            contracted = relabeled.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
            edges = scratch.store(contracted, edges)
        components = mappings.pop()
        for mapping in reversed(mappings):
            components = relabel_nodes(mapping, components, "component")
        return materialize(components)


def detect_communities(edges: DataFrame, resolution: float = 1) -> DataFrame:
    """Return ``node, community`` for the edges ``a, b, weight`` by greedy modularity maximization.

    At each level, every community merges with the neighbour that gives the largest positive
    modularity gain, if any (Clauset, Newman and Moore, 2004). All merges happen at once, so each
    level shrinks the graph severalfold. Iteration stops when modularity no longer increases. A
    higher ``resolution`` raises the merge threshold and gives smaller communities (Reichardt and
    Bornholdt, 2006). Weights are integers, and a community is identified by one of its nodes.
    """
    with Scratch(edges.sparkSession) as scratch:
        arcs = scratch.store(edges.selectExpr(_SYMMETRIC_EDGES_EXPR, "weight"))
        labels = scratch.store(arcs.selectExpr("node", "node AS community").distinct())
        modularity, total_weight = _compute_modularity(arcs, resolution)
        while total_weight:
            merged = connected_components(
                _find_best_neighbours(arcs, resolution / total_weight)
            )
            grouped_arcs = relabel_nodes(arcs, merged, "node", "other").groupBy(
                "node", "other"
            )
            arcs = scratch.store(
                grouped_arcs.agg(*to_aliased_columns(weight="sum(weight)")), arcs
            )
            previous_modularity, (modularity, _) = modularity, _compute_modularity(
                arcs, resolution
            )
            if modularity <= previous_modularity:
                break
            labels = scratch.store(relabel_nodes(labels, merged, "community"), labels)
        return materialize(labels)


def _compute_modularity(arcs: DataFrame, resolution: float) -> tuple[Fraction, int]:
    """Return the exact modularity with each node as its own community, and the total arc weight."""
    by_node = arcs.groupBy("node").agg(
        *to_aliased_columns(
            inside="sum(IF(node = other, weight, 0))", volume="sum(weight)"
        )
    )
    squares_expr = "sum(CAST(volume AS decimal(19)) * volume)"
    internal, total, sum_squares = by_node.selectExpr(
        "sum(inside)", "sum(volume)", squares_expr
    ).first()
    if not total:
        return Fraction(0), 0
    return (
        Fraction(internal, total) - Fraction(resolution) * int(sum_squares) / total**2,
        total,
    )


def _find_best_neighbours(arcs: DataFrame, null_model_scale: float) -> DataFrame:
    """Pair each node ``a`` with the neighbour ``b`` of largest positive modularity gain, if any."""
    candidates = arcs.filter("node != other")
    for endpoint in ("node", "other"):
        volumes = arcs.groupBy("node").agg(
            *to_aliased_columns(**{f"{endpoint}_volume": "double(sum(weight))"})
        )
        candidates = skew_join(
            candidates, volumes.withColumnRenamed("node", endpoint), endpoint
        )
    return (
        candidates.selectExpr(
            "*", f"weight - node_volume * other_volume * {null_model_scale!r}D AS gain"
        )
        .filter("gain > 0")
        .groupBy(*to_aliased_columns(a="node"))
        .agg(*to_aliased_columns(b="max_by(other, struct(gain, other))"))
    )


def relabel_nodes(rows: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """Replace node ids in ``columns`` with their component ids; unmapped nodes are unchanged."""
    for column in columns:
        renamed = components.selectExpr(f"node AS {column}", "component AS _new")
        joined = skew_join(rows, renamed, column, "left")
        rows = joined.withColumn(column, coalesce("_new", column)).drop("_new")
    return rows


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node that it is connected to within any batch."""
    batch_size = EDGES_PER_BATCH

    def label_batch(batch: pa.Table) -> pa.RecordBatch:
        ids = np.concatenate([batch["a"], batch["b"]])
        ids, first_index, endpoints = np.unique(
            ids, return_index=True, return_inverse=True
        )
        hashes = np.concatenate([batch["a_lot"], batch["b_lot"]])[first_index]
        # Index the nodes in hash order, so the lowest index in a component is its representative.
        hash_order = np.argsort(hashes)
        src, dst = np.split(np.argsort(hash_order)[endpoints], 2)
        parent = np.arange(len(ids))
        while (parent[src] != parent[dst]).any():
            roots = np.stack([parent[src], parent[dst]])
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        root_index = hash_order[parent]
        return pa.record_batch(
            {
                "node": ids[hash_order],
                "leader": ids[root_index],
                "lot": hashes[root_index],
            }
        )

    def label_partition(record_batches):
        buffer, row_count = [], 0
        for record_batch in record_batches:
            buffer.append(record_batch)
            row_count += record_batch.num_rows
            if row_count >= batch_size:
                yield label_batch(pa.Table.from_batches(buffer))
                buffer, row_count = [], 0
        if row_count:
            yield label_batch(pa.Table.from_batches(buffer))

    return (
        edges.selectExpr(
            "*",
            *(f"xxhash64({seed}, {endpoint}) AS {endpoint}_lot" for endpoint in "ab"),
        )
        .mapInArrow(label_partition, "node bigint, leader bigint, lot bigint")
        .groupBy("node")
        .agg(*to_aliased_columns(component="min_by(leader, lot)"))
    )
