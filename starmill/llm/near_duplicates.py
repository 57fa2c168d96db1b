"""Near-duplicate detection with bottom-k MinHash sketches (Broder, 1997; Cohen and Kaplan, 2007).

Each document is represented as a set of word shingles, and its sketch holds their ``k`` smallest
hashes under a single hash function. Documents with identical sets are collapsed into one node. Then:

1. Index each node by the rarest values in its sketch. Nodes that share no posting list cannot
   share enough values to be similar, so boilerplate alone does not produce candidates.
2. Compare each member of a posting list only with its leader, the most representative member. This
   connects a group of near duplicates of any size in linear time.
3. In each comparison, estimate the similarity from the sketch of the union of both sets. Verify
   pairs that pass this filter with the exact Jaccard similarity of the full sets.
4. If a posting list still spans several components, apply an exact prefix filter to its members'
   full sets to find pairs that could connect them (Xiao et al., 2008). Verify these in the same
   way until no cross-component candidates remain.

Posting lists are never truncated, and every edge is verified exactly. The sketches miss an edge
with probability at most ``MISS_PROBABILITY``, and never if the union of both sets fits in one sketch.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmill.functions.columns import to_aliased_columns
from starmill.llm.arrays import (
    WHITESPACE,
    TokenizedTexts,
    make_translation_table,
    make_list_array,
    lengths_to_offsets,
    make_struct_array,
    window_hashes,
)
from starmill.llm.documents import (
    DOCUMENT_KEY,
    apply_text_udf,
    make_temp_column_name,
    with_texts,
)
from starmill.operators.clusters import connected_components, relabel_nodes
from starmill.operators.joins import skew_join
from starmill.operators.sets import union_all
from starmill.session import Scratch, materialize

MISS_PROBABILITY = 1e-10

_TRANSLATION_TABLE = make_translation_table(WHITESPACE)
_SUMMARY_SCHEMA = "fingerprint binary, size bigint, sketch array<bigint>"
_FULL_SET_SCHEMA = "values array<bigint>, parity array<bigint>"
_PARITY_WORDS = 8
_GROUPING_COLUMNS = ("value", "size", "remaining")
_CANDIDATE_BUDGET_GROWTH = 16


@dataclass(frozen=True)
class Similarity:
    """Configuration for matching documents whose shingle sets meet a Jaccard ``threshold``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than
    ``shingle_words`` yields one shingle of all its words. Shingles are identified by 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )
        if not self.least_agreement:
            raise ValueError("Sketches this small would miss links at this threshold.")

    @property
    def least_agreement(self) -> int:
        """High-probability lower bound on the values two matching sets share in a full union sketch."""
        k, p = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return sum(probability <= MISS_PROBABILITY for probability in binomial_cdf)

    def sketch(self, sorted_values: str) -> str:
        return f"slice({sorted_values}, 1, {self.sketch_size})"

    def reached_by(self, shared: str, size: str, other_size: str) -> str:
        """Build an exact SQL predicate for whether two sets with ``shared`` values meet the threshold."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return f"{denominator}L * ({shared}) >= {numerator}L * ({size} + {other_size} - ({shared}))"

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        words = TokenizedTexts.split(texts, _TRANSLATION_TABLE)
        word_hashes = words.hashes()
        shingle_length = self.shingle_words
        shingles = window_hashes(word_hashes, shingle_length)
        shingle_sets = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= shingle_length:
                hashes = shingles[start : end - shingle_length + 1]
            else:
                hashes = window_hashes(word_hashes[start:end], max(end - start, 1))
            hashes = np.sort(hashes.view(np.int64))
            shingle_sets.append(
                np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
            )
        return shingle_sets


def find_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row, ignoring other columns.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if it
    equals the row's own id. Text that is null or has no words never matches. Matching uses only the
    text, so sharing an id does not group rows. A null id is used as ``component_id`` only if the
    group has no non-null id.
    """
    return _assign_duplicate_groups(documents, similarity).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, per ``find_duplicate_groups`` group."""
    key_col = make_temp_column_name()
    rank_col = make_temp_column_name()
    canonical_keys = (
        _assign_duplicate_groups(documents, similarity)
        .filter("key = first")
        .selectExpr(f"key AS {key_col}")
    )
    row_number_expr = f"row_number() OVER (PARTITION BY {key_col} ORDER BY {rank_col})"
    return (
        documents.withColumn(rank_col, expr("to_json(struct(* EXCEPT (text)))"))
        .withColumn(key_col, expr(DOCUMENT_KEY))
        .withColumn(rank_col, expr(row_number_expr))
        .filter(f"{rank_col} = 1")
        .join(canonical_keys.distinct(), key_col, "semi")
        .drop(key_col, rank_col)
    )


def _assign_duplicate_groups(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key``, its shingle set ``size``, and its group's smallest key as ``first``."""
    signature = apply_text_udf(
        partial(_compute_signatures, similarity), _SUMMARY_SCHEMA
    )
    keyed_documents = documents.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
    with Scratch(documents.sparkSession) as scratch:
        signatures = scratch.store(
            keyed_documents.select("key", signature.alias("set")).select("key", "set.*")
        )
        nodes = scratch.store(
            signatures.filter("size > 0")
            .groupBy("fingerprint")
            .agg(
                *to_aliased_columns(
                    key="min(key)", copies="count(*)", sketch="first(sketch)"
                )
            )
            .selectExpr("*", "monotonically_increasing_id() AS node")
        )
        components = connected_components(
            _find_verified_edges(scratch, nodes, keyed_documents, similarity)
        )
        duplicate_nodes = (
            nodes.join(components, "node", "left")
            .filter("copies > 1 OR component IS NOT NULL")
            .selectExpr("fingerprint", "key", "ifnull(component, node) AS component")
        )
        canonical_keys = duplicate_nodes.groupBy("component").agg(
            *to_aliased_columns(first="min(key)")
        )
        keys_by_fingerprint = skew_join(
            duplicate_nodes, canonical_keys, "component"
        ).select("fingerprint", "first")
        joined = skew_join(
            signatures.drop("sketch"), keys_by_fingerprint, "fingerprint", "left"
        )
        return materialize(
            joined.selectExpr("key", "size", "ifnull(first, key) AS first")
        )


def _find_verified_edges(
    scratch: Scratch, nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return verified edges ``a, b`` with the same connected components as the full similarity graph."""
    overlaps = _find_prefix_overlaps(scratch, nodes, similarity)
    full_set = apply_text_udf(
        partial(_compute_shingle_sets, similarity), _FULL_SET_SCHEMA
    )
    candidates = with_texts(overlaps, texts).select(
        "node", "leaders", full_set.alias("set")
    )
    shingle_sets = scratch.store(
        candidates.select("node", "leaders", "set.*"), overlaps
    )
    sketches = shingle_sets.selectExpr(
        "node AS a", "leaders", f"{similarity.sketch('values')} AS sketch"
    )

    leader_pairs = sketches.selectExpr("a", "sketch", "explode(leaders) AS leader")
    leader_edges = _verified(
        leader_pairs.selectExpr("*", "leader.node AS b"), shingle_sets, similarity
    )
    # Nodes with the same anchor are connected, since each either is the anchor or has an edge to it.
    anchor_expr = "ifnull(array_max(linked || filter(leaders, one -> one.node = a)).node, a) AS anchor"
    anchors = scratch.store(
        sketches.select("a", "leaders")
        .unionByName(leader_edges.select("a", "leader"), allowMissingColumns=True)
        .groupBy("a")
        .agg(
            *to_aliased_columns(
                leaders="first(leaders, true)", linked="collect_list(leader)"
            )
        )
        .selectExpr(
            "a AS node", anchor_expr, "leaders.node AS leaders", "linked.node AS linked"
        )
    )
    memberships = anchors.selectExpr("node", "anchor", "explode(leaders) AS leader")
    leader_groups = memberships.groupBy("leader").agg(
        *to_aliased_columns(is_divided="min(anchor) != max(anchor)")
    )
    unresolved_nodes = (
        skew_join(memberships, leader_groups.filter("is_divided"), "leader", "semi")
        .groupBy("node")
        .agg(*to_aliased_columns(anchor="first(anchor)"))
    )
    members = scratch.store(
        shingle_sets.drop("leaders").join(unresolved_nodes, "node"), shingle_sets
    )
    cross_component_edges = _find_cross_component_edges(scratch, members, similarity)
    return anchors.selectExpr("node AS a", "explode(linked) AS b").unionByName(
        cross_component_edges
    )


def _find_prefix_overlaps(
    scratch: Scratch, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``node, key`` that shares a posting list, with the ``leaders`` of its shared lists.

    Matching nodes share at least ``min_overlap`` sketch values, so their rarest shared value is
    among each node's ``size - min_overlap + 1`` rarest. A list's leader is the member whose values
    are most frequent on average.
    """
    min_overlap = f"size * {similarity.least_agreement} / {similarity.sketch_size}"
    sketches = nodes.selectExpr("node", "key", "sketch AS values")
    postings = scratch.store(
        _build_postings_by_frequency(
            sketches, f"remaining >= {min_overlap}"
        ).selectExpr("value", "node", "key", "struct(commonness, node) AS standing")
    )
    posting_lists = postings.groupBy("value").agg(
        *to_aliased_columns(leader="max(standing)", members="count(*)")
    )
    postings_by_node = skew_join(
        postings, posting_lists.filter("members > 1"), "value"
    ).groupBy("node", "key")
    return scratch.store(
        postings_by_node.agg(*to_aliased_columns(leaders="collect_set(leader)")),
        postings,
    )


def _find_cross_component_edges(
    scratch: Scratch, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return anchor pairs ``a, b`` that merge the same components as all cross-component edges would.

    One edge is enough to merge two components, so only a random sample of the candidate pairs is
    verified while they exceed a budget, initially the number of postings. Each iteration drops
    pairs whose components have merged and samples a larger fraction of the rest. The final
    iteration verifies all remaining pairs.
    """
    prefix_filter = similarity.reached_by("remaining", "size", "remaining")
    postings = scratch.store(
        _build_postings_by_frequency(members, prefix_filter).drop("commonness")
    )
    sketches = members.selectExpr(
        "node AS a", f"{similarity.sketch('values')} AS sketch"
    )
    candidate_budget = postings.count() + 1
    edge_batches = []
    while True:
        probes = _build_probes(scratch, postings, similarity)
        num_buckets = (
            probes.selectExpr("ifnull(sum(count), 0)").first()[0] // candidate_budget
            + 1
        )
        pairs = skew_join(
            _generate_candidate_pairs(probes, postings, num_buckets, similarity),
            sketches,
            "a",
        )
        edges = _verified(pairs, members, similarity).selectExpr(
            "pieces[0] AS a", "pieces[1] AS b"
        )
        if num_buckets == 1:
            return union_all([*edge_batches, edges])
        edge_batches.append(scratch.store(edges, probes))
        components = connected_components(edge_batches[-1])
        postings = scratch.store(
            relabel_nodes(postings, components, "anchor"), postings
        )
        candidate_budget *= _CANDIDATE_BUDGET_GROWTH


def _build_probes(
    scratch: Scratch, postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair each probing node with every group of ``count`` postings that could contain a match.

    The overlap of two sets is bounded by the smaller ``remaining`` count at their rarest shared
    value, so a set can match sets at least as large only through a short prefix. In each posting
    list, only nodes outside the largest component probe for matches. Postings are grouped by value,
    size and remaining count so that near misses can be pruned in bulk.
    """
    component_sizes = postings.groupBy("value", "anchor").count().groupBy("value")
    largest_components = component_sizes.agg(
        *to_aliased_columns(largest="max(struct(count, anchor)).anchor")
    )
    # Materialize here: Spark cannot split a skewed posting list when two joins on it share a stage.
    probe_nodes = scratch.store(
        skew_join(postings, largest_components, "value")
        .filter("anchor != largest")
        .selectExpr("value", "struct(node, anchor, size, remaining, parity) AS own")
    )
    probes = skew_join(
        probe_nodes, postings.groupBy(*_GROUPING_COLUMNS).count(), "value"
    )
    can_match = similarity.reached_by(
        "least(remaining, own.remaining)", "size", "own.size"
    )
    return scratch.store(probes.filter(can_match), probe_nodes)


def _generate_candidate_pairs(
    probes: DataFrame, postings: DataFrame, num_buckets: int, similarity: Similarity
) -> DataFrame:
    """Return cross-component pairs ``a, b`` in the same hash bucket, with their anchors in ``pieces``.

    Pairs are pruned with a bitmap filter: the Hamming distance between two parity bitmaps is a
    lower bound on the size of the sets' symmetric difference (Sandes et al., 2020).
    """
    pairs = skew_join(
        probes.selectExpr("*", f"pmod(xxhash64(own.node), {num_buckets}) AS share"),
        postings.selectExpr("*", f"pmod(xxhash64(node), {num_buckets}) AS share"),
        [*_GROUPING_COLUMNS, "share"],
    )
    hamming_distance = " + ".join(
        f"bit_count(parity[{n}] ^ own.parity[{n}])" for n in range(_PARITY_WORDS)
    )
    can_match = similarity.reached_by(
        f"(size + own.size - ({hamming_distance})) DIV 2", "size", "own.size"
    )
    endpoint_exprs = "least(node, own.node) AS a", "greatest(node, own.node) AS b"
    anchors_expr = "sort_array(array(anchor, own.anchor)) AS pieces"
    return (
        pairs.filter(f"anchor != own.anchor AND {can_match}")
        .selectExpr(*endpoint_exprs, anchors_expr)
        .distinct()
    )


def _build_postings_by_frequency(nodes: DataFrame, predicate: str) -> DataFrame:
    """Explode ``values`` into postings, keeping those that satisfy ``predicate`` and occur in multiple nodes.

    ``predicate`` is a SQL condition on ``size``, the node's value count, and ``remaining``, the
    number of values from the current one onward in ascending frequency order. ``commonness`` is the
    mean frequency of the node's values, counting unshared values as 0. The node's other columns are
    shuffled in a single header row and attached to its postings only at the end.
    """
    postings = nodes.selectExpr("node", "explode(values) AS value")
    shared_values = (
        postings.groupBy("value")
        .agg(*to_aliased_columns(frequency="count(*)"))
        .filter("frequency > 1")
    )
    header_rows = nodes.selectExpr(
        "node", "struct(size(values) AS size, * EXCEPT (node, values)) AS own"
    )
    frequency_window = (
        "PARTITION BY node ORDER BY frequency DESC NULLS FIRST, value DESC"
    )
    unbounded_window = (
        f"{frequency_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        skew_join(postings, shared_values, "value")
        .unionByName(header_rows, allowMissingColumns=True)
        .selectExpr(
            "node",
            "value",
            f"row_number() OVER ({frequency_window}) - 1 AS remaining",
            f"nth_value(own, 1) OVER ({unbounded_window}) AS own",
            f"sum(frequency) OVER ({unbounded_window}) AS mentions",
        )
        .selectExpr(
            "node", "value", "remaining", "own.*", "mentions / own.size AS commonness"
        )
        .filter(f"value IS NOT NULL AND {predicate}")
    )


def _verified(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs ``a, b`` that meet the Jaccard threshold, given the ``sketch`` of ``a``.

    Similarity is estimated right after joining the set of ``b``, so that set is shuffled onward
    only for pairs that pass the sketch filter.
    """

    def with_shingle_set(df: DataFrame, endpoint: str) -> DataFrame:
        return skew_join(
            df,
            shingle_sets.selectExpr(f"node AS {endpoint}", f"values AS of_{endpoint}"),
            endpoint,
        )

    sketch_b = similarity.sketch("of_b")
    union_sketch = similarity.sketch(f"sort_array(array_union(sketch, {sketch_b}))")
    sketch_overlap = (
        f"size(array_intersect({union_sketch}, array_intersect(sketch, {sketch_b})))"
    )
    candidates = with_shingle_set(pairs.filter("a != b"), "b").filter(
        f"{similarity.sketch_size} * {sketch_overlap} >= {similarity.least_agreement} * size({union_sketch})"
    )
    meets_threshold = similarity.reached_by("shared", "size(of_a)", "size(of_b)")
    jaccard_filter = (
        f"exists(array(size(array_intersect(of_a, of_b))), shared -> {meets_threshold})"
    )
    return (
        with_shingle_set(candidates.drop("sketch"), "a")
        .filter(jaccard_filter)
        .drop("of_a", "of_b")
    )


def _compute_signatures(similarity: Similarity, texts: pa.Array) -> pa.Array:
    shingle_sets = similarity.shingle_sets(texts)
    return make_struct_array(
        fingerprint=pa.array(
            hashlib.blake2b(hashes, digest_size=16).digest() for hashes in shingle_sets
        ),
        size=pa.array(map(len, shingle_sets), pa.int64()),
        sketch=_to_list_array(
            [hashes[: similarity.sketch_size] for hashes in shingle_sets]
        ),
    )


def _compute_shingle_sets(similarity: Similarity, texts: pa.Array) -> pa.Array:
    """Return each text's shingle set and a parity bitmap marking the hash buckets with odd counts."""
    shingle_sets = similarity.shingle_sets(texts)
    num_bits = 64 * _PARITY_WORDS
    bitmaps = (
        np.packbits(np.bincount(hashes % num_bits, minlength=num_bits) % 2)
        for hashes in shingle_sets
    )
    parity_words = [bitmap.view(np.int64) for bitmap in bitmaps]
    return make_struct_array(
        values=_to_list_array(shingle_sets), parity=_to_list_array(parity_words)
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return make_list_array(
        lengths_to_offsets([len(values) for values in arrays]), np.concatenate(arrays)
    )
