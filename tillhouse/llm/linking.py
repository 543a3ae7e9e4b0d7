"""Cluster similar sets from candidate buckets, verifying every edge against the full sets.

Candidate pairs are never shuffled. Buckets with the same minimum document id (the `leader`) are merged into a
candidate group. One task compares its sets and returns only component membership. A group too large for one task is
processed in two passes:

1. Each member is assigned to two random blocks, which connects a near-duplicate cluster of any size with linear work.
2. Members that could still bridge two components are compared in tiles (pairs of blocks), so no connection is missed.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, factorize
from tillhouse.llm.corpus import Columns, map_groups, materialize_and_clean_shuffles
from tillhouse.operators.combine import join_skewed_to_aggregate
from tillhouse.operators.components import connected_components
from tillhouse.storage.workspace import release

BLOCK_ITEMS = 2**18
# Each set counts as at least this many items, which also limits the number of sets per block.
_MIN_ITEMS_PER_SET = 1024


def to_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction so that comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and at most at 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10**6)


def compute_set_digests(sets: RaggedArray) -> list[bytes]:
    """Hash each sorted set so that exact duplicates can be found without comparing items."""
    return [blake2b(items, digest_size=16).digest() for items in sets]


def group_similar(
    profiles: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    threshold: float,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each document's `doc_id`, `size` and `component_id`, the minimum id in its connected component.

    `profiles` is a materialized table of each set's `doc_id`, `size`, `digest` and candidate `buckets`. Two sets are
    connected if they have the same digest, or share a bucket and meet the Jaccard `threshold`. Empty sets never match.
    `load_sets` maps a DataFrame of ids to their `doc_id` and `items`, and only receives ids with a candidate match.
    """
    ratio = to_fraction(threshold)
    non_empty = profiles.where("size > 0")
    duplicates = materialize_and_clean_shuffles(
        _assign_leaders(non_empty.select("digest", "doc_id"), "digest").where(
            "doc_id > leader"
        ),
        "copies",
    )
    distinct_sets = non_empty.join(duplicates, "doc_id", "left_anti")
    postings = distinct_sets.select(
        F.explode("buckets").alias("bucket"), "doc_id", "size"
    )
    candidate_groups = materialize_and_clean_shuffles(
        _assign_leaders(postings, "bucket").distinct(), "circles"
    )
    sets = materialize_and_clean_shuffles(
        load_sets(candidate_groups.select("doc_id").distinct()), "sets"
    )

    block_counts = candidate_groups.groupBy("leader").agg(
        _block_count(F.lit(True), block_items).alias("blocks")
    )
    members = join_skewed_to_aggregate(candidate_groups, block_counts, "leader")
    block_ids = F.array_distinct(
        F.array(*[_assign_block("blocks", seed) for seed in range(2)])
    )
    edges = _find_verified_edges(
        members.withColumn("tile", F.explode(block_ids)), sets, ratio
    )
    components = connected_components(edges)

    multi_block_members = materialize_and_clean_shuffles(
        _with_component_id(members.where("blocks > 1").drop("blocks"), components),
        "crowd",
    )
    if not multi_block_members.isEmpty():
        bridge_candidates = materialize_and_clean_shuffles(
            _find_bridge_candidates(multi_block_members, sets, ratio), "suspects"
        )
        if not bridge_candidates.isEmpty():
            edges = _find_verified_edges(
                _assign_tiles(bridge_candidates, block_items), sets, ratio
            )
            known_edges = components.selectExpr(
                "node AS link", "explode(array(node, component)) AS node"
            )
            components = connected_components(edges.unionByName(known_edges))
        release(bridge_candidates)
    release(candidate_groups, sets, multi_block_members)

    representatives = profiles.select("doc_id", "size").join(
        duplicates, "doc_id", "left"
    )
    representatives = representatives.withColumn(
        "leader", F.coalesce("leader", "doc_id")
    )
    return _with_component_id(representatives, components, "leader").select(
        "doc_id", "size", "component_id"
    )


def union_similar(sets: RaggedArray, ratio: Fraction) -> np.ndarray:
    """Run union-find over the sets in one tile and return the minimum index in each set's component.

    Sets are compared as bitmasks of the items that occur more than once. Pairs already in one component are skipped.
    """
    codes, _ = factorize(sets.values)
    is_shared = np.bincount(codes) > 1
    shared = RaggedArray((np.cumsum(is_shared) - 1)[codes], sets.bounds).where(
        is_shared[codes]
    )
    masks = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    bits = np.uint64(1) << (shared.values % 64).astype(np.uint64)
    np.add.at(
        masks.reshape(-1), shared.owners * masks.shape[1] + shared.values // 64, bits
    )

    def filter_by_jaccard(
        row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = sets.sizes[row] + sets.sizes[candidates] - overlaps
        return candidates[ratio.denominator * overlaps >= ratio.numerator * union_sizes]

    roots = np.arange(len(sets))
    for row in range(len(sets) - 1):
        candidates = row + 1 + np.flatnonzero(roots[row + 1 :] != roots[row])
        candidates = filter_by_jaccard(
            row, candidates, np.minimum(shared.sizes[row], shared.sizes[candidates])
        )
        if len(candidates):
            matches = filter_by_jaccard(
                row,
                candidates,
                np.bitwise_count(masks[candidates] & masks[row]).sum(
                    axis=1, dtype=np.int64
                ),
            )
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return roots


def _assign_leaders(df: DataFrame, key: str) -> DataFrame:
    """Replace `key` with `leader`, its minimum `doc_id`, and drop keys that occur in only one document."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return join_skewed_to_aggregate(
        df, id_ranges.where("leader < last").drop("last"), key
    ).drop(key)


def _block_count(condition: Column, block_items: int) -> Column:
    return F.ceil(
        F.sum(
            F.when(condition, F.greatest("size", F.lit(_MIN_ITEMS_PER_SET))).otherwise(
                0
            )
        )
        / block_items
    )


def _assign_block(block_count_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", "leader", F.lit(seed)), F.col(block_count_col))


def _with_component_id(
    df: DataFrame, components: DataFrame, key: str = "doc_id"
) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", key), key, "left")
    return joined.withColumn("component_id", F.coalesce("component", key)).drop(
        "component"
    )


def _find_verified_edges(
    tile_members: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    tiles = (
        tile_members.select("leader", "tile", "doc_id")
        .join(sets, "doc_id")
        .groupBy("leader", "tile")
    )
    return map_groups(
        tiles, partial(_find_tile_edges, ratio=ratio), "link long, node long"
    )


def _find_tile_edges(tile: pa.Table, ratio: Fraction) -> Columns:
    ids = tile["doc_id"].to_numpy()
    roots = union_similar(RaggedArray.from_arrow(tile["items"]), ratio)
    has_match = np.bincount(roots)[roots] > 1
    return ids[roots][has_match], ids[has_match]


def _find_bridge_candidates(
    members: DataFrame, sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return members of multi-component candidate groups that share enough items with other components to match.

    This prunes documents that only share boilerplate, such as a banner or footer, however many there are.
    """
    spans_components = (F.min("component_id") < F.max("component_id")).alias("divided")
    members = join_skewed_to_aggregate(
        members,
        members.groupBy("leader")
        .agg(spans_components)
        .where("divided")
        .select("leader"),
        "leader",
    )
    items = (
        members.select("doc_id", "size", "component_id").distinct().join(sets, "doc_id")
    )
    items = items.select(
        "doc_id", "size", "component_id", F.explode("items").alias("item")
    )
    shared_items = join_skewed_to_aggregate(
        items, items.groupBy("item").agg(spans_components).where("divided"), "item"
    )
    meets_threshold = (
        F.col("count") * ratio.denominator >= F.col("size") * ratio.numerator
    )
    return members.join(
        shared_items.groupBy("doc_id", "size").count().where(meets_threshold),
        "doc_id",
        "left_semi",
    )


def _assign_tiles(members: DataFrame, block_items: int) -> DataFrame:
    """Assign tiles so that every pair in a candidate group shares one, except pairs within its largest component."""
    component_sizes = members.groupBy("leader", "component_id").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest")
    )
    members = join_skewed_to_aggregate(members, largest, "leader").withColumn(
        "outside", F.col("component_id") != F.col("largest")
    )
    outside_largest = F.col("outside")
    block_counts = members.groupBy("leader").agg(
        _block_count(outside_largest, block_items).alias("outer_blocks"),
        _block_count(~outside_largest, block_items).alias("inner_blocks"),
    )
    block_id = F.when(outside_largest, _assign_block("outer_blocks")).otherwise(
        F.col("outer_blocks") + _assign_block("inner_blocks")
    )
    num_paired_blocks = F.col("outer_blocks") + F.when(
        outside_largest, F.col("inner_blocks")
    ).otherwise(0)
    return (
        join_skewed_to_aggregate(
            members, block_counts.where("outer_blocks > 0"), "leader"
        )
        .select(
            "leader",
            "doc_id",
            block_id.alias("own"),
            F.explode(F.sequence(F.lit(0), num_paired_blocks - 1)).alias("other"),
        )
        .withColumn(
            "tile",
            F.shiftleft(F.least("own", "other"), 32) + F.greatest("own", "other"),
        )
    )
