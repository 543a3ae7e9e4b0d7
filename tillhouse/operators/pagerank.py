"""Weighted PageRank of items, where the edge weight between two items is the number of baskets they share."""

import math
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.baskets import TILE_SIZE, Cooccurrence, compute_cooccurrence
from tillhouse.operators.combine import union_all
from tillhouse.storage.workspace import advance, materialize

_MAX_GIANTS = 8
_STEPS_PER_CHECKPOINT = 8


def pagerank(
    basket_items: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each `item` with its degree (`neighbours`) and PageRank `score`. Scores sum to 1.

    Iterates over distinct item pairs, not baskets, until the relative change of every score is within `tolerance`.
    A giant basket is modelled as one hub node that redistributes rank among its items, avoiding pairwise expansion.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"Damping must be at least 0 and below 1, not {damping}")
    graph = compute_cooccurrence(basket_items, _MAX_GIANTS, tile_size=tile_size)
    edges = materialize(graph.pairs, "pairs").select(
        "shared",
        F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
            "item", "target"
        ),
    )
    nodes = materialize(_build_nodes(graph, edges), "nodes")
    hubs = (
        _get_hub_members(nodes, len(graph.giant_sizes)) if graph.giant_sizes else None
    )
    transitions = materialize(_build_transitions(nodes, edges, hubs), "routes")

    # Ranks solve rank = 1 + damping * inflow. Teleportation from dangling nodes only scales that solution.
    initial_rank = F.when(F.col("neighbours") > 0, 1 / (1 - damping)).otherwise(1.0)
    ranks = nodes.select(
        "item", initial_rank.alias("rank"), initial_rank.alias("previous")
    )
    step_weights = _chebyshev_weights(damping)
    max_change = math.inf
    while max_change > tolerance:
        previous_ranks = ranks
        # Iterations within one query plan reuse a single shuffle of the transitions.
        for weight in islice(step_weights, _STEPS_PER_CHECKPOINT):
            ranks = _update_ranks(ranks, transitions, hubs, damping, weight)
        ranks = advance(previous_ranks, ranks, "ranks")
        max_change = (
            ranks.agg(F.expr("max(abs(rank - previous) / greatest(rank, 1))")).first()[
                0
            ]
            or 0.0
        )
    score = F.col("rank") / ranks.agg(F.sum("rank")).first()[0]
    return nodes.join(ranks, "item").select("item", "neighbours", score.alias("score"))


def _giant_membership_flag(hub: int | Column) -> Column:
    return F.bit_get("giants", F.lit(hub)).cast("bigint")


def _build_nodes(graph: Cooccurrence, edges: DataFrame) -> DataFrame:
    """Return each item with its `giants` bitmask, degree (`neighbours`) and total edge weight (`strength`)."""
    masks = graph.items.select("item", "giants")
    shares_no_giant = F.col("giants").bitwiseAND(F.col("target_giants")) == 0
    nodes = (
        masks.join(
            edges.join(masks.toDF("target", "target_giants"), "target"), "item", "left"
        )
        .groupBy("item", "giants")
        .agg(
            F.count_if(shares_no_giant).alias("neighbours"),
            F.coalesce(F.sum("shared"), F.lit(0)).alias("strength"),
        )
    )
    if not graph.giant_sizes:
        return nodes
    item_counts_by_mask = dict(masks.groupBy("giants").count().collect())
    reachable_counts = [
        sum(
            count
            for other_mask, count in item_counts_by_mask.items()
            if other_mask & mask
        )
        for mask in range(1 << len(graph.giant_sizes))
    ]
    giant_neighbours = F.greatest(
        F.lit(reachable_counts)[F.col("giants")] - 1, F.lit(0)
    )
    giant_weight = sum(
        _giant_membership_flag(hub) * (size - 1)
        for hub, size in enumerate(graph.giant_sizes)
    )
    return nodes.withColumns(
        {
            "neighbours": F.col("neighbours") + giant_neighbours,
            "strength": F.col("strength") + giant_weight,
        }
    )


def _get_hub_members(nodes: DataFrame, hub_count: int) -> DataFrame:
    hub = F.explode(
        F.filter(
            F.sequence(F.lit(0), F.lit(hub_count - 1)),
            lambda hub: _giant_membership_flag(hub) == 1,
        )
    )
    return nodes.select("item", "strength", hub.alias("hub"))


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, hubs: DataFrame | None
) -> DataFrame:
    """Return the `share` of each item's rank that flows to a `target` item or a `hub`.

    Every item also has a self-loop, which preserves its state across an iteration and cancels out the part of its
    own contribution that returns through its hubs.
    """
    strength = F.col("strength")
    self_loop_share = -F.bit_count("giants") / F.greatest(strength, F.lit(1))
    transitions = [
        nodes.select(
            "item", F.col("item").alias("target"), self_loop_share.alias("share")
        ),
        edges.join(nodes, "item").select(
            "item", "target", (F.col("shared") / strength).alias("share")
        ),
    ]
    if hubs is not None:
        transitions.append(hubs.select("item", "hub", (1 / strength).alias("share")))
    return union_all(transitions)


def _update_ranks(
    ranks: DataFrame,
    transitions: DataFrame,
    hubs: DataFrame | None,
    damping: float,
    weight: float,
) -> DataFrame:
    contributions = transitions.join(ranks, "item").groupBy(
        "target", *([] if hubs is None else ["hub"])
    )
    inflows = contributions.agg(
        F.expr("sum(share * rank) AS inflow"),
        F.expr("max(if(item = target, rank, NULL)) AS own_rank"),
        F.expr("max(if(item = target, previous, NULL)) AS own_previous"),
    )
    if hubs is not None:
        inflows = (
            inflows.join(hubs, "hub", "left")
            .groupBy(F.coalesce("target", "item").alias("target"))
            .agg(
                *[
                    F.sum(column).alias(column)
                    for column in ("inflow", "own_rank", "own_previous")
                ]
            )
        )
    rank_expr = (
        f"{weight!r}D * (1 + {damping!r}D * inflow - own_previous) + own_previous"
    )
    return inflows.selectExpr(
        "target AS item", f"{rank_expr} AS rank", "own_rank AS previous"
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield step weights that converge in under a third of the steps of power iteration, given symmetric edge weights."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
