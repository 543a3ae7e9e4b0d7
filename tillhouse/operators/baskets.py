"""Market basket analysis. Inputs have `basket` and `item` columns; duplicate items in a basket are counted once."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.combine import broadcast_if_small, union_all
from tillhouse.storage.workspace import advance, materialize

TILE_SIZE = 256


@dataclass(frozen=True)
class Cooccurrence:
    """Item co-occurrence counts, stored separately for regular and oversized baskets.

    `pairs` has `item_a` < `item_b` and `shared`, the number of regular baskets containing both. A few oversized
    baskets are never expanded into pairs. Instead, `items` has each `item`, its `baskets` count and `giants`, a
    bitmask of the oversized baskets containing it. The bitwise AND of two masks gives those containing both items.
    """

    items: DataFrame
    pairs: DataFrame
    basket_count: int
    giant_sizes: list[int]


def compute_cooccurrence(
    df: DataFrame, max_giants: int, min_baskets: int = 1, tile_size: int = TILE_SIZE
) -> Cooccurrence:
    """Count co-occurrences of items that appear in at least `min_baskets` baskets.

    Of the baskets exceeding `tile_size`, the `max_giants` largest are encoded in a bitmask. The rest are split into
    tiles counted in separate tasks. Partial aggregation means each task shuffles only its distinct pairs.
    """
    basket_items = materialize(df.select("basket", "item").distinct(), "basket-members")
    sizes = materialize(
        basket_items.groupBy("basket").agg(F.count("*").alias("size")), "basket-sizes"
    )
    large_baskets = sizes.where(F.col("size") > tile_size)
    oversized = large_baskets.orderBy(F.desc("size"), "basket").take(max_giants)

    mask = F.coalesce(
        *[
            F.when(F.col("basket") == row.basket, 1 << i)
            for i, row in enumerate(oversized)
        ],
        F.lit(0),
    )
    items = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.bit_or(mask).alias("giants")
    )
    items = materialize(items, "items")

    regular_df = basket_items.where(mask == 0)
    if min_baskets > 1:
        regular_df = regular_df.join(
            items.where(F.col("baskets") >= min_baskets), "item", "left_semi"
        )
    tile_counts = broadcast_if_small(
        large_baskets.select("basket", F.ceil(F.col("size") / tile_size).alias("tiles"))
    )
    return Cooccurrence(
        items,
        _count_pairs(regular_df, tile_counts),
        sizes.count(),
        [row["size"] for row in oversized],
    )


def _count_pairs(basket_items: DataFrame, tile_counts: DataFrame) -> DataFrame:
    def group_into_tiles(df: DataFrame) -> DataFrame:
        tile = F.coalesce(F.pmod(F.xxhash64("item"), "tiles"), F.lit(0)).alias("tile")
        return df.groupBy("basket", "tiles", tile).agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )

    intra_tile_pairs = (
        group_into_tiles(basket_items.join(tile_counts, "basket", "left"))
        .select("items", F.posexplode("items").alias("position", "one"))
        .select("one", F.explode(_slice_after("items", "position")).alias("other"))
    )
    tiles = group_into_tiles(basket_items.join(tile_counts, "basket"))
    later_tiles = F.explode(F.sequence(F.col("tile") + 1, F.col("tiles") - 1)).alias(
        "tile"
    )
    cross_tile_pairs = (
        tiles.where("tile + 1 < tiles")
        .select("basket", F.col("items").alias("others"), later_tiles)
        .join(tiles, ["basket", "tile"])
        .select("others", F.explode("items").alias("one"))
        .select("one", F.explode("others").alias("other"))
    )
    pair_key = [
        F.least("one", "other").alias("item_a"),
        F.greatest("one", "other").alias("item_b"),
    ]
    return (
        intra_tile_pairs.union(cross_tile_pairs)
        .groupBy(*pair_key)
        .agg(F.count("*").alias("shared"))
    )


def find_associated_pairs(
    df: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return item pairs that co-occur in at least `min_baskets` baskets, with confidence in both directions and lift.

    A qualifying pair must appear outside the `min_baskets - 1` largest baskets, so those baskets are only needed
    for counting, not for candidate generation.
    """
    counts = compute_cooccurrence(df, min_baskets - 1, min_baskets, tile_size)
    items_a, items_b = (
        counts.items.toDF(*[f"{column}_{side}" for column in counts.items.columns])
        for side in "ab"
    )
    pair_count = F.col("shared") + F.bit_count(
        F.col("giants_a").bitwiseAND(F.col("giants_b"))
    )
    lift = (
        pair_count
        * float(counts.basket_count)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return (
        counts.pairs.where(F.col("shared") >= min_baskets - len(counts.giant_sizes))
        .join(items_a, "item_a")
        .join(items_b, "item_b")
        .where(pair_count >= min_baskets)
        .select(
            "item_a",
            "item_b",
            pair_count.alias("pair_count"),
            (pair_count / F.col("baskets_a")).alias("confidence_a_to_b"),
            (pair_count / F.col("baskets_b")).alias("confidence_b_to_a"),
            lift.alias("lift"),
        )
    )


def frequent_sets(df: DataFrame, min_baskets: int, min_support: Fraction) -> DataFrame:
    """Return all frequent itemsets of two or more items, as sorted `items` with their `basket_count` and `support`.

    Each iteration extends only the frequent itemsets by one item. Infrequent items are pruned first, leaving at most
    (mean basket size / `min_support`) distinct items. Identical baskets are then merged into one weighted row.
    """
    basket_items = materialize(df.select("basket", "item").distinct(), "basket-members")
    basket_count = basket_items.select("basket").distinct().count()
    is_frequent = F.col("weight") >= max(
        min_baskets, math.ceil(basket_count * min_support)
    )

    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("weight"))
        .where(is_frequent)
    )
    baskets = (
        basket_items.join(
            materialize(frequent_items, "common-items"), "item", "left_semi"
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .where(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("weight"))
    )
    prefixes = _extend_itemsets(
        materialize(baskets, "baskets").withColumn("items", F.slice("rest", 1, 0))
    )
    frequent_itemsets = []
    while True:
        candidates = _extend_itemsets(prefixes)
        frequent_itemsets.append(
            materialize(
                _sum_weights(candidates, "items").where(is_frequent), "frequent-sets"
            )
        )
        if frequent_itemsets[-1].isEmpty():
            break
        next_prefixes = candidates.where(F.size("rest") > 0).join(
            frequent_itemsets[-1], "items", "left_semi"
        )
        prefixes = advance(
            prefixes, _sum_weights(next_prefixes, "items", "rest"), "growing-sets"
        )
    return union_all(frequent_itemsets).select(
        "items",
        F.col("weight").alias("basket_count"),
        (F.col("weight") / basket_count).alias("support"),
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by extending `items` with each item in `rest`, the basket's remaining items in sort order."""
    return itemsets.select("*", F.posexplode("rest").alias("position", "item")).select(
        F.array_append("items", F.col("item")).alias("items"),
        _slice_after("rest", "position").alias("rest"),
        "weight",
    )


def _sum_weights(itemsets: DataFrame, *group_columns: str) -> DataFrame:
    return itemsets.groupBy(*group_columns).agg(F.sum("weight").alias("weight"))


def _slice_after(array_column: str, position_column: str) -> Column:
    return F.slice(array_column, F.col(position_column) + 2, F.size(array_column))
