"""Check the CDC, ranking, graph, market basket and nearest-neighbour operators against brute-force results."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, query
from tillhouse.analytics.jobs import product_copurchase_rank
from tillhouse.operators.baskets import (
    find_associated_pairs,
    compute_cooccurrence,
    frequent_sets,
)
from tillhouse.operators.changes import (
    apply_changes,
    diff_snapshots,
    get_latest_records,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.neighbours import find_nearest_neighbours
from tillhouse.operators.pagerank import pagerank
from tillhouse.operators.ranking import with_quantile_scores
from tillhouse.session import create_local_df


def random_baskets(seed):
    """Generate small baskets with duplicate items, 12 larger baskets, an isolated item and a disconnected chain."""
    rng = Random(seed)
    small_baskets = [
        rng.choices(range(-2, 25), k=rng.randint(1, 4)) for _ in range(120)
    ]
    return [
        *small_baskets,
        *(rng.sample(range(40), rng.randint(7, 14)) for _ in range(12)),
        [90],
        [91, 92],
        [92, 93],
    ]


def create_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_local_df(spark, rows, "basket bigint, item bigint")


def test_get_latest_records_returns_entire_latest_row_per_key(spark):
    df = create_local_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (1, None, "undated"), (2, 5, "a"), (2, 5, "b")],
        "k int, v int, x string",
    )
    assert_rows_equal(get_latest_records(df, ["k"], ["v"]), [(1, 2, None), (2, 5, "b")])


def test_apply_changes_inserts_updates_deletes_and_restores_rows(spark):
    snapshot_df = create_local_df(
        spark,
        [(1, "kept"), (2, "old"), (3, "doomed"), (4, "old")],
        "id int, state string",
    )
    change_rows = [
        (2, "new", 9, False),
        (2, "late", 1, False),
        (3, "", 2, True),
        (4, "", 3, True),
        (4, "back", 4, False),
        (5, "added", 5, False),
    ]
    changes_df = create_local_df(
        spark,
        change_rows * 2,
        "id int, state string, update_id int, is_deleted boolean",
    )
    assert_rows_equal(
        apply_changes(snapshot_df, changes_df, "id"),
        [(1, "kept"), (2, "new"), (4, "back"), (5, "added")],
    )


def test_diff_snapshots_distinguishes_null_values_from_missing_rows(spark):
    schema = "id int, b string, a string"
    old_df = create_local_df(
        spark, [(1, None, "x"), (2, None, "x"), (3, None, None)], schema
    )
    new_df = create_local_df(
        spark, [(1, None, "x"), (2, "y", None), (4, None, None)], schema
    )
    changes_df = diff_snapshots(old_df, new_df, "id", ["b", "a"]).drop("old", "new")
    assert_rows_equal(
        changes_df, [(2, "changed", "a,b"), (3, "deleted", None), (4, "inserted", None)]
    )


@pytest.mark.parametrize("levels", [5, 100])
def test_quantile_scores_are_exact_with_ties_and_negatives(spark, levels):
    rng = Random(3)
    values = [
        Decimal(rng.choice([0, rng.randint(-300, 300), 10**17 + rng.randint(0, 40)]))
        / 100
        for _ in range(500)
    ]
    scored_df = with_quantile_scores(
        create_local_df(spark, zip(values), "value decimal(20,2)"),
        {"score": F.col("value")},
        levels,
    )
    assert_rows_equal(
        scored_df,
        [
            (value, 1 + levels * sum(other < value for other in values) // len(values))
            for value in values
        ],
    )


def test_connected_components_span_long_chains_and_large_groups(spark):
    chain = Random(4).sample(range(-50, 250), 300)
    groups = [
        *pairwise(chain),
        range(1000, 1400),
        (1399, 999),
        (2000, 2000),
        (3001, 3000),
    ]
    links_df = create_local_df(
        spark,
        [(link, node) for link, group in enumerate(groups) for node in group],
        "link int, node bigint",
    )
    expected = [
        *((node, -50) for node in range(-49, 250)),
        *((node, 999) for node in range(1000, 1400)),
        (3001, 3000),
    ]
    assert_rows_equal(connected_components(links_df), expected)


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(3, 256), (3, 4), (1, 4)])
def test_associated_pairs_are_independent_of_tile_size(spark, min_baskets, tile_size):
    baskets = random_baskets(5)
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (
            a,
            b,
            n,
            n / item_counts[a],
            n / item_counts[b],
            n * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    ]
    assert_rows_equal(
        find_associated_pairs(
            create_basket_items_df(spark, baskets), min_baskets, tile_size
        ),
        expected,
    )


def test_oversized_basket_is_not_exploded_into_pairs(spark):
    cooccurrence = compute_cooccurrence(
        create_basket_items_df(spark, [range(50_000), [1, 2], [1, 2]]), max_giants=2
    )
    assert cooccurrence.giant_sizes == [50_000]
    assert_rows_equal(cooccurrence.pairs, [(1, 2, 2)])


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = random_baskets(6) + [[3, 4, 5, 6, 7]] * 3
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 15)
        for itemset in combinations(sorted(set(basket)), size)
    )
    expected = [
        (list(itemset), n, n / len(baskets)) for itemset, n in counts.items() if n >= 3
    ]
    assert_rows_equal(
        frequent_sets(
            create_basket_items_df(spark, baskets), 2, Fraction(3, len(baskets))
        ),
        expected,
    )


def reference_pagerank(baskets):
    """Return each item with its neighbour count and PageRank score, computed by solving the dense linear system."""
    items = sorted({item for basket in baskets for item in basket})
    weights = np.zeros((len(items), len(items)))
    for basket in baskets:
        for a, b in permutations(set(basket), 2):
            weights[items.index(a), items.index(b)] += 1
    transition_weights = np.where(weights.sum(axis=0) > 0, weights, 1)
    teleport_probs = np.full(len(items), 0.15 / len(items))
    scores = np.linalg.solve(
        np.eye(len(items)) - 0.85 * transition_weights / transition_weights.sum(axis=0),
        teleport_probs,
    )
    return zip(items, (weights > 0).sum(axis=0).tolist(), scores.tolist(), strict=True)


def test_pagerank_with_hubs_and_tiles_matches_stationary_distribution(spark):
    baskets = random_baskets(7)
    assert_rows_equal(
        pagerank(create_basket_items_df(spark, baskets), tile_size=5),
        reference_pagerank(baskets),
    )


def test_pagerank_on_sample_data_matches_stationary_distribution(spark, small_dir):
    orders = query(
        small_dir, "SELECT list(product_id) FROM shop_order_items GROUP BY order_id"
    ).fetchall()
    assert_rows_equal(
        product_copurchase_rank(spark, small_dir),
        reference_pagerank([products for (products,) in orders]),
    )


def create_sparse_entries_df(spark, vectors):
    rows = [
        (i, f"d{d}", int(weight))
        for i, vector in enumerate(vectors)
        for d, weight in enumerate(vector)
        if weight
    ]
    return create_local_df(spark, rows, "id bigint, dimension string, weight bigint")


def test_approximate_nearest_neighbours_are_within_tolerance_across_many_blocks(spark):
    rng = np.random.default_rng(8)
    vectors = np.array(
        [
            rng.multinomial(size, rng.dirichlet(np.ones(6)))
            for size in rng.integers(1, 30, 9000)
        ]
    )
    vectors[::3] = vectors[0]
    result_pdf = (
        find_nearest_neighbours(
            create_sparse_entries_df(spark, vectors), 5, block_size=128
        )
        .toPandas()
        .sort_values(["id", "rank"])
    )
    neighbours, similarity = (
        result_pdf[column].to_numpy().reshape(len(vectors), 5)
        for column in ("neighbour", "similarity")
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert all(len({i, *row}) == 6 for i, row in enumerate(neighbours))
    assert similarity == pytest.approx(
        np.einsum("id,ind->in", unit_vectors, unit_vectors[neighbours])
    )
    assert (np.diff(similarity) <= 0).all()
    exact_top_k = np.array(
        [
            np.sort(np.delete(unit_vectors @ vector, i))[:-6:-1]
            for i, vector in enumerate(unit_vectors)
        ]
    )
    assert (similarity >= exact_top_k - 0.02).mean() >= 0.95


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([[1, 0]], []), ([[1, 0], [0, 2]], [(0, 1, 1, 0.0), (1, 1, 0, 0.0)])],
)
def test_nearest_neighbours_returns_all_other_vectors_when_fewer_than_k(
    spark, vectors, expected
):
    assert_rows_equal(
        find_nearest_neighbours(create_sparse_entries_df(spark, vectors), 5), expected
    )
