"""Selected inversion of a large sparse matrix in coordinate format (`source`, `target`, `value`).

Each iteration eliminates low-degree states in parallel, which preserves sparsity and reduces even long chains in few
iterations. The remaining dense core is inverted in tiles. Eliminated states are then back-substituted in reverse
order using the equations of Takahashi, Fagan and Chin (1973). This is a direct method with no approximation.
"""

import math
from typing import Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.combine import join_skewed_to_aggregate, union_all
from tillhouse.storage.workspace import advance, materialize, release

TILE_STATES = 512

# Eliminating a state creates fill-in between all its neighbours, so only states up to this degree are eliminated.
_MAX_NEIGHBOURS = 16
# Stop when an iteration would eliminate less than this fraction of the remaining states.
_MIN_ELIMINATION_FRACTION = 0.05

# Spark needs this exact form of type hint to detect that a function takes the grouping key.
Key = Tuple[pa.Scalar, ...]
_TILE_SCHEMA = "tile_row int, tile_column int, cells binary"


def compute_selected_inverse(
    entries: DataFrame, tile_size: int = TILE_STATES
) -> DataFrame:
    """Compute the inverse on the sparsity pattern of the matrix and its transpose, plus any fill-in from elimination.

    Add an explicit zero to request any other position. Duplicate entries are summed. Every state needs a diagonal
    entry, and the matrix must be invertible without row swaps, as a strictly diagonally dominant matrix is.
    """
    transposed_zeros = entries.selectExpr(
        "target AS source", "source AS target", "0 AS value"
    )
    matrix = materialize(_sum_matrices(entries, transposed_zeros), "matrix")
    elimination_steps = []
    while (state_count := matrix.where("source = target").count()) > tile_size:
        pivots = materialize(
            _select_independent_pivots(matrix, seed=len(elimination_steps)), "pivots"
        )
        if pivots.count() < _MIN_ELIMINATION_FRACTION * state_count:
            break
        pivot_paths = materialize(_build_pivot_paths(matrix, pivots), "detours")
        submatrix = matrix
        for endpoint in ("source", "target"):
            submatrix = submatrix.join(
                pivots.select(F.col("state").alias(endpoint)), endpoint, "left_anti"
            )
        schur_updates = pivot_paths.selectExpr(
            "source", "target", "-entering * pivot * leaving AS value"
        )
        matrix = advance(matrix, _sum_matrices(submatrix, schur_updates), "matrix")
        elimination_steps.append((pivots, pivot_paths))

    inverse = (
        _invert_core(matrix, math.ceil(state_count / tile_size))
        if state_count
        else matrix
    )
    for pivots, pivot_paths in reversed(elimination_steps):
        inverse = advance(
            inverse,
            inverse.unionByName(_back_substitute(inverse, pivots, pivot_paths)),
            "inverse",
        )
        release(pivots, pivot_paths)
    return inverse


def _sum_matrices(*matrices: DataFrame) -> DataFrame:
    return (
        union_all(matrices)
        .groupBy("source", "target")
        .agg(F.sum(F.col("value").cast("double")).alias("value"))
    )


def _select_independent_pivots(matrix: DataFrame, seed: int) -> DataFrame:
    """Select an independent set of low-degree states, with each state's diagonal entry as `pivot`."""
    pivot = F.max(F.when(F.col("source") == F.col("target"), F.col("value"))).alias(
        "pivot"
    )
    states = matrix.groupBy("target").agg(pivot, (F.count("*") - 1).alias("neighbours"))
    candidates = states.where(F.col("neighbours") <= _MAX_NEIGHBOURS)
    source_rank, target_rank = (
        F.expr(f"struct(xxhash64({endpoint}, {seed}), {endpoint} AS state)")
        for endpoint in ("source", "target")
    )
    excluded = (
        join_skewed_to_aggregate(matrix, candidates, "target")
        .where(target_rank < source_rank)
        .select("source")
        .distinct()
    )
    return (
        candidates.select("target", "pivot")
        .toDF("state", "pivot")
        .join(excluded.toDF("state"), "state", "left_anti")
    )


def _build_pivot_paths(matrix: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return all two-hop paths from `source` via a pivot `state` to `target`, dividing both entries by the pivot."""
    edges = matrix.where("source != target").select("source", "target", "value")
    paths = pivots.join(edges.toDF("source", "state", "entering"), "state")
    paths = paths.join(edges.toDF("state", "target", "leaving"), "state")
    return paths.withColumns(
        {name: F.col(name) / F.col("pivot") for name in ("entering", "leaving")}
    )


def _back_substitute(
    inverse: DataFrame, pivots: DataFrame, pivot_paths: DataFrame
) -> DataFrame:
    """Compute inverse entries in the rows and columns of eliminated states from the entries among their neighbours."""
    transposed_inverse = inverse.select("target", "source", "value").toDF(
        "source", "target", "back"
    )
    terms = pivot_paths.join(transposed_inverse, ["source", "target"]).selectExpr(
        "stack(3, state, source, -leaving * back, target, state, -back * entering, "
        "state, state, leaving * back * entering) AS (source, target, value)"
    )
    return _sum_matrices(
        terms,
        pivots.selectExpr("state AS source", "state AS target", "1 / pivot AS value"),
    )


def _invert_core(matrix: DataFrame, grid_size: int) -> DataFrame:
    """Invert the core by block Gauss-Jordan elimination on a square grid of tiles, with one shuffle per pivot tile."""
    tile_index = F.pmod(F.xxhash64("source"), F.lit(grid_size)).cast("int")
    offset = F.row_number().over(Window.partitionBy(tile_index).orderBy("source")) - 1
    positions = matrix.where("source = target").select(
        "source", tile_index, offset.alias("place")
    )
    tile_width = positions.agg(F.max("place")).first()[0] + 1
    tile_entries = matrix.join(positions.toDF("source", "tile_row", "row"), "source")
    tile_entries = tile_entries.join(
        positions.toDF("target", "tile_column", "column"), "target"
    ).groupBy("tile_row", "tile_column")

    def build_tile(key: Key, entries: pa.Table, _: pa.Table) -> pa.Table:
        cells = np.eye(tile_width) * (key[0] == key[1])
        cells[entries["row"].to_numpy(), entries["column"].to_numpy()] = entries[
            "value"
        ].to_numpy()
        return _serialize_tile(key, cells)

    def extract_entries(entries: pa.Table, tile: pa.Table) -> pa.Table:
        values = _deserialize_tile(tile["cells"][0])[
            entries["row"].to_numpy(), entries["column"].to_numpy()
        ]
        return entries.select(["source", "target"]).append_column(
            "value", pa.array(values)
        )

    grid = matrix.sparkSession.range(grid_size**2).selectExpr(
        f"int(id DIV {grid_size})", f"int(id % {grid_size})"
    )
    tiles = tile_entries.cogroup(grid.toDF("i", "j").groupBy("i", "j")).applyInArrow(
        build_tile, _TILE_SCHEMA
    )
    for step in range(grid_size):
        # Replicate pivot-row tiles down their columns and pivot-column tiles across their rows, where they are needed.
        replicated = tiles.withColumn("step", F.lit(step))
        for axis in ("row", "column"):
            destinations = F.expr(
                f"IF(tile_{axis} = {step}, sequence(0, {grid_size - 1}), array(tile_{axis}))"
            )
            replicated = replicated.withColumn(f"to_{axis}", F.explode(destinations))
        updated_tiles = replicated.groupBy("to_row", "to_column").applyInArrow(
            _eliminate_tile, _TILE_SCHEMA
        )
        tiles = advance(tiles, updated_tiles, "tiles")

    schema = matrix.select("source", "target", "value").schema.toNullable()
    inverse = tile_entries.cogroup(
        tiles.groupBy("tile_row", "tile_column")
    ).applyInArrow(extract_entries, schema)
    inverse = advance(matrix, inverse, "inverse")
    release(tiles)
    return inverse


def _eliminate_tile(key: Key, received: pa.Table) -> pa.Table:
    coordinates = zip(
        received["tile_row"].to_pylist(),
        received["tile_column"].to_pylist(),
        strict=True,
    )
    tiles = dict(
        zip(coordinates, map(_deserialize_tile, received["cells"]), strict=True)
    )
    row, column, step = (scalar.as_py() for scalar in (*key, received["step"][0]))
    pivot = tiles[step, step]
    scaled = (
        np.linalg.inv(pivot)
        if column == step
        else np.linalg.solve(pivot, tiles[step, column])
    )
    if row == step:
        return _serialize_tile(key, scaled)
    return _serialize_tile(
        key, (0 if column == step else tiles[row, column]) - tiles[row, step] @ scaled
    )


def _serialize_tile(key: Key, cells: np.ndarray) -> pa.Table:
    return pa.table(
        {"tile_row": [key[0]], "tile_column": [key[1]], "cells": [cells.tobytes()]}
    )


def _deserialize_tile(stored: pa.Scalar) -> np.ndarray:
    values = np.frombuffer(stored.as_py())
    return values.reshape(math.isqrt(len(values)), -1)
