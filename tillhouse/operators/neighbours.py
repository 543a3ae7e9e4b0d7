"""Approximate nearest neighbours by cosine similarity, using random hyperplane LSH (Charikar, 2002).

Sorting vectors by signature places similar ones close together. Each block of consecutive vectors is searched by
brute force, and additional random orderings recover neighbours that fell into different blocks. Block size is fixed
regardless of how the vectors cluster, so the work per ordering is linear and free of skew.
"""

import sys
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ranking import get_top_k
from tillhouse.storage.workspace import advance, materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIGNATURE_BITS = 62
_BLOCKS_PER_TASK = 16

# Stop once a new ordering improves less than this fraction of the matches by more than half the tolerance.
_CONVERGENCE_THRESHOLD = 0.002


def find_nearest_neighbours(
    entries: DataFrame, k: int, tolerance: float = 0.02, block_size: int = 1024
) -> DataFrame:
    """Return `k` approximate nearest neighbours per `id`, with `rank`, `neighbour` and exact cosine `similarity`.

    Nearly all similarities are within `tolerance` of the optimum. `entries` holds sparse vectors as rows of `id`,
    a string `dimension` and a positive `weight`. Identical vectors are deduplicated before the search.
    """
    if block_size <= k:
        raise ValueError(
            f"A block of {block_size} vectors cannot supply {k} neighbours"
        )
    vector = F.sort_array(
        F.collect_list(
            F.struct("dimension", F.col("weight").cast("double").alias("weight"))
        )
    )
    id_vectors = materialize(
        entries.groupBy("id").agg(vector.alias("vector")), "vectors"
    )

    # Each id matches itself, so keep k + 1 candidates and drop the self-match at the end.
    representatives = get_top_k(id_vectors, ["vector"], ["id"], k + 1)
    vectors = representatives.groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    vectors = materialize(vectors, "distinct-vectors")
    best_matches = vectors.join(
        _find_best_matches(vectors, k + 1, tolerance, block_size),
        F.col("ids")[0] == F.col("first_id"),
    )

    neighbours = F.slice(
        F.filter("matches", lambda match: match["neighbour"] != F.col("id")), 1, k
    )
    return (
        id_vectors.join(best_matches, "vector")
        .select("id", F.posexplode(neighbours).alias("position", "match"))
        .select(
            "id",
            (F.col("position") + 1).alias("rank"),
            "match.neighbour",
            "match.similarity",
        )
    )


def _find_best_matches(
    vectors: DataFrame, wanted: int, tolerance: float, block_size: int
) -> DataFrame:
    """Return each vector's `matches` by descending similarity, keyed by its lowest id (`first_id`)."""
    vector_count = vectors.count()
    search = partial(_search_blocks, wanted=wanted, block_size=block_size)

    def find_candidates(order: int) -> DataFrame:
        return (
            vectors.mapInArrow(
                partial(_add_lsh_signatures, order=order),
                f"{vectors.schema.toDDL()}, signature bigint",
            )
            .repartitionByRange(
                max(1, vector_count // (block_size * _BLOCKS_PER_TASK)),
                "signature",
                "ids",
            )
            .sortWithinPartitions("signature", "ids")
            .mapInArrow(
                search,
                "first_id bigint, neighbour array<bigint>, similarity array<double>",
            )
            .select(
                "first_id",
                F.sort_array(F.arrays_zip("similarity", "neighbour"), asc=False).alias(
                    "matches"
                ),
            )
        )

    new_matches = F.filter(
        "found",
        lambda match: ~F.array_contains("matches.neighbour", match["neighbour"]),
    )
    merged = F.slice(
        F.sort_array(F.concat("matches", new_matches), asc=False), 1, wanted
    )
    gains = F.zip_with(
        merged,
        "matches",
        lambda current, previous: current["similarity"] - previous["similarity"],
    )
    improved_fraction = (
        F.size(F.filter(gains, lambda gain: gain > tolerance / 2)) / wanted
    )

    best, order, has_converged = find_candidates(0), 0, vector_count < 2 * block_size
    while not has_converged:
        order += 1
        joined = best.join(find_candidates(order).toDF("first_id", "found"), "first_id")
        best = advance(
            best,
            joined.select(
                "first_id", merged.alias("matches"), improved_fraction.alias("improved")
            ),
            "matches",
        )
        has_converged = best.agg(F.avg("improved")).first()[0] < _CONVERGENCE_THRESHOLD
    return best


def _to_dense_unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, list[str]]:
    """Return sparse vectors as a dense L2-normalised matrix over the dimensions present, plus the dimension names."""
    entries = vectors.flatten()
    dimensions = entries.field("dimension").dictionary_encode()
    matrix = np.zeros((len(vectors), len(dimensions.dictionary)))
    matrix[
        pc.list_parent_indices(vectors).to_numpy(), dimensions.indices.to_numpy()
    ] = entries.field("weight").to_numpy()
    return (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True),
        dimensions.dictionary.to_pylist(),
    )


def _add_lsh_signatures(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Add a `signature` with one bit per random hyperplane. Coordinates are seeded by `order` and dimension name."""
    for batch in batches:
        matrix, dimensions = _to_dense_unit_vectors(batch["vector"])
        seeds = ([order, zlib.crc32(name.encode())] for name in dimensions)
        planes = np.array(
            [
                np.random.default_rng(seed).standard_normal(_SIGNATURE_BITS)
                for seed in seeds
            ]
        )
        yield batch.append_column(
            "signature",
            pa.array((matrix @ planes > 0) @ (1 << np.arange(_SIGNATURE_BITS))),
        )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], wanted: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Find the `wanted` most similar ids for each vector within its block."""
    for block in _iter_blocks(batches, block_size):
        matrix, _ = _to_dense_unit_vectors(block["vector"])
        ids = block["ids"].flatten().to_numpy()
        similarity = matrix @ matrix[pc.list_parent_indices(block["ids"]).to_numpy()].T
        match_count = min(wanted, len(ids))
        top_indices = np.argpartition(similarity, -match_count, axis=1)[
            :, -match_count:
        ]
        cosines = np.take_along_axis(similarity, top_indices, axis=1).clip(max=1)
        offsets = pa.array(np.arange(len(matrix) + 1) * match_count, pa.int32())
        yield pa.record_batch(
            {
                "first_id": pc.list_element(block["ids"], 0),
                "neighbour": pa.ListArray.from_arrays(
                    offsets, ids[top_indices].ravel()
                ),
                "similarity": pa.ListArray.from_arrays(offsets, cosines.ravel()),
            }
        )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of `size` rows. The remainder is merged into the last block to avoid an undersized one."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) >= 2 * size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer is not None:
        yield buffer
