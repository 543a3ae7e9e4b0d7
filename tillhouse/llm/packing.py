"""Hierarchical multi-length packing of tokenized documents into training sequences (based on Yao et al., 2025).

Documents are hash-partitioned by id into pools of bounded size, which also mixes the sources. Within each pool:

1. Each document is assigned to the smallest context size (tier) that fits. Longer ones are split at the largest size.
2. From the largest tier down, pieces are packed first-fit decreasing, and gaps are filled from smaller tiers.
3. If nothing fits a gap, it is filled with a prefix of the shortest remaining piece. Only the last sequence is padded.
4. Sequences in one tier with similar attention cost form a step, and are balanced across ranks to avoid stragglers.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    Columns,
    group_by_shard,
    map_groups,
    split_batches,
    shard_count,
    hash_shard,
    prepare_texts,
)
from tillhouse.llm.tokens import Encoder

CONTEXT_SIZES = (512, 1024, 2048)
POOL_BYTES = 2**23

_IDS_PER_POOL = 2**32
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, context_size long, step_id long, rank int"
)


class Piece(NamedTuple):
    """A slice of `length` tokens at offset `start` of the document at index `row` in its pool."""

    length: int
    row: int
    start: int


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    context_sizes: Sequence[int] = CONTEXT_SIZES,
    ranks: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    Each row has the piece's `doc_id`, `start`, `length`, the document's `doc_tokens` and the token `ids` as
    little-endian 32-bit integers. The piece is placed at `offset` in `sequence_id`, which has a `context_size` and is
    assigned to `rank` in `step_id`. The result is independent of input partitioning, and ties are broken by id. A null
    or empty text encodes to just the end-of-text token. Rows with a null id are dropped, rows are deduplicated by id,
    and other columns are ignored.
    """
    if min(context_sizes, default=0) < 1 or ranks < 1:
        raise ValueError("Packing needs positive context sizes and at least one rank")
    texts = prepare_texts(docs)
    num_pools = shard_count(texts, pool_bytes)
    pools = group_by_shard(
        texts.select("*", hash_shard("doc_id", num_pools)), num_pools
    )
    pack = partial(
        _pack_pool, encoder=encoder, sizes=sorted(set(context_sizes)), ranks=ranks
    )
    return map_groups(pools, pack, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with `ids` padded to its context size and its pieces' `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    group_keys = ["sequence_id", "context_size", "step_id", "rank"]
    sequences = pieces.groupBy(*group_keys).agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    pad_length = (F.col("context_size") - F.col("n_tokens")).cast("int")
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return sequences.select(
        *group_keys,
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.concat(
            F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
            padding,
        ).alias("ids"),
    )


def pack_tiers(
    doc_lengths: Sequence[int], sizes: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences, keyed by context size. `sizes` must be ascending."""
    tiers: dict[int, list[Piece]] = {size: [] for size in sizes}

    def add_to_tier(piece: Piece) -> None:
        insort(tiers[sizes[bisect_left(sizes, piece.length)]], piece)

    def fill_sequence(capacity: int) -> Iterator[Piece]:
        for pending in reversed(tiers.values()):
            while num_fitting := bisect_right(
                pending, capacity, key=attrgetter("length")
            ):
                piece = pending.pop(num_fitting - 1)
                capacity -= piece.length
                yield piece
        if capacity and (pending := next(filter(None, tiers.values()), None)):
            piece = pending.pop(0)
            add_to_tier(
                Piece(piece.length - capacity, piece.row, piece.start + capacity)
            )
            yield piece._replace(length=capacity)

    for row, length in enumerate(doc_lengths):
        for start in range(0, length, sizes[-1]):
            add_to_tier(Piece(min(length - start, sizes[-1]), row, start))

    sequences: dict[int, list[list[Piece]]] = {size: [] for size in sizes}
    for size in reversed(sizes):
        while tiers[size]:
            sequences[size].append(list(fill_sequence(size)))
    return sequences


def balance_steps(
    sequences: list[list[Piece]], ranks: int, per_rank: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Group sequences of similar attention cost into steps, assigning the costliest first to the least-loaded rank."""

    def attention_cost(sequence: list[Piece]) -> int:
        return sum(piece.length**2 for piece in sequence)

    sorted_by_cost = sorted(sequences, key=attention_cost, reverse=True)
    for start in range(0, len(sorted_by_cost), ranks * per_rank):
        loads, free_slots, step = [0] * ranks, [per_rank] * ranks, []
        for sequence in sorted_by_cost[start : start + ranks * per_rank]:
            rank = min(
                (rank for rank in range(ranks) if free_slots[rank]),
                key=loads.__getitem__,
            )
            loads[rank] += attention_cost(sequence)
            free_slots[rank] -= 1
            step.append((rank, sequence))
        yield step


def _pack_pool(
    pool: pa.Table, encoder: Encoder, sizes: list[int], ranks: int
) -> Columns:
    pool = pool.sort_by("doc_id")
    doc_ids = pool["doc_id"].to_pylist()
    tokenized_docs = [
        ids.astype("<u4")
        for batch in split_batches(pool.to_batches())
        for ids in encoder.encode(batch["text"])
    ]

    rows = []
    sequence_id = step_id = pool["shard"][0].as_py() * _IDS_PER_POOL
    for size, sequences in pack_tiers(
        [len(ids) for ids in tokenized_docs], sizes
    ).items():
        for step in balance_steps(sequences, ranks, sizes[-1] // size):
            for rank, sequence in step:
                offsets = np.cumsum(
                    [0, *(piece.length for piece in sequence[:-1])]
                ).tolist()
                for (length, row, start), offset in zip(sequence, offsets, strict=True):
                    ids = tokenized_docs[row]
                    piece = (
                        doc_ids[row],
                        start,
                        length,
                        len(ids),
                        ids[start : start + length].tobytes(),
                    )
                    rows.append((*piece, sequence_id, offset, size, step_id, rank))
                sequence_id += 1
            step_id += 1
    return [list(column) for column in zip(*rows, strict=True)]
