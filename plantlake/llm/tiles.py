"""Verify similarity join candidate pairs against their full n-gram sets, in tasks of bounded size.

Nodes that share MinHash buckets form groups, each identified by its ``leader``. A group is split
into blocks, and a pair of blocks is a *tile*. A tile verifies the pairs whose first shared bucket is in
its group, so every candidate is verified exactly once. It emits per-node link counts and a spanning forest
instead of individual pairs. Nodes in the same ``clique`` are known to be linked and are never compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, greatest, least

from plantlake.llm.batches import map_partitions, slice_batches
from plantlake.llm.components import find_component_roots
from plantlake.llm.minhash import LshSettings

# Sentinel in a node's ``leaders`` for a band in which no other node shares its bucket.
NO_CLIQUE = -1

LINK_SCHEMA = pa.schema([(name, pa.int64()) for name in ("node", "root", "links")])

_TILE_KEYS = ("leader", "first_block", "second_block")
_MEMBER_COLUMNS = ("block", "node", "clique", "copies")

# Batch sizes for counting intersections (in 64-bit words) and for emitting results (in rows).
_WORDS_PER_BATCH = 1 << 20
_ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class BlockSize:
    """Upper bounds on the average node count and total n-gram count per block in a group."""

    nodes: int = 512
    ngrams: int = 500_000

    def blocks(self, n_nodes: Column, n_ngrams: Column) -> Column:
        return least(
            ceil(greatest(n_nodes / self.nodes, n_ngrams / self.ngrams)), n_nodes
        )


class _TileMember(NamedTuple):
    """A node in a tile. ``leaders`` identifies its bucket in each band."""

    tile: tuple[int, int, int]
    block: int
    node: int
    clique: int
    copies: int
    leaders: np.ndarray
    ngrams: np.ndarray


def _candidates(seats: list[_TileMember]) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right member indices of the candidate pairs this tile must verify."""
    leader, first_block, second_block = seats[0].tile
    blocks, cliques = np.array([(member.block, member.clique) for member in seats]).T
    leaders = np.array([member.leaders for member in seats])
    rows = np.flatnonzero(blocks == first_block)
    columns = np.flatnonzero(blocks == second_block)
    matches = (
        leaders[rows, None]
        == np.where(leaders == NO_CLIQUE, NO_CLIQUE - 1, leaders)[None, columns]
    )
    is_candidate = matches.any(axis=2) & np.take_along_axis(
        leaders[rows] == leader, matches.argmax(axis=2), axis=1
    )
    is_candidate &= cliques[rows, None] != cliques[columns]
    row_idx, column_idx = np.nonzero(
        np.triu(is_candidate, 1) if first_block == second_block else is_candidate
    )
    return rows[row_idx], columns[column_idx]


def _compute_jaccard_similarities(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair, using bitsets over the elements found in at least two sets."""
    sizes = np.array([len(elements) for elements in sets])
    _, element_idx, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[element_idx]
    bit = (np.cumsum(counts > 1) - 1)[element_idx[is_shared]]
    bitsets = np.zeros((len(sets), bit.max(initial=0) // 64 + 1), np.uint64)
    set_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    np.add.at(
        bitsets.ravel(),
        set_idx * bitsets.shape[1] + bit // 64,
        np.uint64(1) << (bit % 64).astype(np.uint64),
    )
    intersection_sizes = np.empty(len(left), np.int64)
    batch_size = _WORDS_PER_BATCH // bitsets.shape[1] + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        intersection_sizes[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


def _verify_tile(seats: list[_TileMember], threshold: float) -> list[list[int]]:
    """Return each linked node with its component root within the tile and its number of linked documents."""
    left, right = _candidates(seats)
    if not len(left):
        return []
    is_link = (
        _compute_jaccard_similarities([member.ngrams for member in seats], left, right)
        >= threshold
    )
    left, right = left[is_link], right[is_link]
    nodes, copies = np.array([(member.node, member.copies) for member in seats]).T
    links = (
        np.bincount(left, copies[right], len(seats))
        + np.bincount(right, copies[left], len(seats))
    ).astype(int)
    roots = nodes[find_component_roots(len(seats), left, right)]
    return np.column_stack([nodes, roots, links])[links > 0].tolist()


def _verify_partition(
    batches: Iterator[pa.RecordBatch], banding: LshSettings
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[_TileMember]:
        for batch in slice_batches(batches):
            tile_keys = zip(*(batch[name].to_pylist() for name in _TILE_KEYS))
            member_columns = (batch[name].to_pylist() for name in _MEMBER_COLUMNS)
            leaders = batch["leaders"].flatten().to_numpy().reshape(-1, banding.bands)
            yield from map(
                _TileMember,
                tile_keys,
                *member_columns,
                leaders,
                banding.ngram_sets(batch["text"]),
            )

    tiles = groupby(iter_members(), lambda member: member.tile)
    link_rows = (
        row
        for _, members in tiles
        for row in _verify_tile(list(members), banding.threshold)
    )
    while rows := list(islice(link_rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows)), LINK_SCHEMA)


def replicate_to_tiles(grouped_nodes: DataFrame) -> DataFrame:
    """Replicate each node of a group to every tile that needs it.

    A group's ``main_clique`` is hashed into the first ``clique_blocks`` blocks, which don't need to be
    compared with each other. The remaining nodes are hashed into the next ``other_blocks`` blocks.
    """
    in_clique = "clique <=> main_clique"
    block = f"IF({in_clique}, pmod(hash(node), clique_blocks), clique_blocks + pmod(hash(node), other_blocks))"
    partners = (
        f"sequence(IF({in_clique}, clique_blocks, 0), clique_blocks + other_blocks - 1)"
    )
    return (
        grouped_nodes.filter("other_blocks > 0")
        .selectExpr("*", f"{block} AS block", f"explode({partners}) AS partner")
        .selectExpr(
            "*",
            "least(block, partner) AS first_block",
            "greatest(block, partner) AS second_block",
        )
        .select(*_TILE_KEYS, *_MEMBER_COLUMNS, "leaders", "text")
    )


def verify_tiles(seats: DataFrame, banding: LshSettings) -> DataFrame:
    """Verify each tile and return rows of ``node``, a ``root`` it is connected to, and a partial ``links`` count."""
    # Range partitioning balances row counts, whereas hash partitioning can put several full tiles into one task.
    partitioned = seats.repartitionByRange(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "node"
    )
    return map_partitions(
        partitioned, lambda batches: _verify_partition(batches, banding), LINK_SCHEMA
    )
