"""Exact pruning that avoids quadratic comparisons in candidate groups too large for one tile.

These *hot buckets* have two causes, each handled in a single pass over the nodes:

- Many near duplicates of one text. Jaccard distance satisfies the triangle inequality, so the nodes
  within half the distance threshold of a centre node are all linked: they form a *clique*.
- Many distinct texts sharing one passage. A node with too many n-grams found in no other hot-bucket
  node can't be linked to any of them: it is *isolated* (``is_loner``).

Only the remaining nodes need to be compared with their whole group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from plantlake.llm.batches import map_partitions, slice_batches
from plantlake.llm.minhash import LshSettings
from plantlake.llm.tiles import BlockSize
from plantlake.operators.dedupe import get_last_per_key
from plantlake.operators.joins import join_dimension
from plantlake.sources.scratch import materialize

_CLIQUE_ASSIGNMENT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("node", "clique", "copies", "set_size")]
)
_NGRAM_NODE_RANGE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("ngram", "node_min", "node_max")]
)

# Tolerance for floating-point rounding. Borderline cases fall back to pairwise comparison in the tiles.
_EPSILON = 1e-9


def _assign_cliques(
    banding: LshSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each node to the clique of its ``centre`` if similar enough, otherwise to its own clique."""
    for batch in slice_batches(batches):
        centre_texts = batch["centre_text"].dictionary_encode()
        node_sets, centre_sets = banding.ngram_sets(batch["text"]), banding.ngram_sets(
            centre_texts.dictionary
        )
        pairs = [
            (node_set, centre_sets[index])
            for node_set, index in zip(node_sets, centre_texts.indices.to_pylist())
        ]
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        set_sizes, centre_sizes = np.array([list(map(len, pair)) for pair in pairs]).T
        is_similar = (
            overlaps / (set_sizes + centre_sizes - overlaps)
            >= (1 + banding.threshold) / 2 + _EPSILON
        )
        cliques = np.where(is_similar, batch["centre"], batch["node"])
        yield pa.record_batch(
            [batch["node"], cliques, batch["copies"], set_sizes],
            _CLIQUE_ASSIGNMENT_SCHEMA,
        )


def _compute_ngram_node_ranges(
    banding: LshSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the minimum and maximum node id per n-gram for each batch slice."""
    for batch in slice_batches(batches):
        ngrams = banding.ngrams(batch["text"])
        postings = pa.table(
            {
                "ngram": ngrams.values.view(np.int64),
                "node": np.repeat(batch["node"], ngrams.counts),
            }
        )
        node_ranges = postings.group_by("ngram", use_threads=False).aggregate(
            [("node", "min"), ("node", "max")]
        )
        yield from node_ranges.select(_NGRAM_NODE_RANGE_SCHEMA.names).to_batches()


def classify_hot_bucket_nodes(
    memberships: DataFrame, banding: LshSettings
) -> DataFrame:
    """Return ``clique``, ``copies``, ``set_size`` and ``is_loner`` for each node in a hot bucket.

    ``memberships`` has one row per node per hot bucket, with the bucket's ``size``. Each node is compared with
    the centre of its largest hot bucket: the node that appears in the most of that group's LSH buckets.
    """
    centrality = "struct(size(filter(leaders, each -> each = leader)), copies, key)"
    largest_bucket_per_node = get_last_per_key(
        memberships.withColumn("centrality", expr(centrality)),
        ["node"],
        ["size", "leader"],
    )
    hot_nodes = materialize(
        largest_bucket_per_node.select("node", "leader", "centrality", "copies", "text")
    )
    centres = get_last_per_key(hot_nodes, ["leader"], ["centrality"]).select(
        "leader", "node", "text"
    )
    with_centres = join_dimension(
        hot_nodes,
        materialize(centres.toDF("leader", "centre", "centre_text")),
        ["leader"],
    )
    exclusive_ngram_counts = (
        map_partitions(
            hot_nodes,
            partial(_compute_ngram_node_ranges, banding),
            _NGRAM_NODE_RANGE_SCHEMA,
        )
        .groupBy("ngram")
        .agg(F.min("node_min").alias("node"), F.max("node_max").alias("last"))
        .filter("node = last")
        .groupBy("node")
        .count()
    )
    is_isolated = expr("nvl(count, 0) / set_size") > 1 - banding.threshold + _EPSILON
    assignments = map_partitions(
        with_centres, partial(_assign_cliques, banding), _CLIQUE_ASSIGNMENT_SCHEMA
    )
    return assignments.join(exclusive_ngram_counts, "node", "left").select(
        *_CLIQUE_ASSIGNMENT_SCHEMA.names, is_isolated.alias("is_loner")
    )


def build_clique_links(classified_nodes: DataFrame) -> DataFrame:
    """Build the links within each clique, using the same schema as the tile output."""
    totals = classified_nodes.groupBy("clique").agg(
        F.sum("copies").alias("total"), count("*").alias("nodes")
    )
    joined = join_dimension(classified_nodes, totals.filter("nodes > 1"), ["clique"])
    return joined.selectExpr("node", "clique AS root", "total - copies AS links")


def plan_hot_bucket_layouts(memberships: DataFrame, block_size: BlockSize) -> DataFrame:
    """Return each hot bucket's largest clique and the block counts for that clique and the remaining nodes.

    ``memberships`` must already exclude isolated nodes.
    """
    cliques = memberships.groupBy("leader", "clique").agg(
        count("*").alias("nodes"), F.sum("n_ngrams").alias("ngrams")
    )
    totals = [F.sum(name).alias(name) for name in ("nodes", "ngrams")]
    return (
        cliques.groupBy("leader")
        .agg(F.max(struct("nodes", "ngrams", "clique")).alias("main"), *totals)
        .select(
            "leader",
            col("main.clique").alias("main_clique"),
            block_size.blocks(col("main.nodes"), col("main.ngrams")).alias(
                "clique_blocks"
            ),
            block_size.blocks(
                expr("nodes - main.nodes"), expr("ngrams - main.ngrams")
            ).alias("other_blocks"),
        )
    )
