"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams.

1. Documents with identical words are collapsed into one *node*, so exact duplicates add no further work.
2. Nodes are shuffled by their MinHash band hashes (``minhash``). Each bucket with multiple nodes is
   identified by its smallest node, the *leader*, and buckets with the same leader form a group. Near
   duplicates share many buckets but few groups, so their texts are shuffled only a few times.
3. Groups that are too large for one task are reduced by lossless pruning (``crowds``).
4. Candidate pairs are verified against their full n-gram sets (``tiles``).
5. Clusters are the connected components of the similarity graph (``components``).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
)

from plantlake.functions.sql import make_unique_column_name
from plantlake.llm.batches import with_arrow_column
from plantlake.llm.components import connected_components
from plantlake.llm.corpus import document_key, sanitized_text
from plantlake.llm.crowds import (
    build_clique_links,
    plan_hot_bucket_layouts,
    classify_hot_bucket_nodes,
)
from plantlake.llm.minhash import SIGNATURE_TYPE, LshSettings
from plantlake.llm.tiles import NO_CLIQUE, BlockSize, replicate_to_tiles, verify_tiles
from plantlake.operators.joins import join_dimension
from plantlake.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_shuffle_cleanup,
)

_SINGLE_TILE_LAYOUT = {"main_clique": NO_CLIQUE, "clique_blocks": 0, "other_blocks": 1}


def _find_candidate_nodes(
    documents: DataFrame, nodes: DataFrame, settings: LshSettings
) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, with their per-band ``leaders`` and ``text``."""
    band_entries = nodes.select("node", posexplode("buckets").alias("band", "bucket"))
    buckets = band_entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return (
        join_dimension(
            band_entries,
            materialize(buckets.filter("leader < last").drop("last")),
            ["bucket"],
        )
        .groupBy("node")
        .agg(expr("map_from_entries(collect_list(struct(band, leader))) AS leader_of"))
        .selectExpr(
            "node",
            f"transform(sequence(0, {settings.bands - 1}), b -> nvl(leader_of[b], {NO_CLIQUE})) AS leaders",
        )
        .join(nodes.select("node", "key", "copies", "n_ngrams"), "node")
        .hint("shuffle_hash")
        .join(
            documents.select(
                document_key().alias("key"), sanitized_text().alias("text")
            ),
            "key",
        )
        .dropDuplicates(["key"])
    )


def _find_similarity_links(
    candidates: DataFrame, settings: LshSettings, block_size: BlockSize
) -> DataFrame:
    """Return rows with a ``node``, a ``root`` it is connected to, and a partial count of its ``links``."""
    group_members = candidates.withColumn(
        "leader", explode(array_distinct(array_remove("leaders", NO_CLIQUE)))
    )
    group_sizes = group_members.groupBy("leader").agg(
        count("*").alias("size"), F.sum("n_ngrams").alias("ngrams")
    )
    hot_groups, n_hot_groups = materialize_with_count(
        group_sizes.filter(block_size.blocks(col("size"), col("ngrams")) > 1)
    )
    if not n_hot_groups:
        layout = {"clique": col("node")} | {
            name: lit(value) for name, value in _SINGLE_TILE_LAYOUT.items()
        }
        return verify_tiles(
            replicate_to_tiles(group_members.withColumns(layout)), settings
        )

    group_members = join_dimension(
        group_members, hot_groups.drop("ngrams"), ["leader"], "left"
    )
    classified_nodes = materialize(
        classify_hot_bucket_nodes(group_members.filter("size IS NOT NULL"), settings)
    )
    remaining = (
        group_members.join(classified_nodes.drop("copies"), "node", "left")
        .filter("size IS NULL OR NOT is_loner")
        .withColumn("clique", coalesce("clique", "node"))
    )
    layouts = materialize(
        plan_hot_bucket_layouts(remaining.filter("size IS NOT NULL"), block_size)
    )
    tile_assignments = replicate_to_tiles(
        join_dimension(remaining, layouts, ["leader"], "left").fillna(
            _SINGLE_TILE_LAYOUT
        )
    )
    return verify_tiles(tile_assignments, settings).union(
        build_clique_links(classified_nodes)
    )


def _summarise_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked node's ``fingerprint`` and ``n_links``, with its cluster's ``first`` row and ``size``."""
    linked_nodes = materialize(
        nodes.drop("buckets")
        .join(connected_components(links.select("node", "root")), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": expr("nvl(links, 0) + copies - 1"),
            }
        )
        .filter("n_links > 0")
    )
    clusters = linked_nodes.groupBy("root").agg(
        F.min(struct("key", "doc_id")).alias("first"), F.sum("copies").alias("size")
    )
    return join_dimension(
        linked_nodes.select("fingerprint", "root", "n_links"),
        materialize(clusters),
        ["root"],
    )


def cluster_near_duplicates(
    documents: DataFrame,
    settings: LshSettings = LshSettings(),
    block_size: BlockSize = BlockSize(),
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns ``doc_id``, ``key``, ``class_id``, ``class_size``, ``n_links`` and ``is_first`` for each row.

    Two documents are linked if the Jaccard similarity of their n-gram sets meets the threshold. There
    are no false positives, and each link is found with probability at least ``settings.recall``.
    ``n_links`` counts the other rows linked to a row. A cluster is a connected component, identified by
    its first row: the one with the smallest id.

    Null texts and texts without words have no links, and texts shorter than an n-gram link only to
    their exact duplicates. Long texts are not truncated. Repeated rows count as ordinary duplicates.
    Null ids sort last within a cluster, and ties on id are broken by a hash of the text. Other columns
    are ignored, and empty input returns an empty result.
    """
    keyed = documents.select(
        col("doc_id").cast("bigint"), document_key().alias("key"), "text"
    )
    with_signatures = with_arrow_column(
        keyed, "signature", SIGNATURE_TYPE, settings.signatures
    )
    signatures = materialize(with_signatures.select("doc_id", "key", "signature.*"))
    nodes = materialize(
        signatures.filter("n_ngrams > 0")
        .groupBy("fingerprint")
        .agg(
            count("*").alias("copies"),
            F.min(struct("key", "doc_id", "n_ngrams", "buckets")).alias("first"),
        )
        .select(
            "fingerprint",
            "copies",
            "first.*",
            monotonically_increasing_id().alias("node"),
        )
    )
    candidates = materialize_with_shuffle_cleanup(
        _find_candidate_nodes(documents, nodes, settings)
    )
    links = materialize(_find_similarity_links(candidates, settings, block_size))
    cluster_summary = materialize(_summarise_clusters(nodes, links))
    return join_dimension(
        signatures.drop("buckets"), cluster_summary, ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "key",
        "IF(first IS NULL, doc_id, first.doc_id) AS class_id",
        "nvl(size, 1) AS class_size",
        "nvl(n_links, 0) AS n_links",
        "nvl(first.key = key, true) AS is_first",
    )


def drop_near_duplicates(
    documents: DataFrame, settings: LshSettings = LshSettings()
) -> DataFrame:
    """Keep one copy of the first row of each :func:`cluster_near_duplicates` cluster, preserving all columns."""
    duplicate_keys = (
        cluster_near_duplicates(documents, settings)
        .filter("NOT is_first")
        .select("key")
    )
    key_col, row_number_col = (
        make_unique_column_name(documents.columns, name) for name in ("key", "copy_no")
    )
    return (
        documents.withColumn(key_col, document_key())
        .join(duplicate_keys.toDF(key_col).hint("shuffle_hash"), key_col, "left_anti")
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
        )
        .filter(col(row_number_col) == 1)
        .drop(key_col, row_number_col)
    )
