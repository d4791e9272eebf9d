import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from plantlake.llm import jaccard_join, queries
from plantlake.llm.components import connected_components
from plantlake.llm.jaccard_join import (
    BlockSize,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from plantlake.llm.minhash import LshSettings
from plantlake.sources.literal import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_documents_df,
    apply_random_edits,
    read_input_rows,
    prose,
    random_words,
)
from tests.support import assert_same_rows, get_input_dir

RESULT_COLUMNS = ["doc_id", "class_id", "n_links", "class_size"]


def reference_components(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if dst not in components[src]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def reference_jaccard_join(rows):
    inverted_index, sizes = defaultdict(list), []
    for i, (_, text) in enumerate(rows):
        words = (text or "").lower().encode().split()
        ngrams = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        sizes.append(len(ngrams))
        for ngram in ngrams:
            inverted_index[ngram].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap)
    ]
    degrees = Counter(i for edge in edges for i in edge)
    components = reference_components(range(len(rows)), edges)
    ids = [doc_id for doc_id, _ in rows]
    cluster_ids = [
        min({ids[member] for member in components[i]} - {None}, default=None)
        for i in components
    ]
    return [
        (ids[i], cluster_ids[i], degrees[i], len(components[i])) for i in components
    ]


@pytest.fixture(scope="module")
def rows():
    """Return many near-duplicates around the threshold, exact duplicates, a chain, and texts sharing only a passage."""
    original = prose(150, "original")
    chain_words = random_words(400, "chain")
    passage = prose(60, "passage")
    texts = [apply_random_edits(original, i % 5, i) for i in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {prose(20, i)}" for i in range(40)]
    texts += ["Two words", "two  WORDS\n", "two", "", " "]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_lsh_bands_and_rows_meet_target_recall():
    lsh = LshSettings()
    assert (lsh.bands, lsh.rows) == (30, 7)
    assert 1 - (1 - 0.8**7) ** 29 < lsh.recall <= 1 - (1 - 0.8**7) ** 30
    assert (
        LshSettings(threshold=1).bands,
        LshSettings(threshold=0.5, recall=0.9, max_hashes=64).rows,
    ) == (1, 3)
    with pytest.raises(ValueError, match="can't reach"):
        LshSettings(threshold=0.01, max_hashes=100)


def test_band_collision_rate_at_threshold_matches_theory():
    lsh = LshSettings()
    word_lists = [[f"w{pair_id}x{i}" for i in range(104)] for pair_id in range(2000)]
    texts = pa.array(
        [
            " ".join(window)
            for words in word_lists
            for window in (words[:94], words[10:])
        ]
    )
    buckets = np.array(lsh.signatures(texts).field("buckets").to_pylist())
    collisions = buckets[::2] == buckets[1::2]
    assert collisions.mean() == pytest.approx(0.8**7, abs=0.01)
    assert collisions.any(axis=1).mean() > 0.995


@pytest.mark.parametrize(
    "block_size",
    [BlockSize(), BlockSize(nodes=16, ngrams=2000)],
    ids=["whole", "tiled"],
)
def test_clusters_and_links_match_all_pairs_reference(
    spark, no_broadcast, rows, block_size
):
    clusters_df = cluster_near_duplicates(
        add_clashing_columns(make_documents_df(spark, rows)),
        LshSettings(recall=1 - 1e-9),
        block_size,
    )
    assert_same_rows(clusters_df.select(RESULT_COLUMNS), reference_jaccard_join(rows))


@pytest.mark.parametrize(
    "own_words, n_links", [(1, 599), (30, 0)], ids=["near copies", "one common passage"]
)
def test_oversized_bucket_skips_pairwise_comparison(
    spark, monkeypatch, own_words, n_links
):
    captured_dfs = []
    verify_tiles = jaccard_join.verify_tiles
    monkeypatch.setattr(
        jaccard_join,
        "verify_tiles",
        lambda *args: captured_dfs.append(args[0]) or verify_tiles(*args),
    )
    rows = [
        (i, " ".join([prose(100, "page"), *(f"d{i}w{j}" for j in range(own_words))]))
        for i in range(600)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), block_size=BlockSize(nodes=10)
    )
    assert_same_rows(
        clusters_df.select("doc_id", "n_links", "class_size"),
        [(i, n_links, n_links + 1) for i in range(600)],
    )
    # By chance, a band can produce a bucket of up to ten nodes, which does not count as oversized.
    assert captured_dfs[0].count() <= 10


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(15)]
    rows = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[:14])),
        (3, " ".join(words[3:])),
    ]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        clusters_df.select(RESULT_COLUMNS), [(1, 1, 1, 2), (2, 1, 1, 2), (3, 3, 0, 1)]
    )


def test_sample_corpus_clusters_match_reference(spark):
    clusters_df = queries.near_duplicate_classes(spark, get_input_dir("sf0.01"))
    assert_same_rows(
        clusters_df,
        reference_jaccard_join(read_input_rows("documents", "doc_id", "text")),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text, other_text = prose(200, 1), prose(200, 2)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (3, other_text),
        (7, None),
        (8, None),
    ]
    documents_df = add_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("edges_per_task", [10, 10_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((399, i) for i in range(300, 400))]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(150)]
    expected = [
        (node, min(members))
        for node, members in reference_components(range(700), edges).items()
        if node > min(members)
    ]
    edges_df = create_local_dataframe(
        spark, rng.sample(edges, len(edges)), "a bigint, b bigint"
    )
    assert_same_rows(connected_components(edges_df, edges_per_task), expected)
