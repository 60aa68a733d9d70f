import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.brute_force import components
from tests.compare import rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_text,
    make_texts_df,
    add_conflicting_columns,
)
from waypost.llm import incidence, jaccard
from waypost.llm.incidence import SimilarityConfig
from waypost.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    overlap_counts,
)


def brute_force_clusters(texts, similarity):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        size = similarity.shingle_words
        return {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.min_percent * len(a | b)
    ]
    roots = components(edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (i, len(shingles), roots.get(i, i), degrees[i])
        for i, shingles in enumerate(shingle_sets)
    ]


def make_near_duplicate_corpus():
    """Generate near and exact duplicates, a chain of edits, shared boilerplate and edge cases."""
    rng = random.Random(0)

    def apply_edits(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = random_text(
                rng, rng.randint(0, 2)
            ).split()
        return " ".join(words)

    base_text, footer, template, long_text = (
        random_text(rng, count) for count in (120, 60, 86, 30_000)
    )
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_edits(chain[-1], 1))
    sentences = [random_text(rng, rng.randint(3, 40)) for _ in range(8)]
    texts = [
        *(apply_edits(base_text, rng.randint(0, 4)) for _ in range(120)),
        *(f"{random_text(rng, rng.randint(0, 25))} {footer}" for _ in range(50)),
        *(" ".join(rng.choices(sentences, k=rng.randint(1, 4))) for _ in range(80)),
        *(f"{template} {random_text(rng, 18)}" for _ in range(5)),
        *chain,
        *(
            long_text,
            apply_edits(long_text, 100),
            base_text.upper(),
            "a b",
            "A\tB",
            "b a",
            "a a a a a a",
            "É",
            "é",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("similarity", "block_entries", "sampled_share"),
    [
        (SimilarityConfig(), 1 << 18, 0.0),
        (SimilarityConfig(), 3_000, 0.3),
        (SimilarityConfig(2, 55), 10_000, 0.1),
    ],
)
def test_clusters_and_degrees_match_brute_force(
    spark, monkeypatch, similarity, block_entries, sampled_share
):
    monkeypatch.setattr(incidence, "_SAMPLED_SHARE", sampled_share)
    texts = make_near_duplicate_corpus()
    docs = make_texts_df(spark, texts).repartition(3)
    clusters_df = near_duplicate_groups(docs, similarity, block_entries)
    assert rows(clusters_df) == brute_force_clusters(texts, similarity)


@pytest.mark.parametrize("block_entries", [300, 3_000])
def test_keeps_one_document_per_brute_force_cluster(spark, block_entries):
    texts = make_near_duplicate_corpus()
    deduped_df = drop_near_duplicates(
        make_texts_df(spark, texts), block_entries=block_entries
    )
    roots = {root for _, _, root, _ in brute_force_clusters(texts, SimilarityConfig())}
    assert rows(deduped_df, "doc_id") == [(root,) for root in sorted(roots)]


def test_tile_count_is_linear_in_blocks_for_large_cluster(spark, monkeypatch):
    rng = random.Random(2)
    tile_counts = []
    original_multiply = jaccard._multiply_tiles
    body = random_text(rng, 200)
    affixes = [random_text(rng, 4) for _ in range(40)]
    cluster = [f"{prefix} {body} {suffix}" for prefix in affixes for suffix in affixes]
    # This pair shares 204 of its 256 shingles with one cluster member, just below the threshold.
    near_misses = [f"{cluster[0]} {random_text(rng, 52)}"] * 2

    def multiply_spy(tiles_df, *args):
        tile_counts.append(tiles_df.count())
        return original_multiply(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_multiply_tiles", multiply_spy)
    num_blocks = 50
    docs = make_texts_df(spark, cluster + near_misses)
    deduped_df = drop_near_duplicates(
        docs, block_entries=256 * len(cluster) // num_blocks
    )
    assert rows(deduped_df, "doc_id") == [(0,), (len(cluster),)]
    assert sum(tile_counts) <= 3 * num_blocks


def test_inclusive_threshold_with_edge_case_ids_and_conflicting_columns(spark):
    words = random_text(random.Random(1), 105).split()
    full_text = " ".join(words[:104])
    at_80 = " ".join(words[:84])
    at_79 = " ".join(words[21:104])
    texts = [
        (-5, full_text),
        (2**62, at_80),
        (7, at_79),
        (7, at_79),
        (7, None),
        (None, full_text),
    ]
    docs = add_conflicting_columns(
        make_texts_df(spark, texts), "component_id", "n_shingles"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == [(-5, full_text), (7, at_79)]


def test_empty_input_returns_no_clusters(spark):
    assert rows(near_duplicate_groups(make_texts_df(spark, []))) == []


def test_overlap_counts_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    densities = np.repeat([0.004, 0.5], [3_000, 2_500])
    left, right = (
        rng.random((count, len(densities))) < densities for count in (150, 120)
    )
    actual = overlap_counts(
        list(map(np.flatnonzero, left)), list(map(np.flatnonzero, right))
    )
    assert (actual == left.astype(float) @ right.T).all()
