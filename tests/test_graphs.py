import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from tests import brute_force
from tests.compare import sort_rows, rows
from tests.samples import make_df
from waypost.operators import graphs


def make_edges_df(spark, edges):
    return make_df(spark, "src bigint, dst bigint", edges)


def random_edges(num_nodes, num_samples):
    rng = random.Random(0)
    return sorted({tuple(rng.sample(range(num_nodes), 2)) for _ in range(num_samples)})


def test_connected_components_converges_quickly_on_chain_star_and_random_graphs(
    spark, monkeypatch
):
    edges = [
        *random_edges(400, 220),
        *pairwise(range(1_000, 3_000)),
        *((9_999, leaf) for leaf in range(5_000, 7_000)),
        (-5, -6),
        (-6, -5),
    ]
    calls = []
    original_undirected = graphs._undirected
    monkeypatch.setattr(
        graphs, "_undirected", lambda df: calls.append(1) or original_undirected(df)
    )
    components_df = graphs.connected_components(
        make_edges_df(spark, [*edges, (-1, -1)])
    )
    assert rows(components_df) == sorted(brute_force.components(edges).items())
    assert len(calls) < 20


@pytest.mark.parametrize("edge_count", [220, 280])
def test_hop_counts_follow_directed_edges_to_any_depth(spark, edge_count):
    edges = [*random_edges(150, edge_count), (3, 1_000), *pairwise(range(1_000, 1_013))]
    sources_df = make_df(spark, "node bigint", [(0,), (3,), (3,), (777,)])
    hops_df = graphs.hop_counts(make_edges_df(spark, edges), sources_df)
    assert rows(hops_df) == sorted(brute_force.bfs_depths(edges, {0, 3, 777}).items())


def test_hop_counts_converge_in_logarithmic_iterations_on_long_paths(
    spark, monkeypatch
):
    paths = {start: range(start, start + 300) for start in (1_000, 2_000, 3_000)}
    edges = [edge for path in paths.values() for edge in pairwise(path)]
    edges += [(dst, src) for src, dst in pairwise(paths[3_000])]
    edges += [*pairwise(range(19)), *((18, leaf) for leaf in range(100, 900))]
    # The hub gives a shorter route to a path node, found only after shortcut edges have passed it.
    edges.append((18, 1_024))
    calls, original_advance = [], graphs._advance
    monkeypatch.setattr(
        graphs, "_advance", lambda *args: calls.append(1) or original_advance(*args)
    )
    sources_df = make_df(spark, "node bigint", [(start,) for start in (0, *paths)])
    hops_df = graphs.hop_counts(make_edges_df(spark, edges), sources_df)
    assert rows(hops_df) == sorted(brute_force.bfs_depths(edges, {0, *paths}).items())
    assert len(calls) <= math.log2(300) + 1


@pytest.mark.parametrize("edges", [random_edges(30, 45), []])
def test_page_rank_redistributes_dangling_node_scores(spark, edges):
    out_degrees, scores = Counter(src for src, _ in edges), [1 / 32] * 32
    for _ in range(4):
        dangling_mass = sum(
            score for node, score in enumerate(scores) if not out_degrees[node]
        )
        inflows = [
            sum(scores[s] / out_degrees[s] for s, d in edges if d == node)
            for node in range(32)
        ]
        scores = [
            0.15 / 32 + 0.85 * (inflow + dangling_mass / 32) for inflow in inflows
        ]
    ranks_df = graphs.page_rank(
        spark.range(32).toDF("node"), make_edges_df(spark, edges), 0.85, 4
    )
    assert [score for _, score in rows(ranks_df)] == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize("max_hops", [1, 4, 7])
def test_resolves_pointer_chains_up_to_max_hops(spark, max_hops):
    edges = [
        *((n, n - 1) for n in range(1, 11)),
        (20, 21),
        (21, 20),
        (22, 22),
        (23, 20),
    ]
    expected = [
        (src, 0, src) if src <= max_hops else (src, None, None) for src, _ in edges
    ]
    assert rows(
        graphs.resolve_pointer_chains(make_edges_df(spark, edges), max_hops)
    ) == sort_rows(expected)
