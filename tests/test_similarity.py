"""Tests that the similarity joins find every matching pair, using synthetic misspelt keys."""

import random
from itertools import combinations

import pytest

from tests import brute_force
from tests.compare import sort_rows, rows, settings
from tests.samples import make_df
from tests.work import get_executed_plan_nodes
from waypost.operators.similarity import find_similar_keys, edit_distance_join


def generate_misspelt_keys(seed, alphabet, count):
    """Generate keys in two groups by applying up to three random edits to fixed base strings."""
    base_keys = [
        "".join(random.Random(size).choices(alphabet, k=size))
        for size in (1, 3, 6, 11, 24)
    ]
    rng, keys = random.Random(seed), set()
    while len(keys) < count:
        key = rng.choice(base_keys)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(key))
            key = (
                key[:pos] + rng.choice(["", *alphabet]) + key[pos + rng.randint(0, 1) :]
            )
        keys.add((rng.choice("xxy"), key))
    return sorted(keys)


def make_keys_df(spark, keys):
    return make_df(spark, "group string, key string", keys)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    queries = generate_misspelt_keys(1, "ab é𝔘", 200)
    targets = generate_misspelt_keys(2, "ab é𝔘", 300)
    pairs = (
        (*query, match)
        for query in queries
        for group, match in targets
        if group == query[0]
    )
    scored_pairs = ((*pair, brute_force.edit_distance(*pair[1:])) for pair in pairs)
    expected = [pair for pair in scored_pairs if pair[-1] <= max_edits]
    result_df = edit_distance_join(
        make_keys_df(spark, queries), make_keys_df(spark, targets), ["group"], max_edits
    )
    assert expected
    assert rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("crowd", [0, 100])
def test_null_empty_and_duplicate_keys_match_consistently_across_group_sizes(
    spark, crowd
):
    edge_case_keys = [
        ("x", "main"),
        ("x", "main"),
        ("x", ""),
        ("x", None),
        (None, "main"),
    ]
    filler_keys = [("x", f"far away {i}") for i in range(crowd)]
    result_df = edit_distance_join(
        make_keys_df(spark, edge_case_keys + filler_keys),
        make_keys_df(spark, edge_case_keys),
        ["group"],
        2,
    )
    assert rows(result_df) == [("x", "", "", 0), ("x", "main", "main", 0)]


def test_edit_distance_join_without_group_columns(spark):
    result_df = edit_distance_join(
        make_keys_df(spark, [("x", "man")]), make_keys_df(spark, [("y", "main")]), [], 1
    )
    assert rows(result_df) == [("man", "main", 1)]


@pytest.mark.parametrize(
    ("threshold", "miss_chance"), [(0.7, 0.001), (0.5, 1e-6), (1.0, 0.5)]
)
def test_finds_all_pairs_meeting_trigram_jaccard_threshold(
    spark, threshold, miss_chance
):
    keys = sorted(
        {
            *generate_misspelt_keys(3, "abcdef", 500),
            ("x", "aaa"),
            ("x", "aaaa"),
            ("x", "aaab"),
        }
    )
    expected = []
    for (group_a, key_a), (group_b, key_b) in combinations(keys, 2):
        a, b = ({key[i : i + 3] for i in range(len(key) - 2)} for key in (key_a, key_b))
        if group_a == group_b and a and len(a & b) / len(a | b) >= threshold:
            expected.append((group_a, key_a, key_b, len(a & b) / len(a | b)))
    result_df = find_similar_keys(
        make_keys_df(spark, keys * 2), ["group"], threshold, miss_chance
    )
    assert expected
    assert rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("count", [500, 2_000])
def test_signatures_per_task_stay_bounded_as_key_count_grows(spark, count):
    keys_df = spark.range(count).selectExpr("'x' as group", "md5(string(id)) as key")
    with settings(spark, {"spark.waypost.taskRows": "4000"}):
        plan_nodes = get_executed_plan_nodes(
            lambda: find_similar_keys(keys_df, ["group"], 0.7)
        )
    assert max(node.rows for node in plan_nodes) > 30 * count
    assert max(node.rows / node.tasks for node in plan_nodes) <= 4_000
