"""Tests for the nearest-arc join: correctness against brute force, and shuffle volume."""

import numpy as np
import pytest

from tests import brute_force
from tests.compare import sort_rows, rows, settings
from tests.samples import make_df
from tests.test_spatial import POINTS, random_point_cluster
from tests.work import get_executed_plan_nodes
from waypost.operators.arcs import nearest_arcs


def random_arcs(lat, lng, spread_m, count):
    endpoints = random_point_cluster(lat, lng, spread_m, 2 * count)
    return list(zip(endpoints[::2], endpoints[1::2]))


def make_point_and_arc_dfs(spark, points, arcs):
    arc_rows = [(label, *start, *end) for label, (start, end) in enumerate(arcs)]
    flat_arcs_df = make_df(
        spark, "label bigint, a double, b double, c double, d double", arc_rows
    )
    endpoint_exprs = (
        "struct(a as lat, b as lng) as start",
        "struct(c as lat, d as lng) as end",
    )
    return make_df(spark, "lat double, lng double", points), flat_arcs_df.selectExpr(
        "label", *endpoint_exprs
    )


@pytest.mark.parametrize("crowd", [2_048, 8])
def test_nearest_arc_matches_brute_force_regardless_of_cell_subdivision(spark, crowd):
    arcs = [
        *random_arcs(40, -100, 1, 90),
        *random_arcs(40.01, -100, 80, 90),
        *random_arcs(40, -100, 3_000, 90),
        *random_arcs(52, 180, 2_000, 70),
        *random_arcs(89.99, 0, 2_000, 70),
        *[((0.0, 90.04), (0.0, 90.04))] * 2,
    ]
    points = sorted(set(POINTS))
    distances_m = np.array(
        [brute_force.distance_to_arc_m(points, *arc) for arc in arcs]
    ).T
    nearest = [
        (*point, int(row.argmin()), int(row.min()))
        for point, row in zip(points, distances_m)
    ]
    result_df = nearest_arcs(*make_point_and_arc_dfs(spark, points, arcs), 5_000, crowd)
    assert rows(result_df) == sort_rows(row for row in nearest if row[-1] <= 5_000)


def test_shuffle_volume_scales_linearly_with_point_and_arc_density(spark):
    def count_shuffled_rows(count):
        input_dfs = make_point_and_arc_dfs(
            spark,
            random_point_cluster(40, -100, 8_000, count),
            random_arcs(40, -100, 6_000, count),
        )
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plan_nodes = get_executed_plan_nodes(
                lambda: nearest_arcs(*input_dfs, 5_000)
            )
        return sum(node.rows for node in plan_nodes if node.name == "Exchange")

    assert count_shuffled_rows(400) < 4.5 * count_shuffled_rows(100)
