"""Compare nearest neighbours, clusters and regions with brute force on highly skewed points."""

import random

import numpy as np
import pytest

from tests import brute_force
from tests.compare import sort_rows, rows
from tests.samples import make_df, place, table, write_tables
from waypost.jobs.geography import touring_regions
from waypost.operators.graphs import connected_components
from waypost.operators.nearest import nearest
from waypost.operators.proximity import dbscan, link_close_points
from waypost.plans import geography
from waypost.sources.editions import read_published
from waypost.sources.tables import read_table

DEGREES_PER_METRE = 1 / 111_195


def random_point_cluster(lat, lng, spread_m, count):
    rng = random.Random(f"{lat} {lng} {spread_m}")
    lng_scale = min(1 / np.cos(np.radians(lat)), 10_000)
    return [
        (
            min(90.0, lat + rng.gauss(0, spread_m * DEGREES_PER_METRE)),
            float(lng + rng.gauss(0, spread_m * DEGREES_PER_METRE) * lng_scale + 180)
            % 360
            - 180,
        )
        for _ in range(count)
    ]


POINTS = [
    *[(40.0, -100.0)] * 400,
    *random_point_cluster(40, -100, 0.5, 80),
    *random_point_cluster(40.01, -100, 60, 200),
    *random_point_cluster(40, -100, 4_000, 200),
    *random_point_cluster(40, -100, 60_000, 80),
    *random_point_cluster(52, 180, 1_500, 100),
    *random_point_cluster(89.99, 0, 1_500, 60),
    *random_point_cluster(0, 90, 900, 40),
    (52.0, 180.0),
    (52.0, -180.0),
    (-90.0, 0.0),
]
random.Random(0).shuffle(POINTS)


def make_points_df(spark, points, id_column):
    indexed_points = [(point_id, *point) for point_id, point in enumerate(points)]
    return make_df(spark, f"{id_column} bigint, lat double, lng double", indexed_points)


@pytest.mark.parametrize(("count", "crowd"), [(6, 1_024), (6, 8), (1, 2)])
def test_nearest_targets_are_independent_of_cell_split_threshold(spark, count, crowd):
    queries = sorted(
        {*POINTS[:500], *random_point_cluster(40.2, -100, 30, 60), (-30.0, 20.0)}
    )
    expected = []
    for query, distances_m in zip(
        queries, brute_force.rounded_distances_m(queries, POINTS)
    ):
        nearest_ids = np.argsort(distances_m, kind="stable")[:count]
        ids_in_radius = [
            target for target in nearest_ids if distances_m[target] <= 25_000
        ]
        expected += [
            (*query, target, distances_m[target], rank)
            for rank, target in enumerate(ids_in_radius, 1)
        ]
    targets_df = make_points_df(spark, POINTS, "target_id")
    result_df = nearest(
        make_points_df(spark, queries, "id"), targets_df, count, 25_000, crowd=crowd
    )
    assert rows(result_df) == sort_rows(expected)


@pytest.mark.parametrize("arrange", [list, sorted])
def test_nearest_breaks_ties_by_id_in_dense_sub_metre_cluster(spark, arrange):
    dense_points = arrange(random_point_cluster(40, -100, 0.3, 6_000))
    queries = sorted(
        {
            *dense_points[::15],
            *random_point_cluster(40, -100, 3, 50),
            *random_point_cluster(40.1, -100, 1, 20),
        }
    )
    expected = [
        (*query, target, distances_m[target], rank)
        for query, distances_m in zip(
            queries, brute_force.rounded_distances_m(queries, dense_points)
        )
        for rank, target in enumerate(np.argsort(distances_m, kind="stable")[:3], 1)
    ]
    targets_df = make_points_df(spark, dense_points, "target_id")
    result_df = nearest(make_points_df(spark, queries, "id"), targets_df, 3, 25_000)
    assert rows(result_df) == sort_rows(expected)


def test_radius_is_inclusive_after_rounding_to_metres(spark):
    targets = [
        (25_000.4 * DEGREES_PER_METRE, 5.0),
        (-25_000.6 * DEGREES_PER_METRE, 5.0),
    ]
    result_df = nearest(
        make_points_df(spark, [(0.0, 5.0)], "id"),
        make_points_df(spark, targets, "target_id"),
        5,
        25_000,
    )
    assert rows(result_df, "target_id", "distance_m") == [(0, 25_000)]


@pytest.mark.parametrize("crowd", [256, 1])
def test_grid_connected_components_match_brute_force(spark, crowd):
    close_pairs = np.argwhere(
        brute_force.rounded_distances_m(POINTS, POINTS) <= 500
    ).tolist()
    members_df, edges_df = link_close_points(
        make_points_df(spark, POINTS, "node"), 500, crowd=crowd
    )
    result_df = connected_components(
        edges_df.union(members_df.select("node", "anchor"))
    )
    assert dict(rows(result_df)) == brute_force.components(
        (a, b) for a, b in close_pairs if a < b
    )


def test_dbscan_matches_reference_implementation(spark):
    adjacency = brute_force.rounded_distances_m(POINTS, POINTS) <= 1_000
    is_core = adjacency.sum(axis=1) >= 5
    clusters = brute_force.components(
        np.argwhere(adjacency & is_core & is_core[:, None]).tolist()
    )
    expected = []
    for node in range(len(POINTS)):
        cluster = min(
            map(clusters.get, np.flatnonzero(adjacency[node] & is_core)), default=None
        )
        role = "core" if is_core[node] else "noise" if cluster is None else "border"
        expected.append((node, role, cluster))
    result_df = dbscan(make_points_df(spark, POINTS, "node"), 1_000, 5)
    assert {role for _, role, _ in expected} == {"core", "border", "noise"}
    assert rows(result_df, "node", "role", "cluster") == expected


def test_duplicates_match_transitively_by_link_or_nearby_name(spark):
    catalog = [
        place(1, 10.0, 10.0, name="Giant Egg"),
        place(2, 10 + 499 * DEGREES_PER_METRE, 10.0, name="GIANT-EGG!", link="shared"),
        place(3, None, None, name=None, link="shared"),
        place(4, 10 - 502 * DEGREES_PER_METRE, 10.0, name="Giant Egg"),
        *(place(place_id, 10.0, 10.0, name="???", link="") for place_id in (5, 6)),
    ]
    assert rows(
        geography.attractions(table(spark, "catalog_places", catalog), 500)
    ) == [
        (1, 1, 3, False),
        (2, 1, 3, False),
        (3, 1, 3, True),
        *((place_id, place_id, 1, True) for place_id in (4, 5, 6)),
    ]


def spherical_centroid(points):
    lat, lng = np.radians(points).T
    x, y, z = np.mean(
        [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1
    )
    return np.degrees([[np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]])


def check_regions(spark, data_dir, regions_df, expected_count):
    catalog_df = geography.filter_valid_points(
        read_table(spark, data_dir, "catalog_places")
    )
    assignments_pdf = regions_df.join(catalog_df, "place_id", "full").toPandas()
    points = assignments_pdf[["lat", "lng"]].to_numpy()
    centres_pdf = assignments_pdf[
        ["region_id", "centre_lat", "centre_lng"]
    ].drop_duplicates()
    assert len(centres_pdf) == centres_pdf.region_id.nunique() == expected_count
    nearest_m = brute_force.distances(points, centres_pdf.to_numpy()[:, 1:]).min(axis=1)
    for region_id, *centre in centres_pdf.itertuples(index=False):
        in_region = (assignments_pdf.region_id == region_id).to_numpy()
        assert assignments_pdf.place_id[in_region].min() == region_id
        assert (
            brute_force.distances([centre], points[in_region])
            <= nearest_m[in_region] + 0.01
        ).all()
        assert (
            brute_force.distances([centre], spherical_centroid(points[in_region]))
            <= 1_001
        )
    return (nearest_m**2).sum() / (
        brute_force.distances(points, spherical_centroid(points)) ** 2
    ).sum()


def test_regions_are_compact_deterministic_and_reusable(spark, data_root, out_dir):
    data_dir = f"{data_root}/sf0.1"
    regions_df = touring_regions(spark, data_dir, out_dir)
    assert check_regions(spark, data_dir, regions_df, 20) < 0.05

    catalog_df = read_table(spark, data_dir, "catalog_places")
    centres_df = read_published(spark, out_dir, "region_centres")
    assert rows(geography.region_centres(catalog_df.repartition(7), 20)) == rows(
        centres_df
    )
    assert rows(
        geography.assign_regions(catalog_df, centres_df), *regions_df.columns
    ) == rows(regions_df)


@pytest.mark.parametrize(
    ("points", "count"),
    [
        (random_point_cluster(52, 180, 5, 60), 20),
        ([(1.0, 179.0), (1.0, -179.0)] * 30, 2),
    ],
)
def test_regions_handle_tiny_area_and_too_few_distinct_points(
    spark, tmp_path, points, count
):
    catalog = [
        place(place_id, *point) for place_id, point in enumerate([*points, (0.0, 0.0)])
    ]
    data_dir = write_tables(tmp_path, catalog_places=catalog)
    assert check_regions(spark, data_dir, touring_regions(spark, data_dir), count) < 0.1
