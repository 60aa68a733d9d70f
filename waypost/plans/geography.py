"""Spatial analysis of the catalogue: neighbours, duplicates, clusters, regions and map tiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions.geo import distance_m, is_valid_point, map_tile
from waypost.functions.text import is_non_empty, name_key
from waypost.model import PLACE_ORDER
from waypost.operators import kmeans
from waypost.operators.graphs import connected_components
from waypost.operators.keyed import lookup
from waypost.operators.nearest import nearest
from waypost.operators.ordered import median_points
from waypost.operators.proximity import dbscan, link_close_points
from waypost.operators.similarity import find_similar_keys

_POINT_COLUMNS = ("lat", "lng")
_AREA_COLUMNS = ("state", "county")
MAX_REGIONS = 200


def filter_valid_points(catalog: DataFrame) -> DataFrame:
    return catalog.filter(is_valid_point())


def neighbours(catalog: DataFrame, k: int, radius_m: int) -> DataFrame:
    """Find the ``k`` nearest other places within ``radius_m`` of each place with a valid point."""
    places = filter_valid_points(catalog).select("place_id", *_POINT_COLUMNS)
    # Places with the same coordinates share one search. Request k + 1 to allow for the self-match.
    matches = nearest(
        places, places.withColumnRenamed("place_id", "target_id"), k + 1, radius_m
    )
    matches_by_point = matches.groupBy(*_POINT_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("distance_m", "target_id"))).alias("hits")
    )
    top_k = F.slice(
        F.filter("hits", lambda hit: hit["target_id"] != F.col("place_id")), 1, k
    )
    return (
        lookup(places, matches_by_point, _POINT_COLUMNS)
        .select("place_id", F.posexplode(top_k).alias("index", "hit"))
        .select(
            "place_id",
            (F.col("index") + 1).alias("neighbour_rank"),
            F.col("hit.target_id").alias("neighbour_id"),
            "hit.distance_m",
        )
    )


def find_county_donors(catalog: DataFrame, radius_m: int) -> DataFrame:
    """Match each place missing a county to the nearest place with one, in its state if known."""
    # Each donor is emitted under two scopes: its own state, and an empty scope that matches places
    # with no state.
    state_scope = F.array_compact(F.array("state"))
    missing_county = catalog.filter(F.col("county").isNull()).withColumn(
        "scope", state_scope
    )
    donors = (
        filter_valid_points(catalog)
        .dropna(subset=list(_AREA_COLUMNS))
        .withColumnRenamed("place_id", "target_id")
    )
    scoped_donors = donors.withColumn(
        "scope", F.explode(F.array(state_scope, F.array()))
    )
    matches = nearest(
        filter_valid_points(missing_county), scoped_donors, 1, radius_m, by=["scope"]
    )
    donor_areas = donors.select("target_id", F.struct(*_AREA_COLUMNS).alias("donor"))
    return lookup(
        missing_county,
        lookup(matches, donor_areas, ["target_id"]),
        ["scope", *_POINT_COLUMNS],
    ).select(
        "place_id",
        F.col("target_id").alias("donor_id"),
        "donor.county",
        F.coalesce("donor.state", "state").alias("state"),
        "distance_m",
    )


def with_imputed_areas(catalog: DataFrame, donor_matches: DataFrame) -> DataFrame:
    """Fill null states and counties in the catalogue from the output of `find_county_donors`."""
    donor_areas = donor_matches.select(
        "place_id", F.struct(*_AREA_COLUMNS).alias("given")
    )
    imputed_cols = {area: F.coalesce(area, f"given.{area}") for area in _AREA_COLUMNS}
    return (
        catalog.join(donor_areas, "place_id", "left")
        .withColumns(imputed_cols)
        .select(*catalog.columns)
    )


def find_outliers(
    catalog: DataFrame, min_places: int, min_distance_m: int
) -> DataFrame:
    """Return places more than ``min_distance_m`` from their county's median point.

    Counties with fewer than ``min_places`` places are skipped.
    """
    places = (
        filter_valid_points(catalog)
        .select("place_id", *_AREA_COLUMNS, *_POINT_COLUMNS)
        .dropna(subset=list(_AREA_COLUMNS))
    )
    centres = median_points(places, _AREA_COLUMNS).filter(F.col("points") >= min_places)
    distance = distance_m(*_POINT_COLUMNS, "centre_lat", "centre_lng").alias(
        "distance_m"
    )
    return (
        lookup(places, centres, _AREA_COLUMNS, "inner")
        .select("place_id", *_AREA_COLUMNS, "centre_lat", "centre_lng", distance)
        .filter(F.col("distance_m") > min_distance_m)
    )


def tile_counts(catalog: DataFrame, zooms: tuple[int, ...]) -> DataFrame:
    """Return the place count and mean coordinates for each map tile."""

    def build_tile_key(zoom: int) -> Column:
        x, y = map_tile(F.col("lat"), F.col("lng"), zoom)
        return F.struct(F.lit(zoom).alias("zoom"), x.alias("tile_x"), y.alias("tile_y"))

    return (
        filter_valid_points(catalog)
        .select(F.inline(F.array(*map(build_tile_key, zooms))), *_POINT_COLUMNS)
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.count("*").alias("places"),
            F.avg("lat").alias("mean_lat"),
            F.avg("lng").alias("mean_lng"),
        )
    )


def attractions(catalog: DataFrame, radius_m: int) -> DataFrame:
    """Group duplicate places into attractions using connected components.

    Two places are connected if they share a link, or share a name key within ``radius_m``. The
    latest row of each group is flagged as ``chosen``.
    """
    place_links = catalog.filter(is_non_empty("link")).select(
        "link", F.col("place_id").alias("src")
    )
    min_id_per_link = place_links.groupBy("link").agg(F.min("src").alias("dst"))
    link_edges = lookup(place_links, min_id_per_link, ["link"]).select("src", "dst")

    keyed_points = filter_valid_points(catalog).select(
        F.col("place_id").alias("node"), name_key("name").alias("key"), *_POINT_COLUMNS
    )
    cell_members, cross_cell_edges = link_close_points(
        keyed_points.filter(F.col("key") != ""), radius_m, ["key"]
    )
    edges = link_edges.union(cell_members.select("node", "anchor")).union(
        cross_cell_edges
    )

    components = connected_components(edges).withColumnRenamed("node", "place_id")
    assignments = catalog.join(components, "place_id", "left").select(
        *PLACE_ORDER, F.coalesce("component", "place_id").alias("attraction_id")
    )
    group_stats = assignments.groupBy("attraction_id").agg(
        F.count("*").alias("members"), F.max(F.struct(*PLACE_ORDER)).alias("newest")
    )
    is_latest = (F.col("place_id") == F.col("newest.place_id")).alias("chosen")
    with_stats = lookup(assignments, group_stats, ["attraction_id"])
    return with_stats.select("place_id", "attraction_id", "members", is_latest)


def find_similar_names(catalog: DataFrame, min_similarity: float) -> DataFrame:
    """Find pairs of near-duplicate names within a county by trigram similarity of their keys."""
    name_keys = catalog.dropna(subset=list(_AREA_COLUMNS)).select(
        *_AREA_COLUMNS, name_key("name").alias("key")
    )
    return find_similar_keys(name_keys, _AREA_COLUMNS, min_similarity)


def find_hotspots(catalog: DataFrame, radius_m: int, min_places: int) -> DataFrame:
    """Return the DBSCAN role and cluster ID of each place with a valid point."""
    points = filter_valid_points(catalog).select(
        F.col("place_id").alias("node"), *_POINT_COLUMNS
    )
    clustered = dbscan(points, radius_m, min_places)
    return clustered.select("node", "role", "cluster").toDF(
        "place_id", "role", "hotspot_id"
    )


def region_centres(catalog: DataFrame, num_regions: int) -> DataFrame:
    """Cluster places into ``num_regions`` regions with k-means and return their centres.

    Each ``region_id`` is the lowest ``place_id`` in the region.
    """
    if not 1 <= num_regions <= MAX_REGIONS:
        raise ValueError(f"the number of regions must be from 1 to {MAX_REGIONS}")
    places = filter_valid_points(catalog).select("place_id", *_POINT_COLUMNS)
    centres = kmeans.fit_centres(places, num_regions)
    centre_point = F.lit(list(map(list, centres))).cast("array<array<double>>")[
        F.col("centre")
    ]
    return (
        kmeans.with_nearest_centre(places, centres)
        .groupBy("centre")
        .agg(F.min("place_id").alias("region_id"), F.count("*").alias("places"))
        .select(
            "region_id",
            centre_point[0].alias("centre_lat"),
            centre_point[1].alias("centre_lng"),
            "places",
        )
    )


def assign_regions(places: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the ID and centre of the nearest `region_centres` row to places with a valid point."""
    regions = centres.select("region_id", "centre_lat", "centre_lng")
    region_rows = sorted(regions.take(MAX_REGIONS + 1))
    if len(region_rows) > MAX_REGIONS:
        raise ValueError(f"places can be assigned to at most {MAX_REGIONS} regions")
    assigned = kmeans.with_nearest_centre(
        filter_valid_points(places), [region[1:] for region in region_rows]
    )
    region_cols = {
        name: F.lit([region[name] for region in region_rows]).cast(f"array<{dtype}>")[
            F.col("centre")
        ]
        for name, dtype in regions.dtypes
    }
    return assigned.withColumns(region_cols).drop("centre")
