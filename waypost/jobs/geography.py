"""Geospatial jobs on the published catalogue."""

from pyspark.sql import DataFrame, SparkSession

from waypost.plans import geography, highways
from waypost.sources.editions import publish
from waypost.sources.tables import read_table, read_tables
from waypost.workspace import materialize


def nearest_places(
    spark: SparkSession, data_dir: str, count: int = 5, radius_m: int = 25_000
) -> DataFrame:
    """List the nearest other attractions for every place."""
    return geography.neighbours(
        read_table(spark, data_dir, "catalog_places"), count, radius_m
    )


def attractions_along_highways(
    spark: SparkSession,
    data_dir: str,
    radius_m: int = 5_000,
    max_stretch_m: int = 25_000,
) -> DataFrame:
    """Match each attraction near a highway to the closest segment between two mileposts.

    Mileposts come from the road survey, ``road_responses``. Ties on distance are broken by state,
    town, highway and mile, in ascending order.
    """
    catalog, road_survey = read_tables(
        spark, data_dir, "catalog_places", "road_responses"
    )
    return highways.roadside_guide(catalog, road_survey, radius_m, max_stretch_m)


def backfill_counties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius_m: int = 25_000,
) -> DataFrame:
    """Impute missing counties from the nearest place with one, and write ``backfilled_catalog``.

    Returns the places that lacked a county, each with the donor place that supplied the value.
    """
    catalog = read_table(spark, data_dir, "catalog_places")
    donor_matches = materialize(geography.find_county_donors(catalog, radius_m))
    publish(
        geography.with_imputed_areas(catalog, donor_matches),
        out_dir,
        "backfilled_catalog",
    )
    return donor_matches


def coordinate_outliers(
    spark: SparkSession,
    data_dir: str,
    min_places: int = 5,
    min_distance_m: int = 200_000,
) -> DataFrame:
    """Find places far from the rest of their county: bad coordinates or a forward-filled county."""
    catalog = read_table(spark, data_dir, "catalog_places")
    return geography.find_outliers(catalog, min_places, min_distance_m)


def map_tile_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zooms: tuple[int, ...] = (4, 8, 12),
) -> DataFrame:
    """Count places per web map tile for density maps; write ``map_tiles`` partitioned by zoom."""
    tiles = geography.tile_counts(read_table(spark, data_dir, "catalog_places"), zooms)
    return publish(tiles, out_dir, "map_tiles", partition_by="zoom")


def merge_duplicate_attractions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, radius_m: int = 500
) -> DataFrame:
    """Group duplicate rows by attraction, and write one row per group to ``attractions``."""
    catalog = read_table(spark, data_dir, "catalog_places")
    groups = materialize(geography.attractions(catalog, radius_m))
    publish(
        catalog.join(groups.filter("chosen").drop("chosen"), "place_id"),
        out_dir,
        "attractions",
    )
    return groups


def approx_similar_names(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.7
) -> DataFrame:
    """Fuzzy-match names within each county to find likely duplicate attractions."""
    return geography.find_similar_names(
        read_table(spark, data_dir, "catalog_places"), min_similarity
    )


def attraction_hotspots(
    spark: SparkSession, data_dir: str, radius_m: int = 1_000, min_places: int = 5
) -> DataFrame:
    """Find dense clusters of attractions that can be visited in one stop."""
    return geography.find_hotspots(
        read_table(spark, data_dir, "catalog_places"), radius_m, min_places
    )


def touring_regions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 20
) -> DataFrame:
    """Cluster the catalogue into compact regions, ignoring state borders.

    Writes ``region_centres``, which `waypost.plans.geography.assign_regions` can apply to new rows.
    """
    catalog = read_table(spark, data_dir, "catalog_places")
    centres = publish(
        geography.region_centres(catalog, count), out_dir, "region_centres"
    )
    assignments = geography.assign_regions(catalog, centres)
    return assignments.select("place_id", "region_id", "centre_lat", "centre_lng")
