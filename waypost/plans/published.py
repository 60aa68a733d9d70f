"""Merge, validation and summary transformations for the published catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions.display import display_name
from waypost.functions.geo import is_valid_point
from waypost.functions.text import is_blank, is_non_empty, null_to_empty
from waypost.model import FILE_KEYS, PLACE_FIELDS, PLACE_FIELDS_SCHEMA, PLACE_ORDER
from waypost.operators.keyed import latest, lookup, rollup, top_n_per_key
from waypost.workspace import materialize

MERGED_VALUE_COLUMNS = (*FILE_KEYS, "name", *PLACE_FIELDS, "as_of")
MERGED_SCHEMA = (
    "link string, site_id bigint, state_code string, name string, "
    f"{PLACE_FIELDS_SCHEMA}, as_of timestamp"
)


def get_latest_per_link(df: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Return the latest row by ``order`` per non-empty link, with ``order[0]`` as ``as_of``."""
    dated_df = df.filter(is_non_empty("link")).withColumn("as_of", F.col(order[0]))
    versions_df = dated_df.select(
        "link", *MERGED_VALUE_COLUMNS, F.struct(*order).alias("version")
    )
    return latest(versions_df, ["link"], ["version"]).drop("version")


def merge_by_link(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert by link and record each row's ``action``. Updates older than the target are ignored."""
    values = F.struct(*MERGED_VALUE_COLUMNS)
    joined_df = target_df.select("link", values.alias("stored")).join(
        updates_df.select("link", values.alias("fresh")), "link", "full"
    )
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("fresh.as_of") >= F.col("stored.as_of"), "updated")
        .otherwise("kept")
    )
    merged_values = F.when(action == "kept", F.col("stored")).otherwise(F.col("fresh"))
    merged_df = joined_df.select(
        "link", action.alias("action"), merged_values.alias("winner")
    )
    return merged_df.select("link", "action", "winner.*")


def with_rule_violations(catalog_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the release validation rules that each row violates."""
    version = F.struct(*PLACE_ORDER)
    duplicate_links_df = (
        catalog_df.filter(~is_blank("link"))
        .groupBy("link")
        .agg(F.max(version).alias("newest"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    known_states_df = states_df.select(
        F.col("state_name").alias("state"), F.lit(True).alias("known")
    ).distinct()
    rules = {
        "no_name": is_blank("name"),
        "no_address": is_blank("formatted_address"),
        "no_link": is_blank("link"),
        "bad_point": ~is_valid_point(),
        "no_area": F.col("county").isNull() | F.col("state").isNull(),
        "unknown_state": F.col("state").isNotNull() & F.col("known").isNull(),
        "repeated_link": version < F.col("newest"),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    joined_df = lookup(catalog_df, duplicate_links_df, ["link"]).join(
        known_states_df, "state", "left"
    )
    return joined_df.select(*catalog_df.columns, violations.alias("rules"))


def build_display_names(catalog_df: DataFrame) -> DataFrame:
    display_df = catalog_df.withColumn("display_name", display_name("name"))
    is_changed = F.col("display_name") != null_to_empty("name")
    return display_df.select("place_id", "display_name", is_changed.alias("changed"))


def rollup_by_area(places_df: DataFrame) -> DataFrame:
    """Count places and distinct links, addresses and sites by county, by state and overall."""
    aggregations = {
        "places": F.count("*"),
        "links": F.count_distinct(F.nullif("link", F.lit(""))),
        "addresses": F.count_distinct("formatted_address"),
        "sites": F.count_distinct("site_id"),
    }
    return rollup(places_df, {"state": "state", "county": "county"}, aggregations)


def get_top_types_by_state(catalog_df: DataFrame, top_n: int) -> DataFrame:
    """Return each state's ``top_n`` place types with their ``share`` and ``lift`` over all states."""
    # Add a null type to every row so that the same aggregation also yields the state totals.
    types = F.array_union(
        F.coalesce("types", F.array()), F.array(F.lit(None).cast("string"))
    )
    exploded_df = catalog_df.dropna(subset=["state"]).select(
        "state", F.explode(types).alias("place_type")
    )
    counts_df = materialize(
        exploded_df.groupBy("state", "place_type").agg(F.count("*").alias("places"))
    )
    state_totals_df = counts_df.filter(F.isnull("place_type")).select(
        "state", F.col("places").alias("size")
    )
    type_totals_df = counts_df.groupBy("place_type").agg(
        F.sum("places").alias("everywhere")
    )
    catalog_size = state_totals_df.agg(F.sum("size")).scalar()

    order = [F.desc("places"), "place_type"]
    ranked_df = top_n_per_key(
        counts_df.dropna(subset=["place_type"]), ["state"], order, top_n, "type_rank"
    )
    share = F.col("places") / F.col("size")
    return lookup(
        ranked_df.join(state_totals_df, "state"), type_totals_df, ["place_type"]
    ).select(
        "state",
        "type_rank",
        "place_type",
        "places",
        share.alias("share"),
        (share / (F.col("everywhere") / catalog_size)).alias("lift"),
    )
