"""Parse free-form address text, with or without commas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waypost.functions.text import address_key

# Maps spelling variants of words in road names to a canonical abbreviation.
ROAD_ABBREVIATIONS = {
    "street": "st",
    "str": "st",
    "road": "rd",
    "avenue": "ave",
    "av": "ave",
    "drive": "dr",
    "lane": "ln",
    "boulevard": "blvd",
    "parkway": "pkwy",
    "court": "ct",
    "highway": "hwy",
    "route": "hwy",
    "milepost": "mile",
    "mi": "mile",
    "mm": "mile",
}

# Street and town, then an optional state code and an optional postal code.
_ADDRESS_SUFFIX_PATTERN = r"^(.*?)(?: ([a-z]{2}))?(?: ([0-9]{5})(?: [0-9]{4})?)?$"
_HOUSE_NUMBER_PATTERN = r"^([0-9]+) (.+)$"
_MILE_MARKER_PATTERN = r"^(.+) mile ?(?:marker )?([0-9]+)$"


def words(address: Column | str) -> Column:
    """Return the address key, with ampersands replaced by "and" to preserve intersections."""
    return address_key(F.regexp_replace(address, "&(?:amp;)?", " and "))


def split_address_suffix(key: Column) -> dict[str, Column]:
    """Split a `words` key into ``body``, ``region`` and ``postal_code``; missing parts are ''."""
    names = ("body", "region", "postal_code")
    return {
        name: F.regexp_extract(key, _ADDRESS_SUFFIX_PATTERN, group)
        for group, name in enumerate(names, 1)
    }


def word_count(text: Column) -> Column:
    return F.size(F.split(text, " "))


def street_town_splits(body: Column, max_town_words: int) -> Column:
    """Return all splits into a ``street`` and a ``town_text`` of up to ``max_town_words`` words."""

    def build_split(num_town_words: Column) -> Column:
        town = F.call_function("substring_index", body, F.lit(" "), -num_town_words)
        street = F.rtrim(F.left(body, F.length(body) - F.length(town)))
        return F.struct(town.alias("town_text"), street.alias("street"))

    return F.transform(
        F.sequence(F.lit(1), F.least(word_count(body), F.lit(max_town_words))),
        build_split,
    )


def single_deletion_variants(text: Column) -> Column:
    """Return the text and its single-character deletions. Similar spellings share a variant."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda pos: F.overlay(text, F.lit(""), pos, 1),
        )
    )


def abbreviate_road_words(street: Column) -> Column:
    abbreviations = F.map_from_arrays(
        F.lit(list(ROAD_ABBREVIATIONS)), F.lit(list(ROAD_ABBREVIATIONS.values()))
    )
    abbreviated = F.transform(
        F.split(street, " "), lambda word: F.coalesce(abbreviations[word], word)
    )
    return F.array_join(abbreviated, " ")


def parse_street(street: Column) -> dict[str, Column]:
    """Parse a street into sorted ``roads`` (two at an intersection) and house or mile ``number``."""

    def extract_group(mile_group: int, house_group: int) -> Column:
        mile_match = F.when(
            street.rlike(_MILE_MARKER_PATTERN),
            F.regexp_extract(street, _MILE_MARKER_PATTERN, mile_group),
        )
        return mile_match.when(
            street.rlike(_HOUSE_NUMBER_PATTERN),
            F.regexp_extract(street, _HOUSE_NUMBER_PATTERN, house_group),
        )

    roads = F.array_remove(
        F.split(F.coalesce(extract_group(1, 2), street), " (?:and|at) ", 2), ""
    )
    return {
        "roads": F.sort_array(F.array_distinct(roads)),
        "number": extract_group(2, 1).try_cast("bigint"),
    }
