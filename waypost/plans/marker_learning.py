"""Learn a site's new extraction markers after a redesign.

A training example is a page that still contains a previously extracted value but on which
extraction now fails. Candidate markers are generated from the markup around the value and validated
on the example with the standard extraction rule. For each site and field, the marker pair that
recovers the most known values is selected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import markup
from waypost.functions.markup import DEFAULT_MARKERS, Markers
from waypost.functions.text import collapse, is_blank, normalize_whitespace
from waypost.model import FETCH_ORDER
from waypost.operators.keyed import latest, lookup
from waypost.plans.listings import looks_like_listing
from waypost.plans.pages import is_http_ok
from waypost.workspace import materialize

_FIELDS = ("name", "address")
_SITE_FIELD_KEYS = ("site_id", "field")
_EXAMPLE_KEYS = (*_SITE_FIELD_KEYS, "url", "line_no")
# A token is a tag or the text between tags. A start marker is any single token before the value;
# an end marker is a sequence of tokens after it.
_TOKEN_PATTERN = "<[^<>]*>|[^<>]+"


def field_extraction_status(
    crawl: DataFrame, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Return the extraction status of each ``field`` on each current detail page.

    ``lost`` is true if extraction yields a blank value, and ``known`` is the last non-blank value.
    HTML is kept for lost fields only, so it is never shuffled for pages where extraction succeeds.
    """
    html = F.col("html")
    fetch_order = F.struct(*FETCH_ORDER)
    fetches = crawl.filter(is_http_ok() & ~looks_like_listing()).withColumns(
        {
            "name": markup.extract_page_name(html, markers),
            "address": markup.extract_page_address(html, markers),
        }
    )
    html_if_failed = F.when(is_blank("name") | is_blank("address"), html).alias("html")
    projected = fetches.select("url", "site_id", *FETCH_ORDER, *_FIELDS, html_if_failed)
    pages = projected.groupBy("url").agg(
        F.max_by(
            F.struct("site_id", "fetched_at", "html", *_FIELDS), fetch_order
        ).alias("now"),
        *(
            F.max_by(field, F.when(~is_blank(field), fetch_order)).alias(field)
            for field in _FIELDS
        ),
    )
    status_structs = (
        F.struct(
            F.lit(field).alias("field"),
            is_blank(f"now.{field}").alias("lost"),
            normalize_whitespace(F.col(field)).alias("known"),
        )
        for field in _FIELDS
    )
    field_status = pages.select(
        "url",
        "now.site_id",
        "now.fetched_at",
        "now.html",
        F.inline(F.array(*status_structs)),
    )
    return materialize(field_status.withColumn("html", F.when(F.col("lost"), html)))


def learned_markers(
    field_status: DataFrame, min_examples: int, markers: Markers = DEFAULT_MARKERS
) -> DataFrame:
    """Return the new ``start_marker`` and ``end_marker`` of each redesigned site and field.

    The pair must recover the known value on at least ``min_examples`` pages and on a majority of
    the site's ``examples``: its pages with a known value fetched since the change. This prevents a
    few corrupt downloads from being mistaken for a redesign.
    """

    def extracts_known_value(column_name: str) -> Column:
        return normalize_whitespace(_extract_field(column_name)) == F.col("known")

    examples = field_status.dropna(subset=["known"])
    votes = (
        _candidate_marker_pairs(examples.filter("lost"), min_examples, markers)
        .filter(
            F.when(
                extracts_known_value("line"), extracts_known_value("html")
            ).otherwise(False)
        )
        .groupBy(*_SITE_FIELD_KEYS, "start_marker", "end_marker")
        .agg(
            F.count_distinct("url").alias("confirmed"),
            F.min("fetched_at").alias("changed_at"),
            F.max("likeness").alias("likeness"),
        )
    )
    ranking_columns = ["confirmed", "likeness", "start_marker", "end_marker"]
    best_pairs = latest(votes, _SITE_FIELD_KEYS, ranking_columns).filter(
        F.col("confirmed") >= min_examples
    )
    return (
        lookup(
            examples.select(*_SITE_FIELD_KEYS, "fetched_at"),
            best_pairs,
            _SITE_FIELD_KEYS,
            "inner",
        )
        .groupBy(
            *_SITE_FIELD_KEYS, "start_marker", "end_marker", "changed_at", "confirmed"
        )
        .agg(F.count_if(F.col("fetched_at") >= F.col("changed_at")).alias("examples"))
        .filter(F.col("confirmed") * 2 > F.col("examples"))
    )


def _candidate_marker_pairs(
    examples: DataFrame, min_votes: int, markers: Markers
) -> DataFrame:
    """Return one row per example and marker pair, with ``likeness`` (similarity to the old pair).

    Markers with fewer than ``min_votes`` pages can never be selected and are pruned before pairing.
    """
    is_name = F.col("field") == "name"
    old_start = F.when(is_name, markers.name_start).otherwise(markers.address_start)
    old_end = F.when(is_name, markers.name_end).otherwise(markers.address_end)
    lines = materialize(_extract_value_context(examples))
    # Cap end markers at the most tokens any page of the site needs: longer ones would not recover
    # any additional values.
    max_token_counts = lines.groupBy(*_SITE_FIELD_KEYS).agg(
        F.max("telling_run").alias("longest_run")
    )
    end_prefixes = F.transform(
        F.slice("after", 1, F.col("longest_run")),
        lambda _, index: F.array_join(F.slice("after", 1, index + 1), ""),
    )
    start_candidates = _filter_by_min_votes(
        lines, F.transform("before", lambda token: F.trim(token)), min_votes
    )
    end_candidates = _filter_by_min_votes(
        lookup(lines, max_token_counts, _SITE_FIELD_KEYS),
        F.array_append(end_prefixes, old_end),
        min_votes,
    )
    start = F.col("start_marker")
    end = F.col("end_marker")
    similarity = F.struct(
        (start.startswith("<") == old_start.startswith("<")).alias("same_kind"),
        (end == old_end).alias("same_end"),
        (-F.length(end)).alias("short_end"),
        (-F.levenshtein(F.left(start, F.length(old_start)), old_start)).alias(
            "similar_start"
        ),
    )
    return (
        lines.join(
            start_candidates.withColumnRenamed("markers", "starts"), list(_EXAMPLE_KEYS)
        )
        .join(end_candidates.withColumnRenamed("markers", "ends"), list(_EXAMPLE_KEYS))
        .withColumn("start_marker", F.explode("starts"))
        .withColumn("end_marker", F.explode("ends"))
        .withColumn("likeness", similarity)
    )


def _extract_value_context(examples: DataFrame) -> DataFrame:
    """Return each ``line`` containing the known value, with the tokens ``before`` and ``after`` it.

    ``telling_run`` is the number of ``after`` tokens needed to form a string unique on the page.
    """
    known_value, line = F.col("known"), F.col("line")
    lines = F.transform(markup.split_page_lines("html"), collapse)
    value_position = F.instr(line, known_value)

    def append_until_unique(acc: Column, token: Column) -> Column:
        text = F.array_join(acc, "")
        matched_bytes = F.octet_length("html") - F.octet_length(F.replace("html", text))
        is_unique = (text != "") & (matched_bytes <= F.octet_length(text))
        return F.when(is_unique, acc).otherwise(F.array_append(acc, token))

    matching_lines = F.posexplode(
        F.filter(lines, lambda text: text.contains(known_value))
    )
    token_columns = {
        "before": F.regexp_extract_all(
            F.left(line, value_position - 1), F.lit(_TOKEN_PATTERN), 0
        ),
        "after": F.regexp_extract_all(
            F.substr(line, value_position + F.length(known_value)),
            F.lit(_TOKEN_PATTERN),
            0,
        ),
    }
    unique_prefix_length = F.size(
        F.aggregate("after", F.array().cast("array<string>"), append_until_unique)
    )
    return (
        examples.select("*", matching_lines.alias("line_no", "line"))
        .withColumns(token_columns)
        .withColumn("telling_run", unique_prefix_length)
    )


def _filter_by_min_votes(
    lines: DataFrame, candidates: Column, min_votes: int
) -> DataFrame:
    """Collect each example's ``candidates`` with enough votes into ``markers``.

    A candidate needs at least ``min_votes`` distinct pages for the same site and field.
    """
    marker = F.explode(F.array_remove(F.array_distinct(candidates), "")).alias("marker")
    candidate_rows = lines.select(*_EXAMPLE_KEYS, marker)
    keys = [*_SITE_FIELD_KEYS, "marker"]
    votes = candidate_rows.groupBy(*keys).agg(F.count_distinct("url").alias("votes"))
    supported = lookup(
        candidate_rows, votes.filter(F.col("votes") >= min_votes), keys, "left_semi"
    )
    return supported.groupBy(*_EXAMPLE_KEYS).agg(
        F.collect_list("marker").alias("markers")
    )


def _extract_field(column_name: str) -> Column:
    args = F.col(column_name), F.col("start_marker"), F.col("end_marker")
    name_case = F.when(F.col("field") == "name", markup.extract_name_between(*args))
    return name_case.otherwise(markup.extract_address_between(*args))


def recover_fields(field_status: DataFrame, new_markers: DataFrame) -> DataFrame:
    """Extract values with `learned_markers` from the pages where the old markers fail."""
    is_new = ~normalize_whitespace(F.col("value")).eqNullSafe(F.col("known"))
    return (
        lookup(field_status.filter("lost"), new_markers, _SITE_FIELD_KEYS, "inner")
        .withColumn("value", _extract_field("html"))
        .filter(~is_blank("value"))
        .select("url", *_SITE_FIELD_KEYS, "value", is_new.alias("is_new"))
    )
