"""Extract fields from the HTML of guide pages.

Pages are scanned line by line for literal markers rather than parsed into a DOM, so truncated and
malformed pages still yield partial results. Every pattern runs in time linear in the page size.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from waypost.functions.text import (
    substring_after_last,
    substring_before_first,
    collapse,
    null_to_empty,
    normalize_whitespace,
    without,
)


@dataclass(frozen=True)
class Markers:
    """Literal, case-sensitive delimiters around each value. The defaults match the guide sites."""

    item: str = "<li><span> <a href="
    town_start: str = "<strong>"
    town_end: str = ":</strong>"
    link_start: str = '<a href="'
    link_end: str = '">'
    anchor_end: str = "</a>"
    name_start: str = "<h1>"
    name_end: str = "</h1"
    address_start: str = "Address:"
    address_end: str = "</a></dd><dt>"


DEFAULT_MARKERS = Markers()


def split_page_lines(html: Column | str) -> Column:
    """Split a page on line feeds. Carriage returns are preserved."""
    return F.split(html, "\n")


def extract_listing_entry(line: Column, markers: Markers = DEFAULT_MARKERS) -> Column:
    """Cut a listing line down to its town, link and name: ``Elm <a href="/story/1">Giant Egg``."""
    from_town = without(
        substring_after_last(line, markers.town_start), markers.town_end
    )
    return substring_before_first(from_town, markers.anchor_end)


def extract_entry_link(entry: Column, markers: Markers = DEFAULT_MARKERS) -> Column:
    """Extract the target of an entry's last link. An entry without a link is returned unchanged."""
    return substring_before_first(
        substring_after_last(entry, markers.link_start), markers.link_end
    )


def extract_item_links(line: Column) -> Column:
    """Extract all hrefs on a line that opens a list item, ignoring case, spacing and quote style."""
    item = F.when(line.rlike(r"(?i)<li[ \t>]"), line).otherwise("")
    return F.regexp_extract_all(item, F.lit(r"""(?i)href *= *["']([^"']*+)"""), 1)


def extract_page_name(html: Column, markers: Markers = DEFAULT_MARKERS) -> Column:
    """Extract the attraction's name from a detail page, or '' if it is missing."""
    return extract_name_between(
        html, markers.name_start, markers.name_end, markers.anchor_end
    )


def extract_page_address(html: Column, markers: Markers = DEFAULT_MARKERS) -> Column:
    """Extract the attraction's address from a detail page, or '' if it is missing."""
    return extract_address_between(html, markers.address_start, markers.address_end)


def extract_headings(html: Column, start: Column | str, end: Column | str) -> Column:
    """Extract the headings from all lines and join them with line feeds."""
    return F.array_join(_extract_spans(html, start, end), "\n")


def extract_name_between(
    html: Column,
    start: Column | str,
    end: Column | str,
    anchor_end: str = DEFAULT_MARKERS.anchor_end,
) -> Column:
    """Join the headings into one line and strip the breadcrumb links that precede the name."""
    return substring_after_last(
        normalize_whitespace(extract_headings(html, start, end)), anchor_end
    )


def extract_address_between(
    html: Column, start: Column | str, end: Column | str
) -> Column:
    """Join the text after the last tag of each marked span. Spaces are trimmed later, in cleanup."""
    spans = F.array_join(_extract_spans(html, start, end), "\n")
    span_texts = F.regexp_replace(spans, "(?dm)^.*>", "")
    return collapse(F.rtrim(span_texts, F.lit("\n")))


def _extract_spans(html: Column, start: Column | str, end: Column | str) -> Column:
    """Extract each line's non-empty text between the first ``start`` and last ``end`` after it."""
    # A match always consumes the rest of its line, so an unclosed marker is never rescanned.
    pattern = F.concat(
        _escape_regex(start), F.lit("(?d)(?:(.+)"), _escape_regex(end), F.lit(")?.*")
    )
    return F.array_remove(F.regexp_extract_all(null_to_empty(html), pattern, 1), "")


def _escape_regex(marker: Column | str) -> Column:
    return F.regexp_replace(F.lit(marker), r"\p{Punct}", r"\\$0")


def extract_page_links(html: Column | str) -> Column:
    """Extract the distinct targets of a page's ``<a href="...">`` links."""
    return F.array_distinct(F.regexp_extract_all(html, F.lit('<a href="([^"]*+)"'), 1))


def page_facts(html: Column | str) -> Column:
    """Extract ``<dt>label</dt><dd>value</dd>`` pairs as an array of label and plain-text value."""
    # An unclosed value consumes the rest of its line and is filtered out below.
    matches = F.regexp_extract_all(
        html, F.lit("(?dm)<dt>[^<\n]*+</dt><dd>.*?(?:</dd>|$)"), 0
    )

    def parse_fact(fact: Column) -> Column:
        label = F.regexp_extract(fact, "^<dt>([^<]*?):?<", 1)
        value = F.regexp_extract(fact, r"(?s)<dd>(.*)</dd>\z", 1)
        plain_text = F.regexp_replace(value, r"<[^>]*+>|(<[^>]*+\z)", "$1")
        return F.struct(
            label.alias("label"), normalize_whitespace(plain_text).alias("value")
        )

    return F.transform(
        F.filter(matches, lambda fact: fact.endswith("</dd>")), parse_fact
    )
