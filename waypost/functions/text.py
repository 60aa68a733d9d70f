"""String helpers and normalized keys for matching names and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """True unless the text is null or empty. Whitespace counts as content."""
    value = F.col(text) if isinstance(text, str) else text
    return value.isNotNull() & (value != "")


def is_blank(text: Column | str) -> Column:
    """True if the text is null, empty or contains only spaces."""
    return F.trim(null_to_empty(text)) == ""


def substring_after_last(text: Column, marker: str) -> Column:
    """Return the substring after the last ``marker``, or the whole text if it is absent."""
    return F.substring_index(text, marker, -1)


def substring_before_first(text: Column, marker: str) -> Column:
    """Return the substring before the first ``marker``, or the whole text if it is absent."""
    return F.substring_index(text, marker, 1)


def without(text: Column, substring: str) -> Column:
    return F.replace(text, F.lit(substring), F.lit(""))


def count_occurrences(text: Column, substring: str) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(without(text, substring))
    return (removed_bytes / len(substring.encode())).cast("int")


def collapse(text: Column) -> Column:
    """Collapse each run of spaces, tabs and line feeds to one space. Other whitespace is kept."""
    return F.regexp_replace(text, "[ \t\n]+", " ")


def normalize_whitespace(text: Column) -> Column:
    return F.trim(collapse(text))


def name_key(name: Column | str) -> Column:
    """Normalize a name to its lowercase ASCII letters and digits."""
    return F.lower(F.regexp_replace(null_to_empty(name), r"\P{Alnum}+", ""))


def address_key(address: Column | str) -> Column:
    """Normalize an address to lowercase, single-spaced words and numbers. Accents are kept."""
    return F.trim(F.regexp_replace(F.lower(address), r"[^\p{L}0-9]+", " "))


def digits(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\D+", "")


def trigrams(text: Column | str) -> Column:
    """Return the distinct three-character substrings of the text."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))
