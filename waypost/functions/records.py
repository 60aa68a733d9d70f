"""Format, repair and parse detail lines of the form ``"url"|"name"|"address"``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from waypost.functions.text import (
    substring_after_last,
    null_to_empty,
    normalize_whitespace,
    without,
)

# The current and legacy field separators, and the end marker of a town link that prefixes a name.
SEPARATOR = "|"
LEGACY_SEPARATOR = "::"
TOWN_PREFIX_END = "a>:"

# Matches the text after an opening quote, up to the next unescaped (undoubled) quote or line end.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_SEPARATOR_PATTERN = r"(?:\||::)"
_PREFIXED_FIELD_PATTERN = f"{_SEPARATOR_PATTERN}(?:[^|:]++|:(?!:))*+"


def format_line(url: Column | str, name: Column | str, address: Column | str) -> Column:
    """Quote and join the three fields. Field contents are not escaped."""
    quote = F.lit('"')
    quoted_separator = F.lit(f'"{SEPARATOR}"')
    return F.concat(
        quote, url, quoted_separator, name, quoted_separator, address, quote
    )


def normalize_separators(line: Column) -> Column:
    return F.replace(line, F.lit(LEGACY_SEPARATOR), F.lit(SEPARATOR))


def split_prefixed_fields(line: Column) -> Column:
    """Split a malformed line into fields, each prefixed by its separator (a pipe for the first)."""
    return F.regexp_extract_all(
        F.concat(F.lit(SEPARATOR), line), F.lit(_PREFIXED_FIELD_PATTERN), 0
    )


def strip_leading_separator(fields: Column) -> Column:
    """Strip the leading separator from one or more joined fields from `split_prefixed_fields`."""
    return F.regexp_replace(fields, f"^{_SEPARATOR_PATTERN}", "")


def split_fields(line: Column) -> list[Column]:
    """Split a malformed line with unreliable quoting into URL, name and address.

    Splits on every separator, even inside quotes. A line without one is used for all three fields.
    """
    text = normalize_separators(line)
    parts = (
        F.split_part(text, F.lit(SEPARATOR), F.lit(position)) for position in (1, 2, 3)
    )
    return [F.when(text.contains(SEPARATOR), part).otherwise(text) for part in parts]


def clean_field(value: Column) -> Column:
    """Remove double quotes, then collapse and trim whitespace."""
    return normalize_whitespace(without(value, '"'))


def clean_name(name: Column) -> Column:
    """Strip a town link prefix such as ``<a href="/al">Elm</a>:``, then apply `clean_field`."""
    return clean_field(substring_after_last(name, TOWN_PREFIX_END))


def split_quoted_fields(line: Column) -> Column:
    """Split a line on unquoted pipes, keeping the quotes. An empty line yields no fields."""
    text = F.regexp_replace(line, r"\r\z", "")
    field_pattern = F.lit(rf'\|((?:"{_QUOTED_TEXT_PATTERN}"?)?[^|]*+)')
    prefixed_line = F.when(text == "", "").otherwise(F.concat(F.lit(SEPARATOR), text))
    return F.regexp_extract_all(prefixed_line, field_pattern, 1)


def unquote(field: Column) -> Column:
    """Unquote a `split_quoted_fields` field, '' if null. Text after the closing quote is literal."""
    pattern = f'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    value = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    # Fast path: most fields contain only the enclosing quotes and can skip the regex.
    stripped = without(field, '"')
    fast_path = F.when(field == F.concat(F.lit('"'), stripped, F.lit('"')), stripped)
    return null_to_empty(fast_path.when(field.startswith('"'), value).otherwise(field))


def types_text(types: Column) -> Column:
    """Place types as the CSV spells them: ``['museum', 'park']``. Null elements are left out."""
    serialized = F.concat(F.lit("['"), F.array_join(types, "', '"), F.lit("']"))
    return F.when(types.isNotNull() & F.array_max(types).isNull(), "[]").otherwise(
        serialized
    )
