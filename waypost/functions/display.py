"""Normalize attraction names for display."""

import re
import unicodedata
from html.entities import name2codepoint

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from waypost.functions.text import null_to_empty

_ENTITY_PATTERN = re.compile(
    r"&(?:([A-Za-z0-9]+)|#0*([0-9]{1,7})|#[xX]0*([0-9A-Fa-f]{1,6}));"
)


def display_name(name: Column | str) -> Column:
    """Strip HTML tags, decode entities once, normalize to NFC and trim spaces and leading colons."""
    without_tags = F.regexp_replace(null_to_empty(name), "</?[A-Za-z][^>]*+>", " ")
    # Plain ASCII without an ampersand needs no decoding, so pass null to the Python UDF instead.
    udf_input = F.when(without_tags.rlike(r"&|[^\p{ASCII}]"), without_tags)
    decoded = F.coalesce(_unescape_and_normalize(udf_input), without_tags)
    normalized = F.regexp_replace(decoded, r"\p{IsWhite_Space}+", " ")
    return F.rtrim(F.ltrim(normalized, F.lit(": ")))


def _unescape_and_normalize(text: Column) -> Column:
    """Decode HTML 4 entities and normalize to NFC; Spark has no built-in function for either.

    The helpers are nested so that they are serialized with the UDF and executors do not need to
    import them.
    """

    def decode_entity(match: re.Match) -> str:
        name, decimal, hexadecimal = match.groups()
        if name:
            codepoint = name2codepoint.get(name, 0)
        else:
            codepoint = int(decimal) if decimal else int(hexadecimal, 16)
        return (
            chr(codepoint)
            if 0 < codepoint <= 0x10FFFF and not 0xD800 <= codepoint <= 0xDFFF
            else match[0]
        )

    def decode(value: str) -> str:
        return unicodedata.normalize("NFC", _ENTITY_PATTERN.sub(decode_entity, value))

    @F.pandas_udf("string")
    def decode_batch(values: pd.Series) -> pd.Series:
        return values.map(decode, na_action="ignore")

    return decode_batch(text)
