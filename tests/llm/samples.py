"""Helpers for building small test corpora. All words and texts are synthetic."""

import re
from itertools import product

from tests.samples import make_df
from waypost.llm.corpus import SCHEMAS

VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiou", "lnrs", "aeiou", "kmt")
]
# Texts that commonly expose bugs: no words, unusual whitespace and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\x00 \x1c \x85 a\u00a0b \u2028",
    "ÀÉ İß 🦖 漢字\r\n",
    "x" * 5_000,
]


def random_text(rng, num_words):
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts_df(spark, texts):
    """Build a ``doc_id, text`` DataFrame from a list of texts or (id, text) pairs."""
    pairs = [
        item if isinstance(item, tuple) else (n, item) for n, item in enumerate(texts)
    ]
    return make_df(spark, "doc_id bigint, text string", pairs)


def make_corpus_df(spark, table_name, rows):
    return make_df(spark, SCHEMAS[table_name], rows)


def add_conflicting_columns(df, *names):
    """Add columns whose names need quoting or collide with an operator's own columns."""
    column_names = ["_spread", "count", "row", "a.b", "odd name", *names]
    return df.selectExpr("*", *(f"'clutter' AS `{name}`" for name in column_names))
