"""Detect a host's template text using statistics from all of its pages.

A cohort may contain only one page with a given layout, which is not enough to distinguish that
layout's boilerplate from its article. Distinct articles (``story``) containing each text are
therefore counted across the whole host. Slots are not shared between cohorts, so a text's location
(``place``) is its label path from the root, which is the same for all texts in a slot.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from waypost.llm.article_slots import COPIES_SHARE, FAIR_SHARE, article_fingerprint
from waypost.llm.html_blocks import TEXT, Node, parse_page
from waypost.llm.tasks import map_batches, rows_to_batch, slice_by_text_bytes
from waypost.llm.words import as_strings
from waypost.llm.wrappers import label_of
from waypost.operators.keyed import lookup
from waypost.workspace import ScratchSpace, materialize

_HTML_BYTES_PER_BATCH = 1 << 20
_NUMERIC_COLUMNS = ["cohort", "story", "place", "text", "size", "unlinked"]
_TEXT_RUN_SCHEMA = pa.schema(
    {"host": pa.string(), **dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())}
)


def find_template_texts(pages: DataFrame) -> DataFrame:
    """Return ``host, cohort, place, text`` for template text in ``pages`` (``host, cohort, html``).

    A text is template text if most of the host's articles contain it at any path. It also qualifies
    if several articles contain it at the same path, and either they are the majority of articles
    with that path or the path has little unique non-link text. This excludes paragraphs shared by
    only a few articles. Hosts whose pages are all near-duplicates produce no rows.
    """
    path_keys = ["host", "place"]
    text_keys = ["host", "text"]
    path_text_keys = [*path_keys, "text"]
    with ScratchSpace() as scratch:
        text_runs = scratch.store(
            map_batches(
                pages.select("host", "cohort", "html"),
                _extract_text_runs,
                _TEXT_RUN_SCHEMA,
            )
        )
        article_count = F.count_distinct("story")
        max_lengths = (F.max(name).alias(name) for name in ("size", "unlinked"))
        text_stats = scratch.store(
            text_runs.groupBy(*path_text_keys).agg(
                article_count.alias("here"), *max_lengths
            )
        )
        unique_chars = F.sum(F.when(F.col("here") == 1, F.col("unlinked")).otherwise(0))

        is_static = (unique_chars < FAIR_SHARE * F.sum("size")).alias("is_fixed")
        path_repeats = lookup(
            text_stats.filter("here > 1"),
            text_stats.groupBy(*path_keys).agg(is_static),
            path_keys,
        )
        path_repeats = lookup(
            path_repeats,
            text_runs.groupBy(*path_keys).agg(article_count.alias("total")),
            path_keys,
        )
        path_repeats = path_repeats.filter("is_fixed OR here > total / 2")

        host_repeats = (
            text_runs.groupBy(*text_keys)
            .agg(article_count.alias("anywhere"))
            .filter("anywhere > 2")
        )
        host_repeats = lookup(
            host_repeats,
            text_runs.groupBy("host").agg(article_count.alias("total")),
            ["host"],
        )
        host_repeats = lookup(
            text_stats,
            host_repeats.filter("anywhere > total / 2"),
            text_keys,
            "left_semi",
        )

        has_unique_content = (unique_chars > COPIES_SHARE * F.sum("unlinked")).alias(
            "varies"
        )
        eligible_hosts = (
            text_stats.groupBy("host").agg(has_unique_content).filter("varies")
        )
        template_texts = path_repeats.select(*path_text_keys).union(
            host_repeats.select(*path_text_keys)
        )
        template_texts = scratch.store(
            lookup(template_texts, eligible_hosts, ["host"], "left_semi")
        )
        template_runs = lookup(
            text_runs.select("cohort", *path_text_keys),
            template_texts,
            path_text_keys,
            "left_semi",
        )
        return materialize(
            template_runs.select("host", "cohort", "place", "text").distinct()
        )


def iter_hashed_text_runs(page: Node) -> Iterator[tuple[Node, tuple[int, int]]]:
    """Yield each text run on a page with the hashes of its label path and its text."""
    queue = [(page, 0)]
    for node, path_hash in queue:
        if node.markup.tag == TEXT:
            yield node, (path_hash, _hash(node.text))
        else:
            queue += [
                (child, _hash(label_of(child), path_hash)) for child in node.children
            ]


def _extract_text_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["html"], _HTML_BYTES_PER_BATCH):
            hosts, htmls = (as_strings(batch[name][chunk]) for name in ("host", "html"))
            rows = set()
            for host, cohort, html in zip(
                hosts, batch["cohort"][chunk].to_pylist(), htmls
            ):
                page = parse_page(html)
                article_hash = _hash("\n".join(article_fingerprint(page.walk())))
                rows.update(
                    (
                        host,
                        cohort,
                        article_hash,
                        *key,
                        len(run.text),
                        len(run.text) - run.linked,
                    )
                    for run, key in iter_hashed_text_runs(page)
                )
            yield rows_to_batch(rows, _TEXT_RUN_SCHEMA)


def _hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash of ``text``, so that it fits in a signed bigint."""
    return xxh3_64_intdigest(text.encode(), seed) >> 1
