"""Extract the main text of web pages using per-host wrapper induction."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from waypost.llm.article_slots import SiteModel
from waypost.llm.host_templates import iter_hashed_text_runs, find_template_texts
from waypost.llm.html_blocks import Node, parse_page
from waypost.llm.tasks import map_groups, ship_library
from waypost.llm.words import as_strings
from waypost.llm.wrappers import infer_wrapper
from waypost.operators.keyed import lookup
from waypost.workspace import materialize

# Approximate maximum pages per cohort, because a single task aligns each cohort in memory.
_COHORT_PAGES = 128
_TEXT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)
_WRAPPER_SCHEMA = pa.schema(
    {"host": pa.string(), "n_pages": pa.int64(), "wrapper": pa.string()}
)


def extract_main_text(pages: DataFrame, cohort_bytes: int = 2 << 20) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``page_id, url, html``.

    The text is the article's blocks in page order, joined by blank lines, with character references
    decoded and whitespace collapsed. Large hosts are hash-partitioned into cohorts of about 128
    pages or ``cohort_bytes`` of HTML, each with its own wrapper, so every page is aligned. Template
    text is detected across all of a host's pages and passed to each cohort that contains it.

    Null or empty HTML gives an empty text, and malformed or long HTML is parsed in full. A host's
    only page is scored on markup and links alone, and URLs without a host are grouped as one host.
    Ties between article candidates go to the first. Null ids and duplicate rows are kept, other
    columns are ignored, and empty input gives an empty result.
    """
    ship_library(pages.sparkSession)
    cohort_pages = _assign_cohorts(pages, cohort_bytes)
    template = find_template_texts(cohort_pages.where(F.col("cohorts") > 1))
    cogrouped = cohort_pages.groupBy("host", "cohort").cogroup(
        template.groupBy("host", "cohort")
    )
    return cogrouped.applyInArrow(_extract_cohort_text, from_arrow_schema(_TEXT_SCHEMA))


def infer_host_wrappers(pages: DataFrame, cohort_bytes: int = 2 << 20) -> DataFrame:
    """Return ``host, n_pages, wrapper`` for each `extract_main_text` cohort, for inspection."""

    def describe_wrapper(cohort: pa.Table) -> pa.Table:
        wrapper = infer_wrapper(_parse_distinct(as_strings(cohort["html"])).values())
        return pa.table(
            [cohort["host"][:1], [len(cohort)], [str(wrapper)]], schema=_WRAPPER_SCHEMA
        )

    return map_groups(
        _assign_cohorts(pages, cohort_bytes),
        ["host", "cohort"],
        describe_wrapper,
        _WRAPPER_SCHEMA,
    )


def _assign_cohorts(pages: DataFrame, cohort_bytes: int) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    pages = pages.select(
        F.col("page_id").cast("bigint"), "url", "html", host.alias("host")
    )
    host_bytes = F.sum(
        F.greatest(F.octet_length("html"), F.lit(cohort_bytes // _COHORT_PAGES))
    )
    cohort_counts = pages.groupBy("host").agg(
        F.ceil(host_bytes / cohort_bytes).alias("cohorts")
    )
    large_hosts = materialize(cohort_counts.where(F.col("cohorts") > 1))
    cohort = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("cohorts", F.lit(1))
    )
    return lookup(pages, large_hosts, ["host"]).withColumn("cohort", cohort)


def _parse_distinct(htmls: list[str]) -> dict[str, Node]:
    """Parse distinct pages, longest first, as long pages best reveal which elements can repeat."""
    return {
        html: parse_page(html)
        for html in sorted(set(htmls), key=lambda h: (-len(h), h))
    }


def _extract_cohort_text(cohort: pa.Table, template: pa.Table) -> pa.Table:
    htmls = as_strings(cohort["html"])
    pages = _parse_distinct(htmls)
    template_keys = set(
        zip(template["place"].to_pylist(), template["text"].to_pylist())
    )
    template_runs = {
        run
        for page in pages.values()
        for run, key in iter_hashed_text_runs(page)
        if key in template_keys
    }
    site_model = SiteModel(list(pages.values()), template_runs)
    texts = {
        html: "\n\n".join(site_model.article_blocks(page))
        for html, page in pages.items()
    }
    return pa.table(
        [cohort["page_id"], cohort["url"], [texts[h] for h in htmls]],
        schema=_TEXT_SCHEMA,
    )
