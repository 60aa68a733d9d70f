"""Store a DataFrame of pages as WARC archives with deduplicated payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm.corpus import deduplicate_by_id
from waypost.llm.warc_source import read_warc, write_warc
from waypost.operators.keyed import lookup
from waypost.workspace import ScratchSpace, materialize

RESPONSE, REVISIT = "response", "revisit"
_PAGE_HEADER = "Waypost-Page-ID"
# The standard WARC profile for revisit records that were deduplicated by payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The base-32 alphabets of Spark's conv() and RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    archived_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row, with the HTML as its UTF-8 payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    ID is written as the response and the others as revisit records that refer to it. Null HTML
    becomes an empty payload, long HTML is never truncated, and a null URL is replaced by a URN.
    Page IDs are handled by `deduplicate_by_id`, other columns are ignored, and empty input produces
    an empty directory.
    """
    warc_date = (
        (archived_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    )
    pages_df = deduplicate_by_id(
        pages_df.select("page_id", "url", "html"), "page_id", "html"
    )
    pages_df = pages_df.withColumn(
        "payload", F.coalesce("html", F.lit("")).cast("binary")
    ).drop("html")
    with ScratchSpace() as scratch:
        # The archive identifies payloads by SHA-1, but deduplication needs a collision-resistant hash.
        digests_df = scratch.store(
            pages_df.filter(F.length("payload") >= min_revisit_bytes).select(
                "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
            )
        )
        originals_df = digests_df.groupBy("digest").agg(
            F.max("page_id").alias("original")
        )
        revisits_df = lookup(digests_df, originals_df, ["digest"]).filter(
            "page_id != original"
        )
        annotated_df = pages_df.join(
            scratch.store(revisits_df.drop("digest")), "page_id", "left"
        )
        write_warc(_build_warc_records(annotated_df, warc_date), path)


def _build_warc_records(pages_df: DataFrame, warc_date: str) -> DataFrame:
    def build_record_id(id_col: str) -> Column:
        hex_digest = F.md5(F.concat(F.lit(warc_date), F.col(id_col).cast("string")))
        return F.regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    page_id = F.col("page_id").cast("string")
    is_revisit = F.col("original").isNotNull()
    profile = F.when(is_revisit, _REVISIT_PROFILE)
    return pages_df.select(
        F.when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        build_record_id("page_id").alias("record_id"),
        F.lit(warc_date).alias("date"),
        F.coalesce("url", F.concat(F.lit("urn:waypost:page:"), page_id)).alias(
            "target_uri"
        ),
        build_record_id("original").alias("refers_to"),
        F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))).alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.create_map(
            F.lit(_PAGE_HEADER), page_id, F.lit("WARC-Profile"), profile
        ).alias("headers"),
        F.concat(F.lit(_HTTP_HEADERS), F.length("payload").cast("string")).alias(
            "http_headers"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to`` per archived page.

    Sizes and digests are computed from the stored payloads, not read from the headers. A revisit
    inherits them from the response it ``refers_to``, or gets nulls if that response is missing.
    """
    page_id = F.col("headers")[_PAGE_HEADER.lower()].try_cast("bigint").alias("page_id")
    responses_df = materialize(
        read_warc(spark, path)
        .filter(F.col("record_type") == RESPONSE)
        .select(
            page_id,
            F.length("payload").cast("bigint").alias("payload_bytes"),
            base32_sha1(F.col("payload")).alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisits_df = materialize(
        read_warc(spark, path, payloads=False)
        .filter(F.col("record_type") == REVISIT)
        .select(page_id, "record_type", F.col("refers_to").alias("record_id"))
    )
    targets_df = responses_df.drop("record_type").withColumnRenamed(
        "page_id", "refers_to"
    )
    resolved_df = lookup(revisits_df, targets_df, ["record_id"])
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )


def base32_sha1(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used by WARC. Every 10 hex digits map to 8 Base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in range(1, 40, 10)
        )
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    return F.translate(
        F.transform(F.array(F.sha1(payload)), hex_to_base32)[0], *_BASE32_DIGITS
    )
