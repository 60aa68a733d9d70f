"""Input table schemas and shared helpers for document deduplication and word splitting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.session import get_shuffle_partitions
from waypost.sources.tables import read_validated_parquet, get_table_path
from waypost.workspace import materialize

# Word delimiters: a word is a sequence of any other characters.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS`, validating that it exists and has the declared columns."""
    return read_validated_parquet(spark, get_table_path(data_dir, name), SCHEMAS[name])


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Cast ``key`` to bigint and deduplicate on it, for operators that identify rows by key.

    Rows with a null key are dropped. Among duplicates, the row with the greatest ``content`` is
    kept. If there are no duplicates, only the key column is shuffled.
    """
    df = df.filter(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("bigint"))
    duplicate_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if duplicate_keys.isEmpty():
        return df
    max_row = F.max_by(F.struct("*"), F.struct(content)).alias("row")
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return df.join(duplicate_keys, key, "left_anti").unionByName(deduplicated)


def split_words(text: Column) -> Column:
    """Split ``text`` on whitespace, returning an empty array for null."""
    return F.array_remove(
        F.split(F.coalesce(text, F.lit("")), f"[{WHITESPACE_CHARS}]"), ""
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace in ``text`` to a single space and trim the result."""
    pattern = rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]"
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), pattern, " "))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def compute_num_groups(spark: SparkSession, total: int, per_group: int) -> int:
    """Return ``ceil(total / per_group)``, but at least the shuffle partition count so none is idle."""
    return max(get_shuffle_partitions(spark), -(-total // per_group))
