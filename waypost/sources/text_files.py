"""Parallel reads and writes of text files that preserve line order."""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypost.model import FILE_KEYS
from waypost.session import get_shuffle_partitions
from waypost.sources.editions import resolve_current_path
from waypost.workspace import materialize

DETAILS_SUFFIX = "_details.txt"
LISTING_SUFFIX = ".txt"
BYTE_ORDER_MARK = "\ufeff"

# Part file numbers have five digits, so name order matches write order only up to this limit.
_MAX_PART_FILES = 100_000
# The directory name that Spark uses for an empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"

FileKeyExtractor = Callable[[Column], dict[str, Column]]


def sort_for_writing(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Partition and sort rows so that part files, read in name order, are sorted by ``order``.

    Range partitioning splits a large state or file across partitions in proportion to its size.
    """
    if get_shuffle_partitions(df.sparkSession) > _MAX_PART_FILES:
        return df.repartitionByRange(_MAX_PART_FILES, *order).sortWithinPartitions(
            *order
        )
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def write_text(
    df: DataFrame,
    path: str,
    text: Column,
    partition_by: Sequence[str],
    order: Sequence[str],
    line_sep: str = "\n",
    mode: str = "error",
) -> None:
    """Write ``text`` as UTF-8 lines, partitioned by ``partition_by`` and sorted by ``order``."""
    sorted_df = sort_for_writing(df, [*partition_by, *order]).select(
        *partition_by, text.alias("value")
    )
    sorted_df.write.mode(mode).partitionBy(*partition_by).text(path, lineSep=line_sep)


def number_scanned_rows(
    scan_df: DataFrame,
    extract_keys: FileKeyExtractor,
    keys: Sequence[str],
    line_column: str | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number across the files that share ``keys``.

    ``extract_keys`` maps a file path to named columns that include ``keys``; files with a null key
    are skipped. Files are ordered by name. Only one summary row per input split is sorted, so a
    file of any size is numbered by as many tasks as it has splits.

    Spark strips the byte order mark (BOM, U+FEFF) from the start of a text file. If ``line_column``
    holds whole lines, the BOM is restored wherever the file size shows that it was present.
    """
    # Materialize the scan because split boundaries and row IDs are not stable across scans.
    rows_df = materialize(
        scan_df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("_offset"),
            F.monotonically_increasing_id().alias("_row"),
        ).withColumn("_split", F.xxhash64("_file", "_offset"))
    )
    path_columns = extract_keys(
        F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_file", "_offset")
    # Filtering directly on the keys would be pushed down to the scan and parse the path per row.
    has_keys = reduce(and_, (F.col(key).isNotNull() for key in keys))
    missing_bytes = F.col("_size") - F.sum("_bytes").over(
        Window.partitionBy(*keys, "_file")
    )
    # The BOM is three bytes long, and the last line may have no trailing line feed.
    bom_stripped = (
        missing_bytes.between(2, 3)
        & (F.col("_offset") == 0)
        & ~F.col("_file").rlike(_COMPRESSED_SUFFIX_PATTERN)
    )
    splits_df = (
        rows_df.groupBy("_split", "_file", "_size", "_offset")
        .agg(
            F.count("*").alias("_rows"),
            F.max("_row").alias("_last"),
            F.sum(F.octet_length(line_column or F.lit("")) + 1).alias("_bytes"),
        )
        .withColumns(path_columns)
        .withColumn(
            "_shift",
            F.when(has_keys, F.sum("_rows").over(cumulative_window) - F.col("_last")),
        )
        .withColumn(
            "_marked", F.when(bom_stripped, F.col("_last") - F.col("_rows") + 1)
        )
        .dropna(subset=["_shift"])
    )
    numbered_df = rows_df.join(splits_df, "_split").withColumn(
        "position", F.col("_row") + F.col("_shift")
    )
    if line_column:
        bom = F.when(F.col("_row") == F.col("_marked"), BYTE_ORDER_MARK)
        numbered_df = numbered_df.withColumn(
            line_column, F.concat_ws("", bom, line_column)
        )
    return numbered_df.select(*path_columns, "position", *scan_df.columns)


def extract_partition_value(path: Column, name: str) -> Column:
    """Return the value of the innermost ``name=value`` directory in a path, or null if absent."""
    value = F.nullif(F.regexp_extract(path, f"^.*/{name}=([^/]+)/", 1), F.lit(""))
    unescaped = F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return F.when(value == _HIVE_DEFAULT_PARTITION, "").otherwise(unescaped)


def file_owner(path: Column, suffix: str = DETAILS_SUFFIX) -> dict[str, Column]:
    """Extract ``site_id`` and ``state_code`` from the path of a text file.

    The state comes from a file name like ``AL_details.txt``, a ``state_code=AL`` partition or a
    parent directory ``AL``. The site comes from a ``site_id=7`` partition and is 0 for single-site
    layouts.
    """
    state_from_name = F.regexp_extract(path, rf"/([^/_]+)\Q{suffix}\E$", 1)
    state_from_dir = F.regexp_extract(path, "/([A-Z]{2})/[^/]+$", 1)
    state_code = F.coalesce(
        extract_partition_value(path, "state_code"),
        F.nullif(state_from_name, F.lit("")),
        F.nullif(state_from_dir, F.lit("")),
    )
    site_id = F.coalesce(
        extract_partition_value(path, "site_id").cast("bigint"), F.lit(0)
    )
    return {"site_id": site_id, "state_code": state_code}


def scan_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read all files under ``paths`` into a ``line`` column, splitting on line feeds only."""
    reader = spark.read.schema("line string")
    return reader.text(list(paths), lineSep="\n", recursiveFileLookup=True)


def read_state_lines(
    spark: SparkSession, path: str | Sequence[str], suffix: str = DETAILS_SUFFIX
) -> DataFrame:
    """Read per-state text files as ``site_id, state_code, line_no, line``.

    See `file_owner` for the supported layouts. Blank lines, carriage returns and an unterminated
    last line are all preserved. If ``path`` is a job output, only its latest version is read.
    """
    paths = [resolve_current_path(spark, path)] if isinstance(path, str) else path
    extract_keys = partial(file_owner, suffix=suffix)
    numbered_df = number_scanned_rows(
        scan_text(spark, paths), extract_keys, FILE_KEYS, "line"
    )
    return numbered_df.withColumnRenamed("position", "line_no")
