"""Storage layouts for the numbered lines in an output version.

``table``
    Parquet, partitioned by state.
``packed``
    Text containing only the lines, partitioned by state. The number of part files scales with the
    data size, not the number of sites.
``plain``
    Text partitioned by state and site. Suitable for thousands of sites, not millions.

Text layouts also write a sidecar Parquet table, ``_index``, with each line's site, number and
digest. Joining on the digest avoids the extra pass needed to number the lines of split files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.model import RECORD_KEYS
from waypost.operators.keyed import lookup
from waypost.sources.editions import OutputVersion, VersionedOutput
from waypost.sources.text_files import (
    BYTE_ORDER_MARK,
    scan_text,
    sort_for_writing,
    write_text,
)
from waypost.workspace import run_concurrently

_SORT_COLUMNS = ("state_code", "site_id", "line_no")
_LINE_METADATA_SCHEMA = (
    "site_id bigint, state_code string, line_no bigint, cleaned boolean"
)
_LINE_INDEX_PATH = "_index/lines"


class TableLayout:
    def write(self, lines_df: DataFrame, version: OutputVersion) -> None:
        sorted_df = sort_for_writing(lines_df, _SORT_COLUMNS)
        sorted_df.write.partitionBy("state_code").parquet(version.path)

    def lines(
        self, output: VersionedOutput, versions: Sequence[OutputVersion]
    ) -> DataFrame:
        return output.scan(versions, f"{_LINE_METADATA_SCHEMA}, line string").fillna(
            "", ["state_code"]
        )

    def numbers(
        self, output: VersionedOutput, versions: Sequence[OutputVersion]
    ) -> DataFrame:
        return self.lines(output, versions).drop("line")


class TextLayout:
    def __init__(self, partition_depth: int):
        self._folders = _SORT_COLUMNS[:partition_depth]
        self._order = _SORT_COLUMNS[partition_depth:]

    def write(self, lines_df: DataFrame, version: OutputVersion) -> None:
        # An embedded newline would start a new record, so replace it with a space.
        text = F.replace("line", F.lit("\n"), F.lit(" "))
        index_df = lines_df.select(
            *RECORD_KEYS,
            "cleaned",
            _hash_text(_strip_bom(text)),
            (F.length(text) - F.length(_strip_bom(text))).alias("marks"),
            F.lit(version.number).alias("edition"),
        )
        path = version.path
        run_concurrently(
            lines_df.sparkSession,
            lambda: write_text(
                lines_df, path, text, self._folders, self._order, mode="append"
            ),
            lambda: index_df.write.parquet(f"{path}/{_LINE_INDEX_PATH}"),
        )

    def lines(
        self, output: VersionedOutput, versions: Sequence[OutputVersion]
    ) -> DataFrame:
        text_df = scan_text(
            output.spark, [version.path for version in versions]
        ).select(_strip_bom(F.col("line")).alias("body"))
        hashed_df = text_df.distinct().select("body", _hash_text(F.col("body")))
        missing_line_error = F.raise_error(
            f"lines were altered in the editions of {output.root}"
        )
        line = F.concat(
            F.repeat(F.lit(BYTE_ORDER_MARK), F.col("marks")),
            F.coalesce("body", missing_line_error),
        )
        return lookup(self.numbers(output, versions), hashed_df, ["digest"]).withColumn(
            "line", line
        )

    def numbers(
        self, output: VersionedOutput, versions: Sequence[OutputVersion]
    ) -> DataFrame:
        reader = output.spark.read.schema(
            f"{_LINE_METADATA_SCHEMA}, digest binary, marks int, edition int"
        )
        return reader.parquet(
            *(f"{version.path}/{_LINE_INDEX_PATH}" for version in versions)
        )


def _strip_bom(line: Column) -> Column:
    """Strip leading byte order marks.

    A scan drops the BOM from a file's first line, so the index stores each line's BOM count.
    """
    return F.ltrim(line, F.lit(BYTE_ORDER_MARK))


def _hash_text(text: Column) -> Column:
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32))).alias("digest")


LAYOUTS = {"table": TableLayout(), "packed": TextLayout(1), "plain": TextLayout(2)}
