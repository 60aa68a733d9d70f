"""Versioned storage for listing and detail files, with one ordered file per site and state."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.model import FILE_KEYS, RECORD_KEYS
from waypost.operators.keyed import lookup
from waypost.operators.ordered import line_order, with_row_number
from waypost.sources.editions import (
    INCREMENTAL,
    VERSION_PREFIX,
    FULL_SNAPSHOT,
    OutputVersion,
    VersionedOutput,
)
from waypost.sources.line_layouts import LAYOUTS
from waypost.sources.loose_lines import UnmanagedTextFiles
from waypost.sources.tables import SCHEMAS, read_validated_parquet, read_table
from waypost.sources.text_files import DETAILS_SUFFIX, LISTING_SUFFIX, read_state_lines
from waypost.storage import StoragePath
from waypost.workspace import materialize

_REPLACEMENT_KIND = "replacement"
_REPLACED_FILES_PATH = "_replaced/files"
_LAYOUT_MARKER_PREFIX = "_LAYOUT."
# Compaction threshold. Reads scan every active version, including lines that have been replaced.
MAX_ACTIVE_VERSIONS = 8
# The text column of each line table, and the suffix that follows the state code in its file names.
_TEXT_COLUMNS = {"saved_listings": "entry", "detail_lines": "line"}
_SUFFIXES = {"entry": LISTING_SUFFIX, "line": DETAILS_SUFFIX}


class LineStore:
    """A store of line-oriented files with atomic replace and append operations.

    ``column`` names the text column of the input and output DataFrames; a boolean ``cleaned``
    column is stored with it. Per-state text files written to the directory by other programs are
    treated as appended lines. An existing store keeps its ``layout`` (see `line_layouts`). Ordered
    writes evaluate their input more than once, so materialize inputs that are costly to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: str = "table",
        column: str = "line",
    ):
        if layout not in LAYOUTS:
            raise ValueError(
                f"layout must be one of {', '.join(LAYOUTS)}, not {layout!r}"
            )
        layout_markers = StoragePath(spark, root).names(_LAYOUT_MARKER_PREFIX)
        self.spark = spark
        self.editions = VersionedOutput(spark, root)
        self.layout = (
            layout_markers[0].removeprefix(_LAYOUT_MARKER_PREFIX)
            if layout_markers
            else layout
        )
        self.column = column
        self._loose = UnmanagedTextFiles(self.editions, _SUFFIXES[column])

    def exists(self) -> bool:
        return self.editions.exists() or self._loose.exist()

    def read(self) -> DataFrame:
        """Read all current lines with their version number (``edition``) and ``cleaned`` flag."""
        active_versions = self.editions.live()
        lines_df = self._current(
            LAYOUTS[self.layout].lines(self.editions, active_versions), active_versions
        )
        if self._loose.exist():
            new_lines_df = self._after_the_end(
                self._loose.not_taken(self._loose.read())
            )
            lines_df = lines_df.unionByName(
                new_lines_df, allowMissingColumns=True
            ).fillna({"cleaned": False})
        return lines_df.select(
            *RECORD_KEYS, F.col("line").alias(self.column), "edition", "cleaned"
        )

    def seed(self, lines_df: DataFrame) -> None:
        """Initialize the store with ``lines_df`` unless it already exists."""
        if not self.exists():
            self.replace_all(lines_df)

    def replace_all(self, lines_df: DataFrame, tag: str = "") -> OutputVersion:
        """Overwrite the entire store with ``lines_df``."""
        self.take_in_loose_lines()
        with self.editions.writing(FULL_SNAPSHOT, tag) as version:
            self._write(lines_df, version)
        return version

    def replace_files(self, lines_df: DataFrame, files: DataFrame) -> OutputVersion:
        """Overwrite only the sites and states in ``files`` with their rows from ``lines_df``.

        A file listed in ``files`` with no matching lines is truncated.
        """
        with self._changing(
            _REPLACEMENT_KIND if self.exists() else FULL_SNAPSHOT
        ) as version:
            self._write(lines_df, version)
            if version.kind == _REPLACEMENT_KIND:
                replaced_files_df = files.select(
                    *FILE_KEYS, F.lit(version.number).alias("since")
                ).distinct()
                replaced_files_df.write.parquet(
                    f"{version.path}/{_REPLACED_FILES_PATH}"
                )
        return version

    def add_files(self, lines_df: DataFrame) -> OutputVersion:
        """Add files that are not yet in the store, preserving their line numbers."""
        with self._changing(INCREMENTAL) as version:
            self._write(lines_df, version)
        return version

    def append(
        self, lines_df: DataFrame, tag: str = "", consecutive: bool = False
    ) -> DataFrame:
        """Append ``lines_df`` to the corresponding files in ``line_no`` order.

        Returns the lines renumbered as stored, with the original line number in ``source_no``.
        Set ``consecutive`` if the input is already numbered 1, 2, 3 and so on within each file. It
        is then not ranked again and is evaluated only once, so it need not be materialized.
        """
        with self._changing(INCREMENTAL, tag) as version:
            appended_df = self._after_the_end(
                lines_df.select(*RECORD_KEYS, self.column), consecutive
            )
            if consecutive:
                appended_df = materialize(appended_df)
            self._write(appended_df, version)
        return appended_df.select(*RECORD_KEYS, "source_no", self.column)

    def take_in_loose_lines(self) -> None:
        """Ingest new lines from unmanaged text files as a new version. Runs before every write."""
        if not self._loose.exist():
            return
        unmanaged_df = materialize(self._loose.read())
        new_lines_df = materialize(
            self._after_the_end(self._loose.not_taken(unmanaged_df))
        )
        if not new_lines_df.isEmpty():
            with self.editions.writing(INCREMENTAL) as version:
                self._write(
                    new_lines_df.withColumnRenamed("line", self.column), version
                )
                self._loose.record_as_taken(unmanaged_df, version)

    def _current(
        self, lines_df: DataFrame, active_versions: Sequence[OutputVersion]
    ) -> DataFrame:
        manifest_paths = [
            f"{v.path}/{_REPLACED_FILES_PATH}"
            for v in active_versions
            if v.kind == _REPLACEMENT_KIND
        ]
        if not manifest_paths:
            return lines_df
        replacements_by_file = self.spark.read.parquet(*manifest_paths).groupBy(
            *FILE_KEYS
        )
        lines_df = lookup(
            lines_df, replacements_by_file.agg(F.max("since").alias("since")), FILE_KEYS
        )
        return lines_df.filter(F.col("edition") >= F.zeroifnull("since"))

    def _after_the_end(
        self, lines_df: DataFrame, consecutive: bool = False
    ) -> DataFrame:
        active_versions = self.editions.live()
        existing_df = self._current(
            LAYOUTS[self.layout].numbers(self.editions, active_versions),
            active_versions,
        )
        offsets_df = existing_df.groupBy(*FILE_KEYS).agg(
            F.max("line_no").alias("last_no")
        )
        if consecutive:
            ranked_df = lines_df.withColumn("rank", F.col("line_no"))
        else:
            ranked_df = with_row_number(lines_df, line_order(FILE_KEYS), "rank")
        joined_df = lookup(ranked_df, offsets_df, FILE_KEYS)
        new_line_no = F.zeroifnull("last_no") + F.col("rank")
        renumbered_df = joined_df.withColumns(
            {"line_no": new_line_no, "source_no": F.col("line_no")}
        )
        return renumbered_df.drop("rank", "last_no")

    def _changing(
        self, kind: str, tag: str = ""
    ) -> AbstractContextManager[OutputVersion]:
        self.take_in_loose_lines()
        if len(self.editions.live()) >= MAX_ACTIVE_VERSIONS:
            self.replace_all(materialize(self.read()))
        return self.editions.writing(kind, tag)

    def _write(self, lines_df: DataFrame, version: OutputVersion) -> None:
        marker = StoragePath(
            self.spark, f"{self.editions.root}/{_LAYOUT_MARKER_PREFIX}{self.layout}"
        )
        if not marker.exists():
            marker.touch()
        is_cleaned = F.col("cleaned") if "cleaned" in lines_df.columns else F.lit(False)
        output_df = lines_df.withColumns(
            {"cleaned": is_cleaned, "line": F.col(self.column)}
        )
        LAYOUTS[self.layout].write(
            output_df.select(*RECORD_KEYS, "cleaned", "line"), version
        )


def is_line_store_compatible(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a `LineStore` or a directory of text files that can become one."""
    directory = StoragePath(spark, path)
    is_other_output = directory.names(VERSION_PREFIX) and not directory.names(
        _LAYOUT_MARKER_PREFIX
    )
    return directory.is_folder() and not is_other_output and not _is_parquet(path)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession, data_dir: str, table: str, path: str | None
) -> DataFrame:
    """Read the table ``saved_listings`` or ``detail_lines``, or the same columns from ``path``.

    ``path`` may point to a ``.parquet`` table, a `LineStore` or plain per-state text files.
    """
    column = _TEXT_COLUMNS[table]
    if path is None:
        return read_table(spark, data_dir, table)
    if _is_parquet(path):
        return read_validated_parquet(spark, path, SCHEMAS[table])
    if StoragePath(spark, path).names(_LAYOUT_MARKER_PREFIX):
        return LineStore(spark, path, column=column).read().select(*RECORD_KEYS, column)
    return read_state_lines(spark, path, _SUFFIXES[column]).withColumnRenamed(
        "line", column
    )
