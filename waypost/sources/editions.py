"""Versioned outputs with atomic commits.

An output is a directory of numbered versions. Each write populates a new ``edition=N`` directory
and then adds a commit marker to ``_FINISHED``; readers ignore versions without one. An interrupted
job therefore leaves either the old content or the new, never a mix, and a job can safely read the
output it is replacing. This module never deletes data: `VersionedOutput.superseded` lists what a
retention job can remove. Concurrent writers to one output are not supported.

When ``_FINISHED`` is full, markers roll over to ``_FINISHED-1`` and so on, so that a long-running
stream only has to list the recent ones.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession

from waypost.storage import StoragePath, MissingInputError
from waypost.workspace import resolve_output_dir

FULL_SNAPSHOT = "full"
INCREMENTAL = "changes"
_COMMIT_MARKERS_DIR = "_FINISHED"
_MARKERS_PER_PAGE = 128
VERSION_PREFIX = "edition="

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputVersion:
    """A single write. A `FULL_SNAPSHOT` supersedes earlier versions; other kinds are incremental.

    ``tag`` identifies the stage or micro-batch that wrote it, so that a restart can skip that work.
    ``spares`` holds the version numbers of earlier snapshots with the same tag that remain active.
    """

    number: int
    path: str
    kind: str
    tag: str
    spares: tuple[int, ...] = ()


class VersionedOutput:
    """Reads and commits versions of the output at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._known_page = 0

    def exists(self) -> bool:
        return next(self._newest_first(), None) is not None

    def finished(self) -> list[OutputVersion]:
        """Return all committed versions, oldest first, without listing any data directory."""
        return list(self._newest_first())[::-1]

    def live(self) -> list[OutputVersion]:
        """Return the active versions: the latest snapshot, those it retains and all later ones."""
        versions = []
        for version in self._newest_first():
            versions.append(version)
            if version.kind == FULL_SNAPSHOT:
                versions += (
                    self._edition(n, FULL_SNAPSHOT, version.tag)
                    for n in version.spares[::-1]
                )
                break
        return versions[::-1]

    def latest(self) -> OutputVersion:
        for version in self._newest_first():
            return version
        raise MissingInputError(f"nothing has been published at {self.root}")

    def tagged(self, tag: str) -> OutputVersion | None:
        """Find the version with ``tag`` among the last 128. A restart never replays older work."""
        recent_versions = islice(self._newest_first(), _MARKERS_PER_PAGE)
        return next(
            (version for version in recent_versions if version.tag == tag), None
        )

    def superseded(self) -> list[str]:
        """Return the paths of obsolete versions, including those left by interrupted writes."""
        active_versions = self.live()
        snapshot_numbers = {
            version.number
            for version in active_versions
            if version.kind == FULL_SNAPSHOT
        }
        cutoff = max(
            snapshot_numbers,
            default=active_versions[0].number if active_versions else 0,
        )
        version_dirs = StoragePath(self.spark, self.root).names(VERSION_PREFIX)
        older_dirs = (
            dir_name
            for dir_name in version_dirs
            if _parse_version_number(dir_name) < cutoff
        )
        return [
            f"{self.root}/{dir_name}"
            for dir_name in older_dirs
            if _parse_version_number(dir_name) not in snapshot_numbers
        ]

    @contextmanager
    def writing(
        self,
        kind: str = FULL_SNAPSHOT,
        tag: str = "",
        retained_numbers: Sequence[int] = (),
    ) -> Iterator[OutputVersion]:
        """Yield a new version to write to, and commit it if the block exits without error."""
        latest_number = next((version.number for version in self._newest_first()), 0)
        for number in count(latest_number + 1):
            version = self._edition(number, kind, tag, *retained_numbers)
            if not StoragePath(self.spark, version.path).exists():
                break
        yield version
        page = self._last_page()
        page += len(self._page(page).names(VERSION_PREFIX)) >= _MARKERS_PER_PAGE
        kind_and_retained = "-".join([kind, *map(str, retained_numbers)])
        marker = ".".join(
            filter(None, (_format_version_dir(number), kind_and_retained, tag))
        )
        StoragePath(self.spark, f"{self._page(page).path}/{marker}").touch()
        _log.info("published %s", version.path)

    def scan(self, versions: Sequence[OutputVersion], schema: str) -> DataFrame:
        """Read several versions in one scan, with the version number in the ``edition`` column."""
        schema = f"{schema}, edition int"
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*(version.path for version in versions))

    def _newest_first(self) -> Iterator[OutputVersion]:
        for page in range(self._last_page(), -1, -1):
            for marker in reversed(self._page(page).names(VERSION_PREFIX)):
                dir_name, _, metadata = marker.partition(".")
                kind, _, tag = metadata.partition(".")
                kind, *retained_numbers = kind.split("-")
                yield self._edition(
                    _parse_version_number(dir_name),
                    kind,
                    tag,
                    *map(int, retained_numbers),
                )

    def _edition(
        self, number: int, kind: str, tag: str, *retained_numbers: int
    ) -> OutputVersion:
        return OutputVersion(
            number,
            f"{self.root}/{_format_version_dir(number)}",
            kind,
            tag,
            retained_numbers,
        )

    def _page(self, page: int) -> StoragePath:
        return StoragePath(
            self.spark, f"{self.root}/{_COMMIT_MARKERS_DIR}{f'-{page}' if page else ''}"
        )

    def _last_page(self) -> int:
        while self._page(self._known_page + 1).exists():
            self._known_page += 1
        return self._known_page


def _format_version_dir(number: int) -> str:
    return f"{VERSION_PREFIX}{number:08d}"


def _parse_version_number(dir_name: str) -> int:
    return int(dir_name.removeprefix(VERSION_PREFIX))


def get_job_output(
    spark: SparkSession, out_dir: str | None, name: str
) -> VersionedOutput:
    """Return the versioned output ``name`` in a job's output directory."""
    return VersionedOutput(spark, f"{resolve_output_dir(spark, out_dir)}/{name}")


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the latest version's directory if ``path`` is versioned, otherwise ``path`` itself."""
    StoragePath(spark, path).require()
    has_versions = StoragePath(spark, path).names(VERSION_PREFIX)
    return (
        VersionedOutput(spark, path).latest().path if has_versions else path.rstrip("/")
    )


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a new Parquet directory, rebalancing to split large partitions and merge small ones."""
    if not partition_by:
        rows.write.parquet(path)
        return
    rows.hint("rebalance", partition_by).write.parquet(path, partitionBy=partition_by)
    if not StoragePath(rows.sparkSession, path).names(f"{partition_by}="):
        # An empty partitioned write produces no files, so add one for schema inference.
        rows.limit(0).write.parquet(path, mode="append")


def publish(
    rows: DataFrame, out_dir: str | None, name: str, partition_by: str | None = None
) -> DataFrame:
    """Atomically replace the table ``name`` in a job's output directory, and read it back."""
    spark = rows.sparkSession
    with get_job_output(spark, out_dir, name).writing() as version:
        write_parquet(rows, version.path, partition_by)
    published_df = (
        spark.read.schema(rows.schema).parquet(version.path).select(*rows.columns)
    )
    # Spark reads an empty partition value back as null.
    return published_df.fillna("", [partition_by]) if partition_by else published_df


def read_published(
    spark: SparkSession, out_dir: str, name: str, part: str = ""
) -> DataFrame:
    """Read the latest version of a table, or one ``part`` of a multi-table output."""
    return spark.read.parquet(
        f"{get_job_output(spark, out_dir, name).latest().path}/{part}"
    )
