"""Storage for intermediate job results, so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from waypost.session import setting
from waypost.storage import StoragePath

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="waypost-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a unique path under the checkpoint directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_checkpoint_dir(spark)}/waypost-out/{uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that scans it.

    This truncates lineage like a checkpoint, but later reads also benefit from column pruning and
    accurate size statistics. The table gets its own directory, deleted when the application exits.
    """
    return ScratchSpace().store(rows)


def new_scratch_dir(spark: SparkSession) -> StoragePath:
    """Return a unique scratch path under the checkpoint directory."""
    return StoragePath(
        spark, f"{get_checkpoint_dir(spark)}/waypost-scratch/{uuid4().hex}"
    )


class ScratchSpace:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit.

    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, options: Mapping[str, str] | None = None):
        self._options = options or {}
        self._folders: dict[DataFrame, StoragePath] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a scratch table and return a DataFrame that scans it.

        Shuffle files are removed from the executors once the write completes. See `materialize`.
        """
        spark = rows.sparkSession
        scratch_dir = new_scratch_dir(spark)
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.options(**self._options).parquet(scratch_dir.path)
        scratch_dir.discard_on_exit()
        table = spark.read.schema(rows.schema).parquet(scratch_dir.path)
        self._folders[table] = scratch_dir
        return table

    def replace(self, previous: DataFrame | None, rows: DataFrame) -> DataFrame:
        """Store the next iteration's result, then release ``previous`` if it was stored here."""
        table = self.store(rows)
        if previous in self._folders:
            self.release(previous)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by `store`. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block.

    Lineage is preserved, so lost partitions are recomputed. The cache is populated eagerly so that
    joins are planned with accurate size statistics.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
