"""Reading input tables as streams and processing them in micro-batches."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waypost.sources.editions import INCREMENTAL, VersionedOutput
from waypost.sources.tables import (
    COVERED_FILES_PATH,
    SCHEMAS,
    InputTable,
    cast_to_schema,
    resolve_read_schema,
)
from waypost.sources.upsert_table import MergeFunction, UpsertTable
from waypost.storage import StoragePath
from waypost.workspace import resolve_output_dir

_PROGRESS_DIR = "progress"
_BACKLOG_BATCHES = 3
_MAX_FILES_PER_BATCH = 10_000
_PARTS_PER_SINGLE_FILE = 12
# Batches vary in size and skew, so enable AQE in the stream's own session, even for cached plans.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class StreamJob:
    """A streaming job, with its trigger settings and a directory for its tables and checkpoint.

    With ``poll_seconds``, it polls for new files at that interval until its query is stopped.
    Otherwise it processes the available files and exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        name: str,
        files_per_batch: int | None = None,
        poll_seconds: int | None = None,
    ):
        self.spark = spark
        self.root = f"{resolve_output_dir(spark, out_dir)}/{name}"
        self._files_per_batch = files_per_batch
        self._poll_seconds = poll_seconds

    def table(
        self, name: str, schema: str, merge_fn: MergeFunction, *bucket_by: str
    ) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.root}/{name}", schema, merge_fn, bucket_by=bucket_by
        )

    def source(self, data_dir: str, name: str) -> DataFrame:
        """Read an `InputTable` as a stream with its declared schema.

        A replacement is used only if it existed when the job first ran. A later one consists of
        rows that the job has already processed.
        """
        table = InputTable(self.spark, data_dir, name)
        staging = VersionedOutput(self.spark, f"{self.root}/inbox/{name}")
        if not StoragePath(self.spark, table.path).is_folder():
            self._copy_new_rows(table.read(), staging)
            return self._copies(staging, name)
        has_checkpoint = StoragePath(
            self.spark, f"{self.root}/{_PROGRESS_DIR}"
        ).exists()
        if (
            not has_checkpoint
            and not staging.exists()
            and (replacement := table.replacement())
        ):
            replacement_df, manifest_df = replacement
            with staging.writing(INCREMENTAL) as version:
                replacement_df.write.parquet(version.path)
                manifest_df.write.parquet(f"{version.path}/{COVERED_FILES_PATH}")
        if not staging.exists():
            return cast_to_schema(
                self._files(table.path, table.path, name), SCHEMAS[name]
            )
        manifest_df = self.spark.read.parquet(
            f"{staging.latest().path}/{COVERED_FILES_PATH}"
        )
        source_df = self._files(table.path, table.path, name).select(
            "*", table.file_name()
        )
        new_rows_df = cast_to_schema(
            source_df.join(manifest_df, "file", "left_anti"), SCHEMAS[name]
        )
        return new_rows_df.union(self._copies(staging, name))

    def _files(self, path_glob: str, sample_path: str, name: str) -> DataFrame:
        schema = resolve_read_schema(self.spark, sample_path, SCHEMAS[name])
        max_files = self._batch_size(self.spark.read.schema(schema).parquet(path_glob))
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.parquet(path_glob)

    def _copies(self, staging: VersionedOutput, name: str) -> DataFrame:
        version_dirs = ",".join(
            version.path.rpartition("/")[2] for version in staging.finished()
        )
        staged_df = self._files(
            f"{staging.root}/{{{version_dirs}}}", staging.latest().path, name
        )
        return cast_to_schema(staged_df, SCHEMAS[name])

    def _batch_size(self, df: DataFrame) -> int:
        """Return the maximum number of files per micro-batch.

        By default a backlog is split into three or more batches, so an interruption loses at most
        a third of the work.
        """
        if self._files_per_batch or self._poll_seconds:
            return self._files_per_batch or _MAX_FILES_PER_BATCH
        return min(
            math.ceil(len(df.inputFiles()) / _BACKLOG_BATCHES), _MAX_FILES_PER_BATCH
        )

    def _copy_new_rows(self, df: DataFrame, staging: VersionedOutput) -> None:
        """Stage a single-file table's new rows as new files, since a stream reads a file only once."""
        staged_versions = staging.finished()
        if staged_versions:
            df = df.exceptAll(
                staging.scan(staged_versions, df.schema.toDDL()).drop("edition")
            )
        rows_per_file = math.ceil(df.count() / _PARTS_PER_SINGLE_FILE)
        if rows_per_file or not staged_versions:
            with staging.writing(INCREMENTAL) as version:
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    version.path
                )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], object]
    ) -> None:
        """Call ``process_batch`` on each pending batch, with a tag that is stable across restarts."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            for key, value in _BATCH_SETTINGS.items():
                batch_df.sparkSession.conf.set(key, value)
            process_batch(batch_df, f"batch-{batch_id}")

        writer = stream_df.writeStream.foreachBatch(run_batch)
        if self._poll_seconds:
            writer = writer.trigger(processingTime=f"{self._poll_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        writer.start(
            checkpointLocation=f"{self.root}/{_PROGRESS_DIR}"
        ).awaitTermination()
