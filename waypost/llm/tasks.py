"""Helpers for running this package's Arrow functions on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

import waypost
from waypost.llm.arrays import lengths_to_offsets, runs
from waypost.storage import StoragePath
from waypost.workspace import new_scratch_dir

# Rows containing packed arrays are wide. Small row groups bound reader and writer memory usage.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_TEXT_BYTES_PER_CALL = 1 << 17

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was loaded from an archive they already have."""
    package_dir = Path(waypost.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = StoragePath(spark, f"{new_scratch_dir(spark).path}.zip")
    zip_path.write(zip_buffer.getvalue())
    zip_path.discard_on_exit()
    spark.sparkContext.addPyFile(zip_path.path)
    _shipped_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's record batches through ``func``."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Python workers are reused across tasks, and Arrow's pool would retain the freed memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group as a single table. The caller must bound the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(
        lambda group: func(group), from_arrow_schema(schema)
    )


def add_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    func: Callable[..., pa.RecordBatch],
    schema: pa.Schema,
) -> DataFrame:
    """Add or replace the columns that ``func`` computes from ``input_cols``.

    Only the input columns are serialized to Python. The first must be a text column, and ``func``
    is called on slices that each contain a small amount of that text.
    """
    ship_library(df.sparkSession)

    def compute_columns(*columns):
        slices = slice_by_text_bytes(columns[0], _TEXT_BYTES_PER_CALL)
        results = [
            func(*(column[row_slice] for column in columns)) for row_slice in slices
        ]
        return pa.concat_batches(
            results or [rows_to_batch([], schema)]
        ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its output.
    compute_udf = F.arrow_udf(
        compute_columns, from_arrow_schema(schema)
    ).asNondeterministic()
    temp_col = "_" * max(map(len, df.columns)) + "result"
    output_cols = {name: F.col(temp_col)[name] for name in schema.names}
    return (
        df.withColumn(temp_col, compute_udf(*input_cols))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def slice_by_text_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield row slices with roughly ``target_bytes`` of text each, never splitting a value."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, count in zip(*runs(lengths_to_offsets(lengths)[:-1] // target_bytes)):
        yield slice(int(start), int(start + count))


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has roughly ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], target_bytes):
            yield batch[row_slice]


def rows_to_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from tuples of Python values."""
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.record_batch(columns, schema=schema)
