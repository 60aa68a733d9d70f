"""The input tables and their declared schemas."""

from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from waypost.sources.editions import VersionedOutput, get_job_output
from waypost.storage import ChangedInputError, StoragePath
from waypost.workspace import run_concurrently

SCHEMAS = {
    "state_codes": "state_code string, state_no int, state_name string",
    "guide_sites": "site_id bigint, base_url string",
    "crawl_pages": (
        "fetch_id bigint, site_id bigint, url string, fetched_at timestamp, status int, "
        "redirect_to string, html string"
    ),
    "pages": "page_id bigint, url string, html string",
    "saved_listings": "site_id bigint, state_code string, line_no bigint, entry string",
    "detail_lines": "site_id bigint, state_code string, line_no bigint, line string",
    "detail_records": (
        "site_id bigint, state_code string, line_no bigint, url string, name string, "
        "address string, harvested_at timestamp"
    ),
    "geocode_responses": (
        "lookup_id bigint, address string, requested_at timestamp, response string"
    ),
    "road_responses": "lookup_id bigint, address string, requested_at timestamp, response string",
    "catalog_places": (
        "place_id bigint, site_id bigint, state_code string, name string, "
        "formatted_address string, lat double, lng double, types array<string>, county string, "
        "state string, link string, published_at timestamp"
    ),
}
LISTING_INPUTS = ("guide_sites", "state_codes", "crawl_pages")
GEOCODING_INPUTS = ("detail_records", "geocode_responses")
BUILD_INPUTS = (*LISTING_INPUTS, "geocode_responses")
COVERED_FILES_PATH = "_covered/files"


class SchemaError(ValueError):
    """A table is missing a declared column or stores it with an incompatible type."""


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class InputTable:
    """A snapshot of an input table, taken when it is first read.

    The table is stored at `get_table_path`. A job replaces it by publishing ``name`` in
    ``data_dir``, with a manifest of the files it read. Later reads union that version with all
    files not in the manifest, so rows that arrive afterwards are included. If a single-file table
    is rewritten, the replacement is ignored and the file is read in full.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str):
        self.spark = spark
        self.name = name
        self.path = get_table_path(data_dir, name)
        self._replacements = VersionedOutput(spark, f"{data_dir.rstrip('/')}/{name}")

    @cached_property
    def _scan(self) -> DataFrame:
        schema = resolve_read_schema(self.spark, self.path, SCHEMAS[self.name])
        return self.spark.read.schema(schema).parquet(self.path)

    def file_name(self) -> Column:
        """Return each row's source file relative to `path`, for a scan or stream of that path."""
        return F.substring_index(
            "_metadata.file_path", f"/{self.name}.parquet", -1
        ).alias("file")

    def replacement(self) -> tuple[DataFrame, DataFrame] | None:
        """Return the latest replacement rows, if any, and their ``file, size`` manifest."""
        if not self._replacements.exists():
            return None
        version_path = self._replacements.latest().path
        manifest_df = self.spark.read.parquet(f"{version_path}/{COVERED_FILES_PATH}")
        return (
            read_validated_parquet(self.spark, version_path, SCHEMAS[self.name]),
            manifest_df,
        )

    def read(self) -> DataFrame:
        if not (replacement := self.replacement()):
            return cast_to_schema(self._scan, SCHEMAS[self.name])
        replacement_df, manifest_df = replacement
        if not StoragePath(self.spark, self.path).exists():
            return replacement_df
        new_files_df = self._files().subtract(manifest_df)
        if rewritten := new_files_df.join(manifest_df, "file", "left_semi").first():
            if rewritten.file:
                raise ChangedInputError(
                    f"{self.path}{rewritten.file} changed since a job read it"
                )
            return cast_to_schema(self._scan, SCHEMAS[self.name])
        new_paths = [self.path + unquote(row.file) for row in new_files_df.collect()]
        if not new_paths:
            return replacement_df
        reader = self.spark.read.schema(self._scan.schema).option("basePath", self.path)
        return replacement_df.union(
            cast_to_schema(reader.parquet(*new_paths), SCHEMAS[self.name])
        )

    def publish(self, df: DataFrame, out_dir: str | None) -> DataFrame:
        """Write ``df``, derived from `read`, to the output ``name`` and return the stored rows."""
        with get_job_output(self.spark, out_dir, self.name).writing() as version:
            df.write.parquet(version.path)
            self._files().write.parquet(f"{version.path}/{COVERED_FILES_PATH}")
        return self.spark.read.schema(df.schema).parquet(version.path)

    def _files(self) -> DataFrame:
        """List the files in the original scan, so later arrivals are not recorded as read."""
        if not StoragePath(self.spark, self.path).exists():
            return self.spark.createDataFrame([], "file string, size bigint")
        file_size = F.col("_metadata.file_size").alias("size")
        return self._scan.select(self.file_name(), file_size).distinct()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an `InputTable` after validating that it exists and has its declared columns."""
    return InputTable(spark, data_dir, name).read()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, so that all are validated before a job writes anything."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of ``schema`` from a Parquet file or directory, ignoring any others."""
    return cast_to_schema(
        spark.read.schema(resolve_read_schema(spark, path, schema)).parquet(path),
        schema,
    )


def resolve_read_schema(spark: SparkSession, path: str, schema: str) -> StructType:
    """Validate the table at ``path`` against ``schema`` and return the schema to read it with.

    Integer widths and timestamp time zone flags vary between writers, so either may differ.
    """
    StoragePath(spark, path).require()
    stored_schema = spark.read.parquet(path).schema
    read_types = {
        field.name: (
            TimestampType() if field.dataType == TimestampNTZType() else field.dataType
        )
        for field in stored_schema
    }
    declared_schema = StructType.fromDDL(schema)
    mismatches = [
        f.simpleString()
        for f in declared_schema
        if not _is_compatible_type(read_types.get(f.name), f.dataType)
    ]
    if mismatches:
        raise SchemaError(
            f"{path} needs {', '.join(mismatches)} but has {stored_schema.simpleString()}"
        )
    return StructType(
        [StructField(name, read_types[name]) for name in declared_schema.names]
    )


def _is_compatible_type(stored_type: DataType | None, declared_type: DataType) -> bool:
    return stored_type == declared_type or all(
        isinstance(t, IntegralType) for t in (stored_type, declared_type)
    )


def cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast a table or stream that was read with `resolve_read_schema` to the declared types."""
    return df.to(StructType.fromDDL(schema))
