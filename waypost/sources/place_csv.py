"""The catalogue's exchange format: headerless eight-column CSV, partitioned by state."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.functions.records import types_text
from waypost.sources.editions import resolve_current_path
from waypost.sources.text_files import (
    extract_partition_value,
    number_scanned_rows,
    write_text,
)
from waypost.storage import StoragePath

CSV_COLUMNS = {
    "name": "string",
    "formatted_address": "string",
    "lat": "double",
    "lng": "double",
    "types": "string",
    "county": "string",
    "state": "string",
    "link": "string",
}
PLACES_PART = "places"
_ROW_TERMINATOR = "\r\n"
# Reading as UTF-8 would strip a leading U+FEFF from the first name in each file.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


def write_place_csv(places: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write places as CSV, partitioned by ``state_code`` and sorted by ``order``.

    Rows are formatted with column expressions because Spark's CSV writer quotes fields that need
    no quotes and rewrites line breaks inside values.
    """
    fields = {name: F.col(name) for name in CSV_COLUMNS} | {
        "types": types_text(F.col("types"))
    }
    csv_row = F.concat_ws(",", *map(_escape_csv_field, fields.values()))
    write_text(places, path, csv_row, ["state_code"], order, _ROW_TERMINATOR)


def _escape_csv_field(value: Column) -> Column:
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def read_place_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as ``state_code, row_no`` and the eight fields; null strings become ''.

    If ``path`` is the output of an export or geocoding job, only its latest version is read.
    """
    path = resolve_current_path(spark, path)
    places_dir = StoragePath(spark, f"{path}/{PLACES_PART}")
    raw_df = spark.read.csv(
        places_dir.path if places_dir.is_folder() else path,
        schema=", ".join(f"{name} {dtype}" for name, dtype in CSV_COLUMNS.items()),
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        lineSep=_ROW_TERMINATOR,
        mode="FAILFAST",
        recursiveFileLookup=True,
        encoding=_BYTE_PRESERVING_ENCODING,
    )
    numbered_df = number_scanned_rows(
        raw_df,
        lambda file_path: {
            "state_code": extract_partition_value(file_path, "state_code")
        },
        ["state_code"],
    )
    string_columns = (name for name, dtype in CSV_COLUMNS.items() if dtype == "string")
    decoded_columns = {
        name: F.encode(name, _BYTE_PRESERVING_ENCODING).cast("string")
        for name in string_columns
    }
    return (
        numbered_df.withColumns(decoded_columns)
        .withColumnRenamed("position", "row_no")
        .fillna("")
    )
