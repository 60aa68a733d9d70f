"""Test data builders. All sites, pages, addresses and geocoder responses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waypost.sources.tables import SCHEMAS, get_table_path

BASE_URL = "https://guide.example/"


def at(days=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days, **timedelta_kwargs)


def item(path, name="Giant Egg", town="Elm"):
    return (
        '<li><span> <a href="/map/1">map</a></span> '
        f'<strong>{town}:</strong> <a href="{path}">{name}</a></li>'
    )


def listing(*paths):
    return "\n".join(["<ul>", *map(item, paths), "</ul>"])


def detail(name, address, heading="<h1>", label="Address:"):
    return (
        f"<html><body>\n{heading}{name}</h1>\n"
        f'<dl><dt>{label}</dt><dd><a href="/m">{address}</a></dd><dt>Hours:</dt><dd>9-5</dd></dl>\n'
        "</body></html>"
    )


def make_candidate(
    lat=32.5, lng=-86.25, counties=("Elm County",), states=("Alabama",), **options
):
    """Build a geocoder candidate.

    ``omit`` drops a top-level key, ``suffix`` is appended to the county and state component
    types, and any other option adds an address component.
    """
    omit = options.pop("omit", None)
    suffix = options.pop("suffix", "")
    components = [
        *options.items(),
        *((f"administrative_area_level_2{suffix}", name) for name in counties),
        *((f"administrative_area_level_1{suffix}", name) for name in states),
    ]
    candidate = {
        "formatted_address": "1 Main St, Elm, AL 35000, USA",
        "geometry": {"location": {"lat": lat, "lng": lng}},
        "types": ["museum", "park"],
        "address_components": [
            {"long_name": n, "types": [t, "political"]} for t, n in components
        ],
    }
    return {key: value for key, value in candidate.items() if key != omit}


def response(*candidates):
    return json.dumps(candidates)


def place(place_id, lat=32.5, lng=-86.25, **overrides):
    """Build a row of the published catalog."""
    defaults = {
        "place_id": place_id,
        "site_id": 1,
        "state_code": "AL",
        "name": f"Stop {place_id}",
        "formatted_address": "1 Main St",
        "lat": lat,
        "lng": lng,
        "types": ["park"],
        "county": "Elm County",
        "state": "Alabama",
        "link": f"{BASE_URL}{place_id}",
        "published_at": at(),
    }
    return tuple({**defaults, **overrides}.values())


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def table(spark, name, rows):
    """Create a DataFrame with the named input table's schema from rows in its column order."""
    return make_df(spark, SCHEMAS[name], rows)


def write_tables(data_dir, **tables):
    """Write each table as a single Parquet file and return the data directory."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(SCHEMAS[name], rows), get_table_path(str(data_dir), name)
        )
    return str(data_dir)


def append_table_files(data_dir, **tables):
    """Append one Parquet file to each table's directory and return the data directory."""
    for name, rows in tables.items():
        table_dir = Path(get_table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write then rename: readers skip hidden files, so a running stream never sees a partial file.
        pq.write_table(_to_arrow_table(SCHEMAS[name], rows), table_dir / ".arriving")
        (table_dir / ".arriving").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)
