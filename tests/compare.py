"""Helpers for comparing DataFrames with expected rows and SQL definitions."""

import io
import math
import os
from contextlib import contextmanager, redirect_stdout
from threading import Lock

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from tests import samples
from waypost.definitions import sql_definition
from waypost.sources.tables import SCHEMAS, get_table_path

_STDOUT_LOCK = Lock()


def rows(df, *columns):
    """Collect a DataFrame as tuples, sorted so the order does not depend on the query plan."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to each value and return a dict of input to result."""
    values = list(values)
    indexed_df = samples.make_df(
        spark, f"number int, value {data_type}", enumerate(values)
    )
    results = indexed_df.select("number", column_fn(F.col("value"))).collect()
    return {values[index]: result for index, result in results}


def sort_rows(tuples):
    return sorted(tuples, key=_sort_key)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(element) for element in value])
    if value is None or value != value:
        return (0, str(value))
    return (1, value)


def get_query_plan(df):
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def run_duckdb_query(data_dir, sql):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = get_table_path(data_dir, name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_definition(df, data_dir, name):
    actual = df.toArrow()
    expected = run_duckdb_query(data_dir, sql_definition(name))
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_sorted_tuples(actual), _to_sorted_tuples(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _columns(table):
    def normalize_type(column_type):
        if pa.types.is_list(column_type):
            return f"list<{column_type.value_type}>"
        return "timestamp" if pa.types.is_timestamp(column_type) else str(column_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _to_sorted_tuples(table):
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-14)
    return got == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
