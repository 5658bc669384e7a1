"""Compare Spark results with DuckDB queries over the same tables."""

import importlib
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa

from milepost.plans.catalog import QUERIES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        source = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{source}')")
    return connection


def fetch(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a named query, or None if it has no exact SQL equivalent."""
    try:
        module = importlib.import_module(QUERIES[query_name].__module__ + "_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, query_name.upper(), None)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value) -> str:
    if isinstance(value, tuple):
        return repr([_sort_key(item) for item in value])
    return f"{value:.6g}" if isinstance(value, float) else repr(value)


def _values_equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _base_type_name(data_type: pa.DataType) -> str:
    return str(data_type).split("[")[0].split("<")[0]


def assert_same_rows(df, sql: str, data_dir: str) -> int:
    """Assert that column names, types and unordered rows match ``sql``. Return the row count."""
    actual = df.toArrow()
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    columns = [
        [(c.name, _base_type_name(c.type)) for c in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1]
    assert actual.num_rows == expected.num_rows
    rows = [
        sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    return actual.num_rows
