"""Helpers for comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def values(df, column):
    return [value for (value,) in rows(df, column)]


def to_records(result):
    """Convert a DataFrame or an Arrow table to a list of dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def run_duckdb_sql(statement, data_dir):
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that both results hold the same multiset of rows, comparing floats with a tolerance."""
    actual, expected = (
        sorted(to_records(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} are not {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sort_key(record):
    """Sort by non-float values first, so floating-point error cannot reorder distinct rows."""
    row_values = [record[name] for name in sorted(record)]
    exact_key = [
        "" if isinstance(value, float) else _text(value) for value in row_values
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" for value in row_values if isinstance(value, float)
    ]


def _text(value):
    return format(value.normalize(), "f") if hasattr(value, "quantize") else repr(value)


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        is_close = math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
        return is_close or (math.isnan(actual) and math.isnan(expected))
    return actual == expected
