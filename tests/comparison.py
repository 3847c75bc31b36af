"""Assertion helpers for comparing Spark results with expected rows and SQL specifications."""

import math
from collections import Counter
from pathlib import Path

import duckdb

from anchorline.specs import build_specification

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
}


def run_sql(folder, sql):
    """Run a DuckDB query over the Parquet tables in a folder and return its schema and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact_values, [
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else 0)
        for value in row
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
        for rows in (actual, expected)
    )
    assert (
        actual.total() == expected.total()
    ), f"{actual.total()} rows, expected {expected.total()}"
    unmatched = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual - expected, expected - actual)
    )
    for actual_row, expected_row in zip(*unmatched):
        pairs = enumerate(zip(actual_row, expected_row, strict=True))
        mismatches = [
            (index, *pair)
            for index, pair in pairs
            if not _values_match(*pair, tolerance)
        ]
        assert (
            not mismatches
        ), f"(column, actual, expected) {mismatches} in row {actual_row}"


def assert_matches_sql(result, folder, sql):
    """Assert that ``result`` has the same column names, types and rows as the query's output."""
    columns, rows = run_sql(folder, sql)
    assert result.dtypes == columns
    assert_rows_equal(result, rows)


def assert_meets_specification(spark, job, folder, **options):
    assert_matches_sql(
        job(spark, folder, **options), folder, build_specification(job.__name__)
    )
