"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from logstrata.schemas import INPUT_TABLES


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, using Arrow to avoid time zone conversion of naive timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    mismatches = [pair for pair in zip(actual, expected) if not _rows_equal(*pair)]
    assert (
        len(actual) == len(expected) and not mismatches
    ), f"{len(actual)} rows, expected {len(expected)}; first difference: {str(mismatches[:1])[:1500]}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_rows_equal(df, expected)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    return sorted(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
        key=sort_key,
    )


def _rows_equal(actual: tuple, expected: tuple) -> bool:
    return len(actual) == len(expected) and all(map(_values_equal, actual, expected))


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
