"""Helpers for comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    got, want = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for left, right in zip(got, want, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(got) == len(
        want
    ), f"extra rows {got[len(want) :][:3]}, missing rows {want[len(got) :][:3]}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that `df` has the same columns, types and rows as DuckDB returns for the statement."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement)
        expected_types = [
            SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows(df, expected.fetchall())


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `df.explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def expected_year_transitions(
    before: Mapping[str, int | None], after: Mapping[str, int | None]
) -> Iterator[tuple]:
    """Yield the 2021-2026 transitions between two mappings of system key to build year, using plain set operations."""
    for year in range(2021, 2027):
        old, new = (
            {key for key, build_year in years.items() if build_year == year}
            for years in (before, after)
        )
        if old or new:
            yield year, len(old), len(new), len(new - old), len(old - new), len(
                new
            ) - len(old)
