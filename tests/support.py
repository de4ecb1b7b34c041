"""Test helpers for comparing results, querying input data with DuckDB and simulating crashes."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.sources.tables import SCHEMAS


class DataFolder:
    """A data directory whose Parquet tables are exposed as DuckDB views."""

    def __init__(self, path: Path):
        self.path = str(path)
        self._connection = duckdb.connect()
        for name in SCHEMAS:
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / name}.parquet'"
            )

    def arrow(self, query: str):
        """Run a SQL query and return the result as an Arrow table."""
        return self._connection.sql(query).to_arrow_table()

    def rows(self, query: str) -> list[dict]:
        """Run a SQL query and return the result as a list of dicts."""
        return self.arrow(query).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as nested dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_rows_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect a DataFrame's rows into a dict by key, asserting that the key is unique."""
    rows = collect_rows(df)
    rows_by_key = {itemgetter(*key_columns)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def _flatten(value) -> Iterable:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        yield len(value)
        for item in value:
            yield from _flatten(item)
    else:
        yield value


def _sort_key(leaves: list) -> tuple:
    exact_values = [
        repr(leaf) for leaf in leaves if not isinstance(leaf, (float, Decimal))
    ]
    return exact_values, [
        float(f"{leaf:.8g}") for leaf in leaves if isinstance(leaf, (float, Decimal))
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows are equal in any order, with a float tolerance since summation order can vary."""

    def normalize_rows(rows) -> list[list]:
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return sorted((list(_flatten(row)) for row in rows), key=_sort_key)

    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row[1:40]}, expected {expected_row[1:40]}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data: DataFolder, query: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    expected = data.arrow(query)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(df, expected.to_pylist())


@contextmanager
def crash_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Simulate a process crash by patching a method to raise once it has completed ``calls`` times."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crashing_wrapper(*args, **kwargs):
        original(*args, **kwargs)
        if next(call_counter) >= calls:
            raise RuntimeError("simulated crash")

    with patch.object(owner, method, crashing_wrapper):
        yield
