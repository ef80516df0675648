"""Compute expected rows from the SQL definitions and compare results regardless of order."""

import threading
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from nosomine.plans.definitions import (
    SQL_FOLDER,
    resolve_dependencies,
    load_definitions,
)
from nosomine.sources.tables import SCHEMAS

DEFINITIONS = load_definitions(SQL_FOLDER)


class SqlOracle:
    """Evaluates SQL definitions over Parquet tables in DuckDB, materializing each at most once."""

    def __init__(
        self, folder: str, definitions: Mapping[str, str] = DEFINITIONS
    ) -> None:
        self.folder = folder
        self._definitions = definitions
        self._database = duckdb.connect()
        self._lock = threading.Lock()
        self._computed: set[str] = set()
        for table in SCHEMAS:
            self._database.read_parquet(f"{folder}/{table}.parquet").create_view(table)

    def table(self, sql: str) -> pa.Table:
        """Run a query that may reference any input table or definition."""
        with self._lock:
            for name in resolve_dependencies("", {**self._definitions, "": sql}):
                if name not in self._computed:
                    self._database.execute(
                        f"CREATE TABLE {name} AS {self._definitions[name]}"
                    )
                    self._computed.add(name)
            return pa.table(self._database.sql(sql))

    def rows(self, sql: str) -> list[tuple]:
        """Run a query and return its rows as tuples."""
        return _rows(self.table(sql))

    def check(self, result: DataFrame, name: str) -> int:
        """Assert that a result matches a definition's schema and rows; return the row count."""
        actual = result.toArrow()
        expected = self.table(f"SELECT * FROM {name}")
        assert _column_types(actual) == _column_types(
            expected
        ), f"{actual.schema} instead of {expected.schema}"
        assert_same_rows(_rows(actual), _rows(expected))
        return len(actual)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a small float tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_non_float_sort_key) for rows in (actual, expected)
    )
    for actual_row, row in zip(actual, expected):
        assert actual_row == row or actual_row == tuple(
            map(_approx_if_float, row)
        ), f"{actual_row} instead of {row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-7, abs=1e-10) if isinstance(value, float) else value
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
