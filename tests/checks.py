"""Test helpers for reading tables without Spark, comparing results and injecting failures."""

import io
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from contextlib import redirect_stdout
from dataclasses import dataclass
from functools import cache
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cabflow.sources.stores import Sink
from cabflow.sources.tables import TABLE_SCHEMAS, table_path

Rows = list[dict[str, Any]]


@dataclass(frozen=True)
class FailingSink:
    """A sink that writes the batch to the optional ``after`` sink and then always raises."""

    MESSAGE = "a crash that the test arranged"

    after: Sink | None = None

    def write(self, df: DataFrame, label: str | None = None) -> bool:
        if self.after is not None:
            self.after.write(df, label)
        raise RuntimeError(self.MESSAGE)


@cache
def _table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


def read_table_rows(data_dir: str, name: str) -> Rows:
    return _table(data_dir, name).to_pylist()


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> Rows:
    """Run a DuckDB query on the tables in ``data_dir``, with optional table overrides."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.from_arrow(overrides.get(name, _table(data_dir, name))).create(
                name
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    """Collect a DataFrame as dictionaries, with timezone-aware UTC timestamps."""
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Any, Rows]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def pick(row: dict | None, columns: Iterable[str]) -> dict:
    """Select the given columns from a row, using None for any that are missing."""
    return {name: (row or {}).get(name) for name in columns}


def assert_same_rows(
    result: DataFrame | Rows, expected: Rows, tolerance: float = 1e-12
) -> None:
    """Assert that the columns match in order and the rows match in any order."""
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    assert (
        expected
    ), "the expected result is empty, so the comparison would show nothing"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    assert list(actual[0]) == list(expected[0]), f"columns are {list(actual[0])}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in expected_row
        )
        assert rows_match, f"got\n{actual_row}\ninstead of\n{expected_row}"


def _sort_key(row: dict) -> tuple:
    non_floats = [str(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected
