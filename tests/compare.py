"""Run SQL against a data directory with DuckDB and compare results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyloom.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) into a Counter of row tuples."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def edit_distance(one: str, other: str) -> int:
    costs = list(range(len(other) + 1))
    for row, char in enumerate(one, start=1):
        prev_costs, costs = costs, [row]
        for column, other_char in enumerate(other):
            costs.append(
                min(
                    prev_costs[column] + (char != other_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _table_to_multiset(actual)
    expected_rows = _table_to_multiset(expected)
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _table_to_multiset(table: pa.Table) -> Counter:
    columns = [
        ["NaN" if value != value else value for value in column.to_pylist()]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def _sort_key(row: tuple) -> tuple:
    return [repr(value) for value in row if not isinstance(value, float)], [
        v for v in row if isinstance(v, float)
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
