"""Helpers for comparing a job's output with its DuckDB reference query."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(
    df: DataFrame,
    query: str,
    data_dir: str | Path,
    ignore_columns: Collection[str] = (),
) -> int:
    """Assert that ``df``, without ``ignore_columns``, has the query's schema and rows; return the row count.

    Row order is ignored. Doubles are compared with a relative tolerance of 1e-12, and all other values exactly.
    """
    assert set(ignore_columns) <= set(df.columns)
    actual = df.drop(*ignore_columns).toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(query))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_groups = _group_doubles_by_exact_columns(actual)
    expected_groups = _group_doubles_by_exact_columns(expected)
    unexpected = list(actual_groups.keys() - expected_groups.keys())
    missing = list(expected_groups.keys() - actual_groups.keys())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"
    for key, expected_rows in expected_groups.items():
        assert len(actual_groups[key]) == len(expected_rows), key
        for actual_row, expected_row in zip(
            sorted(actual_groups[key]), sorted(expected_rows)
        ):
            assert actual_row == expected_row or actual_row == pytest.approx(
                expected_row, rel=1e-12
            ), key
    return actual.num_rows


def _group_doubles_by_exact_columns(table: pa.Table) -> dict[tuple, list[list[float]]]:
    groups = defaultdict(list)
    for row in zip(*(column.to_pylist() for column in table.columns)):
        key = tuple(float if isinstance(value, float) else value for value in row)
        groups[key].append([value for value in row if isinstance(value, float)])
    return groups
