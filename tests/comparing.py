"""Helpers for comparing Spark results against DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (left, right) in enumerate(zip(actual_col, expected_col))
                if left != right
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]
