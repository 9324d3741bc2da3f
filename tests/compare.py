"""Helpers for comparing Spark results with DuckDB results or rows computed in plain Python."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(export_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables of an export and return the result."""
    with duckdb.connect() as connection:
        for path in Path(export_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[Sequence],
    *,
    ordered: bool = False,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, including duplicates. Tolerance applies only to float columns."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif not isinstance(expected, pa.Table):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        schema = pa.schema(field.with_nullable(True) for field in actual.schema)
        expected = pa.Table.from_pylist(rows, schema)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _normalize_for_comparison(
        actual, ordered
    ), _normalize_for_comparison(expected, ordered)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert (
                actual_col.type == expected_col.type
            ), f"{name} is {actual_col.type}, not {expected_col.type}"
            row = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            actual_row = actual.slice(row, 1).to_pylist()
            expected_row = expected.slice(row, 1).to_pylist()
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def _normalize_for_comparison(table: pa.Table, ordered: bool) -> pa.Table:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    table = pa.table(columns, table.column_names)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return (
        table
        if ordered
        else table.sort_by([(f.name, "ascending") for f in sort_fields])
    )
