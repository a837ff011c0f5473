"""Helpers for comparing results with DuckDB's on the same tables, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(statement: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(statement))


def _sort_rows(table: pa.Table) -> pa.Table:
    normalised_columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(normalised_columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-6
) -> None:
    """Assert that columns, types, nulls and values match, with floats within `tolerance` or nine significant digits."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
            )
        else:
            equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(equal | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy())
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows: {actual.take(mismatches[:1]).to_pylist()} "
            f"instead of {expected.take(mismatches[:1]).to_pylist()}"
        )
