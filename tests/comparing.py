"""Helpers for comparing a Spark result with its reference SQL query, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pumplake import expected


def open_snapshot(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``snapshot_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    connection.sql("SET TimeZone = 'UTC'")
    for path in Path(snapshot_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def stated(query_name: str, snapshot_dir: str) -> pa.Table:
    """Run the reference SQL query ``query_name`` against the snapshot and return its result."""
    return (
        open_snapshot(snapshot_dir)
        .sql(expected.load_statement(query_name))
        .to_arrow_table()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    reference: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same column names, types and rows, ignoring row order.

    Duplicate rows must occur equally often. Doubles may differ by ``tolerance``; null does not equal NaN.
    """
    actual = _sort_rows(actual)
    reference = _sort_rows(reference)
    assert actual.column_names == reference.column_names
    assert actual.schema.types == reference.schema.types
    assert (
        actual.num_rows == reference.num_rows
    ), f"{len(actual)} rows instead of {len(reference)}"
    for name in actual.column_names:
        left, right = actual[name], reference[name]
        if left.type == pa.float64():
            is_equal = np.isclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}: "
            f"{actual.take(mismatches[:2]).to_pylist()} instead of {reference.take(mismatches[:2]).to_pylist()}"
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-double columns, then by doubles cast to float32 so that rounding errors do not reorder rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_cols = [column for column in table.columns if column.type != pa.float64()]
    float_cols = [
        column.cast(pa.float32(), safe=False)
        for column in table.columns
        if column.type == pa.float64()
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate([*exact_cols, *float_cols])}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
