"""Helpers for comparing a Spark result with a DuckDB or Spark result, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a floating-point tolerance of 1e-9."""
    left, right = (_sort_table(table) for table in (actual, expected))
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        _assert_same_values(
            left[name].combine_chunks(), right[name].combine_chunks(), name
        )


def collect_column(df: DataFrame, name: str, order_by: str = "id") -> list:
    return [row[0] for row in df.orderBy(order_by).select(name).collect()]


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(left: pa.Array, right: pa.Array, name: str) -> None:
    assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(left.type):
        assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
        _assert_same_values(left.flatten(), right.flatten(), name)
        return
    assert left.type == right.type, name
    if pa.types.is_floating(left.type):
        actual, expected = (
            array.to_numpy(zero_copy_only=False) for array in (left, right)
        )
        np.testing.assert_allclose(
            actual, expected, rtol=1e-14, atol=1e-9, err_msg=name
        )
    else:
        assert left.equals(
            right
        ), f"values differ in {name}:\n{left.diff(right)[:1000]}"
