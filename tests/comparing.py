"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Absolute tolerances for columns based on floating-point sums, where rounding depends on the
# summation order. All other columns must match exactly.
TOLERANCES = {
    "equal_weight_return": 1.01e-6,
    "tasi_proxy_close": 1.01e-4,
    "tasi_proxy_sma200": 1.01e-4,
    **dict.fromkeys(
        ("alpha", "beta", "r_squared", "rank_correlation", "concentration"), 1e-10
    ),
    **dict.fromkeys(
        ("index_return", "excess_return", "mean_return", "median_return"), 1e-10
    ),
    **dict.fromkeys(("ema200", "mean_rank_shift", "full_index", "calm_index"), 1e-10),
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return pa.table(connection.sql(query))


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_column = actual[name]
        expected_column = expected[name]
        assert (
            actual_column.is_null() == expected_column.is_null()
        ), f"nulls differ in {name}"
        if name in TOLERANCES:
            np.testing.assert_allclose(
                actual_column, expected_column, 1e-11, TOLERANCES[name], err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual_column, expected_column, err_msg=name)


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.cast(
        pa.schema((field.name, _normalize_type(field.type)) for field in table.schema)
    )
    sort_keys = sorted(table.column_names, key=TOLERANCES.__contains__)
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us", "UTC")
    return pa.string() if dtype in (pa.large_string(), pa.string_view()) else dtype
