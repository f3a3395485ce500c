"""Helpers for comparing Spark results with DuckDB or pandas reference results on the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pricestrata.queries.catalog import expected_sql
from pricestrata.sources.inputs import INPUT_SCHEMAS


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the reference SQL for ``query_name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(expected_sql(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        else:
            pd.testing.assert_series_equal(
                actual_col.to_pandas(), expected_col.to_pandas(), check_exact=True
            )


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))
