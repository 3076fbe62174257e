"""Compare DataFrames with expected rows or with a DuckDB query, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from voxelmill.sources.tables import SCHEMAS


def rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(tuples):
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    """Assert that `df` matches the query result in schema and values, within a floating-point tolerance."""
    actual, expected = (
        _sort_table(table) for table in (df.toArrow(), run_sql(query, data_dir))
    )
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows > 0
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            assert actual[name].equals(expected[name]), f"column {name} differs"


def _sort_table(table):
    with duckdb.connect() as conn:
        sort_columns = [
            field.name for field in table.schema if not pa.types.is_floating(field.type)
        ]
        return conn.from_arrow(table).sort(*sort_columns).to_arrow_table()
