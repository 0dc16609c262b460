"""Helpers for comparing Spark results with each other and with DuckDB results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa


def values(df, *columns):
    """Collect the rows of a DataFrame as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def run_sql(data_dir, sql):
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(sql))


def row_counts(table):
    """Return the rows of an Arrow table as a multiset."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row.values())
        for row in table.to_pylist()
    )


def assert_same_table(actual, expected):
    assert actual.column_names == expected.column_names
    assert row_counts(actual) == row_counts(expected)
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            pa.types.is_list(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
