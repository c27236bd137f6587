"""Compare a query's result against its reference SQL, run by DuckDB on the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from serieslake.definitions import with_shared_ctes
from tests.awkward import COLUMNS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return pa.table(connection.sql(statement))


def select(query_body: str, data_dir: str) -> list[tuple]:
    """Run `SELECT <query_body>`, which may reference the shared CTEs, and return the rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(
            with_shared_ctes(f"SELECT {query_body}"), data_dir
        ).to_pylist()
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    actual_rows, expected_rows = (
        table.sort_by([(name, "ascending") for name in sort_columns]).to_pylist()
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert left == right or all(
            _is_close(left[name], right[name]) for name in left
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
