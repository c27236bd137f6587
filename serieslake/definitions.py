"""Reference implementations of the queries in plain DuckDB SQL.

Each query's SQL is in the `sql` directory next to its module. The statements favour clarity over scalability, and the
tests compare the Spark results against them.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def has_sql(query: Callable) -> bool:
    """Return whether the query has reference SQL. Queries that produce an estimate or a fitted model do not."""
    return _get_sql_file(query).is_file()


def build_query_sql(query: Callable) -> str:
    """Build a self-contained statement that reads from views named after the input tables."""
    return with_shared_ctes(read_query_sql(query))


def read_query_sql(query: Callable) -> str:
    """Read the query's SQL statement, without the shared CTEs."""
    return _get_sql_file(query).read_text(encoding="utf-8")


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared common table expressions (CTEs) to `statement`."""
    shared_ctes = (
        files("serieslake")
        .joinpath("sql", "building_blocks.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def _get_sql_file(query: Callable) -> Traversable:
    return files(query.__module__.rpartition(".")[0]).joinpath(
        "sql", f"{query.__name__}.sql"
    )
