"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The statements use none of the Spark jobs' optimizations, so they serve as a readable
specification and an independent check. They are not intended for large datasets.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def shared_ctes() -> str:
    """Return the ``WITH`` clause that defines articles, hits, runs and the other shared CTEs."""
    return files("newstone").joinpath("terms.sql").read_text(encoding="utf-8")


def get_statement_path(query: Callable) -> Traversable:
    """Return the path of a query's SQL file in its package's ``sql`` folder. It may not exist."""
    package = query.__module__.rpartition(".")[0]
    return files(package).joinpath("sql", f"{query.__name__}.sql")


def plain_sql(query: Callable) -> str:
    """Return a query's complete SQL statement, which expects a view for each input table."""
    return with_shared_ctes(get_statement_path(query).read_text(encoding="utf-8"))


def with_shared_ctes(statement: str) -> str:
    """Wrap a statement in a subquery and prepend the shared CTEs."""
    return f"{shared_ctes()}SELECT * FROM (\n{statement})"
