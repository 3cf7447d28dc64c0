"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each definition is stored next to the query's code as ``sql/<query name>.sql``. It favours clarity over scalability, and
the tests validate the Spark implementation against it. It references the archive tables by name and may use the views
in ``warehouse/sql/shared_views.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def sql_definition(query: Callable) -> str | None:
    """Return the self-contained reference SQL for a query function, or None if it has no SQL equivalent."""
    sql_file = (
        files(query.__module__.rpartition(".")[0] or query.__module__)
        / "sql"
        / f"{query.__name__}.sql"
    )
    return (
        with_shared_views(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to a SELECT statement."""
    views = (files("pitchmart.warehouse") / "sql" / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"{views}\nSELECT * FROM (\n{statement}\n)"
