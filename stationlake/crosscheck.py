"""DuckDB reference queries that the tests use to cross-check job results.

A job's query is the ``.sql`` file named after the job, next to its module. It reads the input
tables as views and can include another file as a subquery: ``{{sources/raw_readings}}`` expands to
the contents of ``sources/raw_readings.sql``.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from pathlib import Path


def _expand_subqueries(sql: str) -> str:
    def load_subquery(placeholder: re.Match) -> str:
        sql_file = resources.files(__package__) / f"{placeholder[1]}.sql"
        return f"(\n{_expand_subqueries(sql_file.read_text('utf-8'))})"

    return re.sub(r"\{\{([\w/]+)\}\}", load_subquery, sql)


def duckdb_sql(job: Callable) -> str | None:
    """Return the job's reference query, or ``None`` if the job has no SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return (
        _expand_subqueries(sql_path.read_text("utf-8")) if sql_path.is_file() else None
    )
