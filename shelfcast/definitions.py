"""Reference SQL queries that compute each job's expected output from the raw tables in DuckDB.

Each query lives in the ``sql`` directory next to its job's module and serves as the test oracle
for that job. The queries favour readability over performance and share no logic with the jobs.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_SHARED_SQL_DIR = files("shelfcast.plans") / "sql" / "shared"


def _get_sql_path(job: Callable) -> Traversable:
    package = job.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{job.__name__}.sql"


def has_sql(job: Callable) -> bool:
    return "." in job.__module__ and _get_sql_path(job).is_file()


def load_job_sql(job: Callable) -> str:
    """Load the reference query that reproduces the job's output with default parameters."""
    return expand_shared_subqueries(_get_sql_path(job).read_text())


def expand_shared_subqueries(query: str) -> str:
    """Replace each ``${name}`` placeholder with the subquery in ``plans/sql/shared/<name>.sql``."""

    def load_subquery(match: re.Match) -> str:
        return f"(\n{expand_shared_subqueries((_SHARED_SQL_DIR / f'{match[1]}.sql').read_text())})"

    return re.sub(r"\$\{(\w+)\}", load_subquery, query)
