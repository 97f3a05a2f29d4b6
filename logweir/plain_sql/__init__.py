"""Reference implementations of the jobs in plain DuckDB SQL, not optimised for scale.

Each query is in a ``.sql`` file named after the job, next to its module. A ``$name`` macro expands
to the expression or subquery in this package's ``name.sql``. Tests compare jobs with these queries.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def expand_macros(sql: str) -> str:
    """Recursively expand every ``$name`` macro in the SQL."""

    def expand_match(match: re.Match) -> str:
        path = Path(__file__).with_name(f"{match[1]}.sql")
        return f"(\n{expand_macros(path.read_text(encoding='utf-8'))})"

    return re.sub(r"\$([a-z_]+)", expand_match, sql)


def get_plain_sql(job: Callable, name: str | None = None) -> str | None:
    """Return the job's expanded reference query over the input datasets, or None if it has none.

    Approximate jobs and models have none; ``name`` selects the exact query used as their baseline.
    """
    path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    return expand_macros(path.read_text(encoding="utf-8")) if path.exists() else None
