"""Reference queries that define each job's expected output in DuckDB SQL over the source tables.

Each `<job>.sql` is an independent implementation that the tests compare with the job. A
`-- uses: a, b` line declares the relations in `shared/` that a file depends on.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_job_names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    names = (file.name for file in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def build_job_sql(job_name: str) -> str:
    """Build a job's SQL as a single statement, with its shared dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in ctes:
                    body = (_SQL_DIR / "shared" / f"{name}.sql").read_text("utf-8")
                    resolve_dependencies(body)
                    ctes[name] = body

    query = (_SQL_DIR / f"{job_name}.sql").read_text("utf-8")
    resolve_dependencies(query)
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if ctes else query
