"""DuckDB reference queries that the tests use to verify job results.

``sql/NAME.sql`` computes the expected result of job ``NAME``, favoring simplicity over scalability.
It reads the input tables by name and can use the shared CTEs in ``sql/terms/``.
The DuckDB session's time zone must be UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("nightmiles.plans") / "sql"


def _load_statements(directory) -> dict[str, str]:
    sql_files = sorted(
        (path for path in directory.iterdir() if path.name.endswith(".sql")), key=str
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in sql_files
    }


def list_job_names() -> list[str]:
    """Return the names of jobs that have a reference query."""
    return list(_load_statements(_SQL_DIR))


def statement(job_name: str) -> str:
    """Return a job's reference query, including the shared CTEs it needs."""
    return with_shared_ctes(_load_statements(_SQL_DIR)[job_name])


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that ``query`` references, in dependency order."""
    shared_ctes = _load_statements(_SQL_DIR / "terms")
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for token in re.findall(r"\w+", re.sub(r"--.*", "", sql)):
            if token in shared_ctes and token not in required_ctes:
                collect_dependencies(shared_ctes[token])
                required_ctes[token] = shared_ctes[token]

    collect_dependencies(query)
    if not required_ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in required_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"
