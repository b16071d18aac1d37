"""Reference DuckDB queries over the input tables. Tests compare each job's output with its query's result.

``<job>.sql`` is the query for the job function of that name. ``shared/<name>.sql`` is a CTE used by several queries.
"""

from __future__ import annotations

import re
from importlib.resources import files


def get_expected_sql(job_name: str) -> str | None:
    """Return a job's reference query with its shared CTEs, or None if the job has no SQL equivalent."""
    sql_path = files(__name__) / f"{job_name}.sql"
    return _with_shared_ctes(sql_path.read_text()) if sql_path.is_file() else None


def _with_shared_ctes(query: str) -> str:
    cte_paths = {
        path.name.removesuffix(".sql"): path
        for path in (files(__name__) / "shared").iterdir()
    }
    referenced_names = sorted(
        cte_paths.keys() & set(re.findall(r"\b(?:FROM|JOIN) (\w+)", query))
    )
    ctes = ",\n".join(
        f"{name} AS (\n{_with_shared_ctes(cte_paths[name].read_text())})"
        for name in referenced_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n" if referenced_names else query
