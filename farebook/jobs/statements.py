"""Reference DuckDB SQL statements that define each job's expected output.

A job's statement is the ``<job>.sql`` file next to its code. Views shared by several statements
are in the ``views`` folder.
"""

import re
from pathlib import Path

# Implementation-defined columns, which are omitted from the job's reference SQL.
OPEN_COLUMNS = {
    "gold_fact_trips_build": ("sk_unit",),
    "gold_unit_history_build": ("sk_unit",),
    "gold_unit_history_catch_up": ("sk_unit",),
    "landing_to_fact_run": ("sk_unit",),
    "trip_table_compaction": ("files_before", "files_after"),
    "unit_history_apply_snapshot": ("sk_unit",),
}

_JOBS_DIR = Path(__file__).parent
_VIEWS_DIR = _JOBS_DIR / "views"


def job_statements() -> dict[str, str]:
    """Return all available reference SQL statements, keyed by job name."""
    files = sorted(
        path for path in _JOBS_DIR.glob("*/*.sql") if path.parent != _VIEWS_DIR
    )
    return {path.stem: with_views(_read_sql(path)) for path in files}


def result_statements() -> dict[str, str]:
    """Return the statements that cover every output column of their job."""
    return {
        name: sql for name, sql in job_statements().items() if name not in OPEN_COLUMNS
    }


def with_views(query: str) -> str:
    """Prepend the query's direct and transitive view dependencies as CTEs."""
    views = {path.stem: _read_sql(path) for path in _VIEWS_DIR.glob("*.sql")}
    ctes = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]}\n)"

    collect_dependencies(query)
    if not ctes:
        return query
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query}\n)"


def _read_sql(path: Path) -> str:
    return path.read_text(encoding="utf-8").strip()
