"""DuckDB SQL reference implementations of the exact jobs, used to test the Spark versions.

``sql/<job>.sql`` reads the data folder's tables by name and may use the shared views in ``sql/views``. The
queries are written to be easy to verify on small tables and aren't designed to scale.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a SQL reference implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_job_sql(job_name: str) -> str:
    """Build a self-contained SQL statement for a job."""
    return prepend_required_views((_SQL_DIR / f"{job_name}.sql").read_text())


def prepend_required_views(statement: str) -> str:
    """Prepend the shared views that the statement depends on as CTEs."""
    views = {
        path.stem: path.read_text() for path in sorted(_SQL_DIR.glob("views/*.sql"))
    }
    required_views: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name, view in views.items():
            if name not in required_views and re.search(rf"\b{name}\b", sql):
                collect_dependencies(view)
                required_views[name] = view

    collect_dependencies(statement)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{view})" for name, view in required_views.items()
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{statement})" if required_views else statement
    )
