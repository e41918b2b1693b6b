"""Reference implementations of jobs in DuckDB SQL, using the same input tables.

The tests compare each job's output with its reference query, ``<job>.sql``. Queries may use the
shared definitions in ``common.sql``.
"""

from importlib import resources


def get_job_sql(job: str) -> str:
    """Return the complete reference query for ``job``, including the shared definitions."""
    sql_dir = resources.files(__name__)
    common_sql, job_sql = (
        (sql_dir / f"{name}.sql").read_text() for name in ("common", job)
    )
    return f"{common_sql}SELECT * FROM (\n{job_sql})"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    file_names = [file.name for file in resources.files(__name__).iterdir()]
    return sorted(
        name[:-4]
        for name in file_names
        if name.endswith(".sql") and name != "common.sql"
    )
