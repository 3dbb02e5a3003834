"""Reference SQL for the jobs.

Most jobs have a ``sql/<function name>.sql`` file next to their code. It defines the job's expected
result for default parameters, in DuckDB's dialect, and is not optimized for scale. The tests
compare each job with its reference query, and analysts can read it as the job's specification.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if the job has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
