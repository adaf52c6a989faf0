"""Reference SQL definitions of job results, run in DuckDB against views named after the tables.

Each job with an exact result has a `.sql` file of the same name next to its code. The query favors clarity
over scalability, and the tests compare the job's output against it.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_CTES_PATH = _PACKAGE_DIR / "shared_terms.sql"


def list_defined_jobs() -> list[str]:
    return sorted(
        path.stem for path in _PACKAGE_DIR.rglob("*.sql") if path != _SHARED_CTES_PATH
    )


def definition(job_name: str) -> str:
    """Return a job's complete reference SQL statement."""
    (path,) = _PACKAGE_DIR.rglob(f"{job_name}.sql")
    return with_shared_ctes(path.read_text("utf-8"))


def with_shared_ctes(query: str) -> str:
    """Wrap `query` so that it can reference the shared CTEs, such as the deduplicated `sales`."""
    return f"{_SHARED_CTES_PATH.read_text('utf-8')}\nSELECT * FROM (\n{query}\n)"
