"""Reference queries for each job, written in plain DuckDB SQL over the source tables.

The queries live in each package's `sql` directory. They define the expected results directly,
without the optimizations that make the jobs scale, and the tests compare job output against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_DEFINITIONS_FILE = _PACKAGE_DIR / "plans" / "sql" / "shared_definitions.sql"

SQL_FILES = {
    file.stem: file
    for file in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    if file != _SHARED_DEFINITIONS_FILE
}


def load_statement(job_name: str) -> str:
    """Load a job's reference query as an executable SQL statement."""
    return with_definitions(SQL_FILES[job_name].read_text(encoding="utf-8"))


def with_definitions(query: str) -> str:
    """Prepend the shared definitions to a query to make it executable."""
    return f"{_SHARED_DEFINITIONS_FILE.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
