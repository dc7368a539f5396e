"""Reference implementations of the jobs in DuckDB SQL over the archived tables.

Each `<job>.sql` is written for clarity rather than scale, and the tests compare the job's output against it.
`_views.sql` defines the shared views.
"""

from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    file_names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in file_names
        if name.endswith(".sql") and not name.startswith("_")
    )


def with_views(query: str) -> str:
    """Combine the shared view definitions and a query into one self-contained statement."""
    return f"{(_SQL_DIR / '_views.sql').read_text()}\nSELECT * FROM (\n{query}\n)"


def load_statement(job: str) -> str:
    return with_views((_SQL_DIR / f"{job}.sql").read_text())
