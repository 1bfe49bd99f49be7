"""Reference implementations of the queries in plain DuckDB SQL, over views of the raw tables.

The statements are written for clarity rather than speed and share no code with the Spark plans, so
they serve as an independent test oracle. Run timestamp columns are omitted.
"""

from importlib.resources import files


def load_shared_ctes(*names: str) -> str:
    """Load the common table expressions from the named files in ``shared/``."""
    shared_dir = files(__name__) / "shared"
    return ",\n".join(
        (shared_dir / f"{name}.sql").read_text("utf-8").strip() for name in names
    )


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to ``query`` to form a complete SQL statement."""
    ctes = load_shared_ctes("declarations", "csv_lines", "cells", "star")
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def statement(name: str, package: str = __name__) -> str:
    """Load ``<name>.sql`` from ``package`` and return the complete SQL statement."""
    return with_shared_ctes((files(package) / f"{name}.sql").read_text("utf-8"))


def statement_names() -> list[str]:
    """Return the sorted names of all queries that have a SQL statement."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )
