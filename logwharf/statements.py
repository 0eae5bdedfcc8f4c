"""Reference implementations of the queries in plain DuckDB SQL.

The SQL for query ``name`` in ``logwharf.<package>.queries`` is in ``<package>/sql/<name>.sql`` and reads the archived
datasets as views. The statements share no code with the Spark jobs and are not written for scale, so they serve as a
readable specification, and the tests compare each query against its statement. A ``$name`` placeholder expands to the
common table expressions in ``sql/<name>.sql``.
"""

from importlib.resources import files
from string import Template


def _read_sql_files(package: str) -> dict[str, str]:
    folder = files(package) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in folder.iterdir()
    }


def duckdb_statements() -> dict[str, str]:
    """Return the reference statement for each query that can be expressed in SQL, keyed by query name."""
    shared_ctes = _read_sql_files("logwharf")
    return {
        name: Template(statement).safe_substitute(shared_ctes)
        for package in ("plans", "streaming", "quality", "reports")
        for name, statement in sorted(_read_sql_files(f"logwharf.{package}").items())
    }
