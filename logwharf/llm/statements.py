"""Plain DuckDB SQL equivalents of selected corpus queries, written against views of the tables."""

from importlib.resources import files


def get_duckdb_statement(query_name: str) -> str:
    """Return the DuckDB SQL for the function ``query_name`` in ``logwharf.llm.queries``."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
