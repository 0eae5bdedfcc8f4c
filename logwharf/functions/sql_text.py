"""Spark SQL string builders for statements and for expressions shared by stored views and DataFrame code."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

# Chained SELECT lists, each reading the output columns of the previous one.
Projections = Sequence[Sequence[str]]


def sql_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also escaping ``${...}`` to prevent Spark's variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def sql_let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within the expression ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def apply_projections(df: DataFrame, projections: Projections) -> DataFrame:
    return reduce(lambda acc, columns: acc.selectExpr(*columns), projections, df)


def build_projection_sql(source: str, projections: Projections) -> str:
    """Build the SQL equivalent of ``apply_projections`` as a subquery over a table name or another subquery."""
    return reduce(
        lambda acc, columns: f"(SELECT {', '.join(columns)} FROM {acc})",
        projections,
        source,
    )
