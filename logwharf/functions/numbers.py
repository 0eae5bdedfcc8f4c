"""Numeric parsing for string fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from logwharf.functions.sql_text import sql_text

# Stricter than Spark's cast, which also accepts surrounding whitespace, "NaN", "1d" and hexadecimal floats.
_DECIMAL_NUMBER = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def number(text: Column) -> Column:
    """Parse a decimal string as a double; return null if it is invalid or overflows."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(value) < float("inf")), value)


def number_sql(text: str) -> str:
    """Build the SQL equivalent of ``number``."""
    value = f"try_cast({text} AS double)"
    return f"if({text} RLIKE {sql_text(_DECIMAL_NUMBER)} AND abs({value}) < double('inf'), {value}, NULL)"


def money(text: Column) -> Column:
    """Parse ``text`` as ``decimal(18,2)``, rounding half away from zero; return null if it is invalid or overflows."""
    magnitude = F.abs(number(text))
    # Handle very small and very large values first so extreme exponents never reach decimal arithmetic.
    return (
        when(magnitude < 1e-3, lit("0"))
        .when(magnitude < 1e17, text)
        .try_cast("decimal(18,2)")
    )
