"""Strict casting of feed strings to typed values.

Spark's built-in casts accept padding, plus signs, exponents and literals such as ``NaN``. In a feed these indicate a
malformed record, so a field is cast only if the entire value matches the pattern for its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and number formats used by the feeds. Year 0000 is rejected because it is not a valid calendar year.
DATE_FORMAT = "dd-MMM-yyyy"
TYPE_PATTERNS = {
    "date": "[0-9]{2}-[A-Za-z]{3}-(?!0000)[0-9]{4}",
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
}


def full_match_sql(expr: str, pattern: str) -> str:
    """Build a SQL predicate for a full regex match. Unlike ``$``, it rejects a trailing newline."""
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def safe_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a string to the given type, returning null for null or malformed input."""
    if data_type == "string":
        return expr
    cast_sql = (
        f"try_to_date({expr}, '{DATE_FORMAT}')"
        if data_type == "date"
        else f"try_cast({expr} AS {data_type})"
    )
    return f"CASE WHEN {full_match_sql(expr, TYPE_PATTERNS[data_type])} THEN {cast_sql} END"


def cast_failure_sql(expr: str, data_type: str) -> str:
    """Build a SQL predicate that is true when a non-null string fails to cast."""
    return f"({expr} IS NOT NULL AND {safe_cast_sql(expr, data_type)} IS NULL)"


def safe_cast(expr: str, data_type: str) -> Column:
    """Cast a string to the given type, returning null for null or malformed input."""
    return F.expr(safe_cast_sql(expr, data_type))
