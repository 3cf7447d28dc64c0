"""Queries that check key and column constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return null or duplicate keys. ``problem`` is ``null_key`` if any key column is null, else ``duplicate``."""
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    return (
        df.groupBy(*keys)
        .agg(expr("count(1) AS row_count"))
        .filter(f"{has_null} OR row_count > 1")
        .selectExpr(
            *keys, f"if({has_null}, 'null_key', 'duplicate') AS problem", "row_count"
        )
    )


def find_orphan_keys(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    **aggregates: str,
) -> DataFrame:
    """Return each non-null ``orphan_value`` missing from the parent, with ``row_count`` and any extra SQL aggregates."""
    child_keys_df = child.groupBy(expr(f"{column} AS orphan_value")).agg(
        expr("count(1) AS row_count"),
        *[expr(f"{sql} AS {name}") for name, sql in aggregates.items()],
    )
    return find_unmatched_rows(
        child_keys_df.filter("orphan_value IS NOT NULL"),
        "orphan_value",
        parent,
        parent_column,
    )


def find_unmatched_rows(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return the child rows whose foreign key is null or missing from the parent."""
    return child.join(
        parent.selectExpr(f"{parent_column} AS {column}"), column, "left_anti"
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], max_length: int
) -> DataFrame:
    """Profile each column in one scan: null count, count of strings over ``max_length`` and maximum string length."""
    types = dict(df.dtypes)

    def profile_sql(column: str) -> str:
        length = f"length({column})" if types[column] == "string" else "int(NULL)"
        return (
            f"struct('{column}' AS column_name, count(1) AS row_count, count_if({column} IS NULL) AS null_rows, "
            f"count_if({length} > {max_length}) AS too_long_rows, max({length}) AS max_length)"
        )

    return df.agg(
        expr(f"array({', '.join(map(profile_sql, columns))}) AS profiles")
    ).selectExpr("inline(profiles)")
