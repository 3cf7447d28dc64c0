"""Select the first, last or top-k rows per key. Rows are reduced before the shuffle, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, expr, row_number

FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date"}


def prepend_key_hash(keys: Sequence[str]) -> list[str]:
    """Return the keys preceded by a SQL expression for their hash, for sort-based aggregations and windows.

    The groups are unchanged, but sorting is faster when there are many small ones. Spark sorts on an eight-byte prefix
    of the first key and compares whole rows on ties, and names often share a prefix.
    """
    return [f"xxhash64({', '.join(keys)})", *keys]


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("line_id",),
    **aggregates: str,
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any SQL aggregates over all of the key's rows.

    Null keys are treated as equal. The ordering columns must not be null, and tied rows must be exact duplicates.
    """
    return _select_per_key("min", rows, keys, order_by, aggregates)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("line_id",),
    **aggregates: str,
) -> DataFrame:
    """Return the last row per key by ``order_by``; otherwise the same as :func:`first_per_key`."""
    return _select_per_key("max", rows, keys, order_by, aggregates)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``output_col``.

    Spark plans this pattern as a partial top-k before the shuffle, for k up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    ranked_df = rows.withColumn(
        output_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"{output_col} <= {k}")


def _select_per_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    types = {
        name: data_type for name, data_type in rows.dtypes if name not in aggregates
    }
    value_cols = [name for name in types if name not in keys]
    # Put date keys last: Spark sorts on the first key and compares whole rows on ties, which are common for dates.
    keys = sorted(keys, key=lambda name: types[name] == "date")
    if len(order_by) == 1 and all(
        types[name] in FIXED_WIDTH_TYPES for name in value_cols
    ):
        # One aggregate per column lets Spark prune unused columns and use hash aggregation.
        (order_col,) = order_by
        value_exprs = {
            name: (
                f"{agg_func}({name})"
                if name == order_col
                else f"{agg_func}_by({name}, {order_col})"
            )
            for name in value_cols
        }
    elif aggregates:
        # Spark computes the repeated aggregate once, so each value is shuffled once.
        struct_fields = ", ".join(dict.fromkeys([*order_by, *value_cols]))
        value_exprs = {
            name: f"{agg_func}(struct({struct_fields})).{name}" for name in value_cols
        }
    else:
        direction = asc if agg_func == "min" else desc
        return top_per_key(rows, keys, [*map(direction, order_by)], 1, "_place").drop(
            "_place"
        )
    agg_exprs = [
        expr(f"{sql} AS {name}") for name, sql in (value_exprs | aggregates).items()
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).selectExpr(*types, *aggregates)
