"""Order-dependent operators that avoid processing a whole table or group in one task.

A window function sends each group to a single task. These operators instead split the rows into *slices*, range
partitions of roughly equal size, so that a skewed group spans many slices. Each slice is processed independently, and
per-slice summaries carry results across the boundaries. The sort order must be total within each group.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from pitchmart.operators.gathering import Transform, split_hot_keys, get_partition_args
from pitchmart.operators.merge import join_null_safe
from pitchmart.operators.picks import prepend_key_hash
from pitchmart.sources.scratch import materialize, materialize_with_metrics

SortOrder = Sequence[Column | str]

# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
ROW_IN_PARTITION = f"monotonically_increasing_id() & {(1 << 33) - 1}"
# Rows per bitmask, limited to the number of bits in a positive bigint.
BLOCK_ROWS = 63


def number_rows(
    df: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive row numbers in sort order from ``after + 1``, for surrogate keys and global rankings."""
    return _with_global_row_numbers(
        _range_partition_and_sort(df, order_by), output_col, after
    )


def deduplicate_and_number(
    df: DataFrame,
    keys: Sequence[str],
    deduplicate: Transform,
    prune: Transform,
    output_col: str,
    after: int = 0,
) -> DataFrame:
    """Deduplicate, prune and number rows in ``keys`` order with a single shuffle; see :func:`number_rows`.

    ``deduplicate`` selects one row per key, and ``prune`` drops rows or columns. Hot keys are also deduplicated before
    the shuffle to avoid skewed slices. The input is read several times and should be materialized.
    """
    regular_df, hot_df, row_count = split_hot_keys(df, *keys)
    df = regular_df if hot_df is None else regular_df.unionByName(deduplicate(hot_df))
    partitioned_df = df.repartitionByRange(
        *get_partition_args(df.sparkSession, row_count), *keys
    )
    return _with_global_row_numbers(
        _with_partition_offsets(
            prune(deduplicate(partitioned_df)).sortWithinPartitions(*keys)
        ),
        output_col,
        after,
        "zstd",
    )


def _with_global_row_numbers(
    df: DataFrame, output_col: str, after: int, compression: str | None = None
) -> DataFrame:
    df, metrics = materialize_with_metrics(
        df, compression=compression, last_slice="max(_slice)"
    )
    slice_sizes = [0] * (metrics["last_slice"] or 0)
    if slice_sizes:
        for slice_id, size in (
            df.filter(f"_slice < {len(slice_sizes)}")
            .groupBy("_slice")
            .count()
            .collect()
        ):
            slice_sizes[slice_id] = size
    starts_sql = ", ".join(
        f"{start}L" for start in accumulate(slice_sizes, initial=after + 1)
    )
    return df.selectExpr(
        "*", f"array({starts_sql})[_slice] + _offset AS {output_col}"
    ).drop("_slice", "_offset")


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in ``output_col`` and add a ``group_size`` column."""
    partitioned_df = materialize(_range_partition_and_sort(df, order_by, keys))
    group_window = Window.partitionBy(*keys)
    slice_stats_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(expr("min(_offset) AS _first"), expr("count(1) AS _rows"))
        .withColumns(
            {
                "_through": F.sum("_rows").over(group_window.orderBy("_slice")),
                "group_size": F.sum("_rows").over(group_window),
            }
        )
    )
    return join_null_safe(partitioned_df, slice_stats_df, [*keys, "_slice"]).selectExpr(
        *df.columns,
        f"_through - _rows + _offset - _first + 1 AS {output_col}",
        "group_size",
    )


def with_previous_values(
    df: DataFrame, keys: Sequence[str], order_by: str, columns: Sequence[str]
) -> DataFrame:
    """Add each column's previous non-null value within the group, along with that row's ``order_by`` value.

    The new columns are named ``previous_<column>`` and ``previous_<column>_at``.
    """
    partitioned_df = materialize(_range_partition_and_sort(df, [order_by], keys))
    sources = {f"previous_{column}": column for column in columns}
    sources |= {
        f"previous_{column}_at": f"nvl2({column}, {order_by}, NULL)"
        for column in columns
    }

    def previous_value_sql(
        value: str, partition_cols: Sequence[str], order_col: str
    ) -> str:
        return f"last({value}, true) {_preceding_window_sql(partition_cols, order_col)}"

    # Only a slice's first group can continue from an earlier slice, so both broadcasts have at most two rows per slice.
    boundary_keys_df = partitioned_df.filter("_offset = 0 AND _slice > 0").selectExpr(
        *keys
    )
    carryover_df = (
        join_null_safe(partitioned_df, broadcast(boundary_keys_df), keys, "left_semi")
        .groupBy(*keys, "_slice")
        .agg(
            *[
                expr(f"max_by({sql}, nvl2({sql}, _offset, NULL)) AS {name}")
                for name, sql in sources.items()
            ]
        )
        .selectExpr(
            *keys,
            "_slice",
            *[
                f"{previous_value_sql(name, keys, '_slice')} AS _{name}"
                for name in sources
            ],
        )
    )
    within_slice_df = partitioned_df.selectExpr(
        "*",
        *[
            f"{previous_value_sql(sql, [*keys, '_slice'], '_offset')} AS {name}"
            for name, sql in sources.items()
        ],
    )
    return join_null_safe(
        within_slice_df, broadcast(carryover_df), [*keys, "_slice"], "left"
    ).selectExpr(
        *df.columns, *[f"coalesce({name}, _{name}) AS {name}" for name in sources]
    )


def find_longest_streaks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    conditions: Mapping[str, str],
) -> DataFrame:
    """Return each group's ``group_size`` and longest streak of consecutive rows for each named SQL condition.

    Conditions must never evaluate to null. Each segment of rows is summarised by its opening, longest and closing
    streak lengths. Blocks of sorted rows are packed into bitmasks and summarised, then the summaries are merged per
    slice and finally per group.
    """
    bit_index = f"int(_offset % {BLOCK_ROWS})"
    bitmasks = [
        f"shiftright(bit_or(shiftleft(bigint({sql}), {bit_index})), min({bit_index}))"
        for sql in conditions.values()
    ]
    streak_lengths = [
        f"transform(split(reverse(lpad(bin({name}), group_size, '0')), '0'), run -> length(run)) AS {name}"
        for name in conditions
    ]
    summaries = [
        f"struct({name}[0] AS opening, array_max({name}) AS longest, element_at({name}, -1) AS closing) AS {name}"
        for name in conditions
    ]
    blocks_df = (
        _range_partition_and_sort(df, order_by, keys)
        .groupBy(*keys, "_slice", expr(f"_offset div {BLOCK_ROWS} AS _block"))
        .agg(
            expr("int(count(1)) AS group_size"),
            *[expr(sql).alias(name) for sql, name in zip(bitmasks, conditions)],
        )
        .selectExpr(*keys, "_slice", "_block", "group_size", *streak_lengths)
        .selectExpr(*keys, "_slice", "_block", "group_size", *summaries)
    )
    slices_df = _merge_streak_segments(
        blocks_df, [*keys, "_slice"], "_block", conditions
    )
    return _merge_streak_segments(slices_df, keys, "_slice", conditions).selectExpr(
        *keys, "group_size", *[f"{name}.longest AS {name}" for name in conditions]
    )


def _merge_streak_segments(
    segments: DataFrame,
    keys: Sequence[str],
    order_by: str,
    streak_cols: Collection[str],
) -> DataFrame:
    """Merge each key's consecutive segment summaries. A *break* is the position of a row that fails a condition."""
    window_sql = _preceding_window_sql(keys, order_by)
    last_break = (
        "if({0}.closing < group_size, _before + group_size - {0}.closing, 0)".format
    )
    carryover_exprs = [
        f"_before - coalesce(max({last_break(name)}) {window_sql}, 0) AS {name}_carried"
        for name in streak_cols
    ]
    merge_exprs = [f"""struct(
            coalesce(min(_before + {name}.opening) FILTER (WHERE {name}.opening < group_size), sum(group_size)) opening,
            max(greatest({name}.longest, {name}_carried + {name}.opening)) AS longest,
            sum(group_size) - max({last_break(name)}) AS closing
        ) AS {name}""" for name in streak_cols]
    return (
        segments.selectExpr(
            "*", f"coalesce(sum(group_size) {window_sql}, 0) AS _before"
        )
        .selectExpr("*", *carryover_exprs)
        .groupBy(*keys)
        .agg(expr("sum(group_size) AS group_size"), *map(expr, merge_exprs))
    )


def _preceding_window_sql(keys: Sequence[str], order_by: str) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _range_partition_and_sort(
    df: DataFrame, order_by: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_slice`` and the row's ``_offset`` within it.

    Range boundaries are sampled once per execution and are stable across task retries. Materialize the result if it is
    read more than once, or each read could see different boundaries.
    """
    if keys:
        order_by = [*map(expr, prepend_key_hash(keys)), *order_by]
    return _with_partition_offsets(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )


def _with_partition_offsets(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.selectExpr(
        "*", "spark_partition_id() AS _slice", f"{ROW_IN_PARTITION} AS _offset"
    )
