"""Share one shuffle across aggregations, windows and joins, handling hot keys separately to avoid skew."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

Transform = Callable[[DataFrame], DataFrame]

ROWS_PER_TASK = 500_000
# Number of hash buckets used to detect skew. A bucket is hot if it exceeds the mean size by more than CROWD_ROWS.
HASH_BUCKETS = 4096
CROWD_ROWS = 1_000_000


def transform_by_key(
    df: DataFrame,
    column: str,
    transform: Transform,
    hot_transform: Transform | None = None,
) -> DataFrame:
    """Repartition by ``column`` and apply ``transform``, which must process each key independently.

    Spark shuffles again for each aggregation with different keys. Partitioning by a column common to all of them
    avoids those shuffles, and the row count determines the number of tasks. Rows with hot keys are not repartitioned,
    so each aggregation distributes them by its own keys; ``hot_transform``, if given, replaces ``transform`` for them.
    The column is read twice, so the input should be materialized or cheap to compute.
    """
    regular_df, hot_df, row_count = split_hot_keys(df, column)
    result_df = transform(
        regular_df.repartition(*get_partition_args(df.sparkSession, row_count), column)
    )
    return (
        result_df
        if hot_df is None
        else result_df.unionByName((hot_transform or transform)(hot_df))
    )


def split_hot_keys(
    df: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the regular rows, the rows that may have a hot key in ``columns`` (or None), and the total row count."""
    bucket_expr = expr(f"pmod(xxhash64({', '.join(columns)}), {HASH_BUCKETS})")
    bucket_sizes = dict(df.groupBy(bucket_expr).count().collect())
    row_count = sum(bucket_sizes.values())
    if hot_buckets := [
        bucket
        for bucket, size in bucket_sizes.items()
        if size > row_count // HASH_BUCKETS + CROWD_ROWS
    ]:
        return (
            df.filter(~bucket_expr.isin(hot_buckets)),
            df.filter(bucket_expr.isin(hot_buckets)),
            row_count,
        )
    return df, None, row_count


def get_partition_args(spark: SparkSession, row_count: int) -> list[int]:
    """Return ``[num_partitions]``, sized so that tasks sort in memory, or an empty list for small inputs."""
    num_tasks = row_count // ROWS_PER_TASK
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return []
    return [max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))]
