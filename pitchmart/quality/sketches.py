"""Low-cost profiles of very large feeds. They shuffle fixed-size sketches instead of keys or values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from pitchmart.sources.feeds import Feed

# 2^15 HyperLogLog registers give a standard error of 0.6%.
HLL_PRECISION = 15
NAME_BUCKETS = 4096
PERCENTILES = (25, 50, 75, 90, 99)


def approx_key_counts(staged: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's exact row count and approximate distinct key count, per load month and overall (``all``)."""
    # xxhash64 skips nulls, so hash a null flag with each column; otherwise (a, null) would collide with (null, a).
    key_hash = f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in feed.key)})"
    return (
        staged.groupBy(expr("trunc(load_date, 'month') AS month_start"))
        .agg(
            expr("count(1) AS row_count"),
            expr(f"hll_sketch_agg({key_hash}, {HLL_PRECISION}) AS sketch"),
        )
        .selectExpr(
            "*", "explode(array(date_format(month_start, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            expr("sum(row_count) AS row_count"), expr("hll_union_agg(sketch) AS sketch")
        )
        .selectExpr(
            f"'{feed.name}' AS feed",
            "period",
            "row_count",
            "least(row_count, hll_sketch_estimate(sketch)) AS distinct_keys",
        )
    )


def frequent_names(
    match_results: DataFrame, player_stats: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find heavy hitters: names that make up at least ``1 / inverse_support`` of a column's non-null values.

    This catches, for example, placeholder names that would be treated as a single player.

    The first pass counts hash buckets, like one row of a count-min sketch. A frequent name must fall in a frequent
    bucket, and each column has at most ``inverse_support`` of those, so the second pass computes exact counts only for
    the names in those buckets.
    """

    def unpivot_names(table: str, df: DataFrame, *columns: str) -> DataFrame:
        stack_args = ", ".join(f"'{table}.{column}', {column}" for column in columns)
        return df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (source_column, name_value)"
        )

    names = (
        unpivot_names("match_results", match_results, "home_team", "away_team")
        .union(unpivot_names("player_stats", player_stats, "team", "player"))
        .filter("name_value IS NOT NULL")
        .selectExpr("*", f"pmod(hash(name_value), {NAME_BUCKETS}) AS bucket")
    )
    frequent_buckets = (
        names.groupBy("source_column", "bucket")
        .agg(expr("count(1) AS bucket_rows"))
        .selectExpr(
            "*", "sum(bucket_rows) OVER (PARTITION BY source_column) AS column_rows"
        )
        .filter(f"bucket_rows * {inverse_support} >= column_rows")
    )
    return (
        names.join(broadcast(frequent_buckets), ["source_column", "bucket"])
        .groupBy("source_column", "name_value", "column_rows")
        .agg(expr("count(1) AS estimated_rows"))
        .filter(f"estimated_rows * {inverse_support} >= column_rows")
        .drop("column_rows")
    )


def approx_scoring_quantiles(
    landed_players: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    min_appearances: int = 5,
) -> DataFrame:
    """Estimate percentiles of goals per appearance by position, with a relative rank error of at most 0.0001."""
    fractions = ", ".join(f"{percentile / 100}d" for percentile in percentiles)
    return (
        landed_players.filter(
            f"pos_name IS NOT NULL AND goals IS NOT NULL AND appearances >= {max(min_appearances, 1)}"
        )
        .groupBy("pos_name")
        .agg(
            expr("count(1) AS row_count"),
            expr(
                f"percentile_approx(goals / appearances, array({fractions}), 10000) AS rates"
            ),
        )
        .selectExpr("*", "posexplode(rates) AS (place, rate)")
        .selectExpr(
            "pos_name",
            f"array({', '.join(map(str, percentiles))})[place] AS percentile",
            "row_count",
            "rate",
        )
    )
