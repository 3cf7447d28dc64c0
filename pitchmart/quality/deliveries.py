"""Audits of delivered rows: load outcomes, late arrivals and regressions in cumulative totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from pitchmart.functions.football import is_score, parse_score
from pitchmart.operators.gathering import transform_by_key
from pitchmart.operators.ordering import with_previous_values
from pitchmart.operators.picks import prepend_key_hash, last_per_key
from pitchmart.sources.feeds import MATCH_RESULTS, PLAYER_STATS, Feed
from pitchmart.sources.scratch import materialize
from pitchmart.warehouse.matches import MATCH_NATURAL_KEY, screen_results

CUMULATIVE_COLUMNS = ("appearances", "substitutions", "goals", "penalties")


def compute_delivery_counts(staged: DataFrame, feed: Feed) -> DataFrame:
    """Count the inserts, updates, unchanged rows and same-day duplicates among staged rows, per load date."""
    daily_latest = last_per_key(
        staged, [*feed.key, "load_date"], staged_rows="count(1)"
    )
    values_expr = f"struct({', '.join(feed.values)})" if feed.values else "0"
    previous_expr = f"lag({values_expr}) OVER (PARTITION BY {', '.join(prepend_key_hash(feed.key))} ORDER BY load_date)"
    return (
        daily_latest.selectExpr(
            "load_date",
            "staged_rows",
            f"{values_expr} AS now",
            f"{previous_expr} AS before",
        )
        .groupBy("load_date")
        .agg(
            expr("sum(staged_rows) AS staged_rows"),
            expr("count_if(before IS NULL) AS inserted"),
            expr("count_if(before != now) AS updated"),
            expr("count_if(before = now) AS unchanged"),
            expr("sum(staged_rows) - count(1) AS repeated"),
        )
        .selectExpr(f"'{feed.name}' AS feed", "*")
    )


def rejected_matches(match_results: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return every staged row that is not loaded into the fact table, with its rejection reason.

    A row either fails validation or is a ``repeat`` or ``correction`` of a previously reported match.
    """
    # Each known team has exactly one name, so duplicates can be detected before the team lookup.
    goals = struct(*[value.alias(name) for name, value in parse_score("score").items()])
    first_report = F.min(
        when(is_score("score"), struct("line_id", goals.alias("goals")))
    )

    def select_rejected(df: DataFrame) -> DataFrame:
        duplicate_type = when(goals == col("loaded.goals"), "repeat").otherwise(
            "correction"
        )
        flagged = df.withColumn(
            "again", when(expr("line_id != loaded.line_id"), duplicate_type)
        )
        with_reason = screen_results(flagged, team_dim).withColumn(
            "reason", coalesce("reason", "again")
        )
        return with_reason.filter("reason IS NOT NULL").select(
            *MATCH_RESULTS.columns, "reason"
        )

    def process_regular_keys(df: DataFrame) -> DataFrame:
        return select_rejected(
            df.distinct().withColumn(
                "loaded", first_report.over(Window.partitionBy(*MATCH_NATURAL_KEY))
            )
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        # Materialize so that Spark can split the skewed join when one match has many duplicates.
        first_reports = materialize(
            df.groupBy(*MATCH_NATURAL_KEY).agg(first_report.alias("loaded"))
        )
        return select_rejected(
            df.join(first_reports.hint("merge"), MATCH_NATURAL_KEY, "left")
        ).distinct()

    return transform_by_key(
        match_results.select(*MATCH_RESULTS.columns),
        "home_team",
        process_regular_keys,
        process_hot_keys,
    )


def late_arrival_report(matches: DataFrame) -> DataFrame:
    """Summarize arrival delays in days per match month, with the last date on which the month's data changed."""
    return (
        matches.selectExpr("*", "datediff(load_date, match_date) AS delay")
        .groupBy(expr("trunc(match_date, 'month') AS month_start"))
        .agg(
            expr("count(1) AS matches"),
            expr("count_if(delay < 0) AS before_played"),
            expr("count_if(delay BETWEEN 0 AND 1) AS on_time"),
            expr("count_if(delay BETWEEN 2 AND 7) AS within_week"),
            expr("count_if(delay > 7) AS over_week"),
            expr("max(delay) AS max_delay"),
            expr("max(load_date) AS complete_on"),
        )
    )


def player_total_regressions(player_stats: DataFrame) -> DataFrame:
    """Return rows where a cumulative total decreased; upserting them would overwrite valid values."""
    totals = player_stats.selectExpr(
        "line_id", *PLAYER_STATS.key, *CUMULATIVE_COLUMNS
    ).distinct()
    stack_args = ", ".join(
        f"'{name}', previous_{name}_at, previous_{name}, {name}"
        for name in CUMULATIVE_COLUMNS
    )
    value_columns = ["previous_line_id", "previous_value", "new_value"]
    return (
        with_previous_values(totals, PLAYER_STATS.key, "line_id", CUMULATIVE_COLUMNS)
        .selectExpr(
            "*",
            f"stack({len(CUMULATIVE_COLUMNS)}, {stack_args}) AS (measure, {', '.join(value_columns)})",
        )
        .filter("new_value < previous_value")
        .selectExpr("line_id", "measure", "team", "jersey_no", "player", *value_columns)
    )
