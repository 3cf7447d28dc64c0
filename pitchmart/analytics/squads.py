"""Squad history reports: point-in-time composition, transfers, and player statistics by club and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.operators.picks import last_per_key
from pitchmart.operators.timeline import on_days
from pitchmart.sources.feeds import PLAYER_STATS


def squads_as_of(player_versions: DataFrame, days: DataFrame) -> DataFrame:
    """Count players per team and position on each date in the ``as_of`` column of ``days``."""
    as_of_dates = days.selectExpr("collect_set(as_of)").scalar()
    interval_counts = player_versions.groupBy(
        expr("curr_team_name AS team_name"),
        expr("curr_pos_name AS pos_name"),
        "valid_from",
        "valid_to",
    ).agg(expr("count(1) AS players"))
    return (
        on_days(interval_counts, as_of_dates, "as_of")
        .groupBy("as_of", "team_name", "pos_name")
        .agg(expr("sum(players) AS players"))
    )


def transfer_flows(player_versions: DataFrame) -> DataFrame:
    """Count transfers, distinct players and position changes by source and destination club."""
    return (
        player_versions.filter("prev_team_name != curr_team_name")
        .groupBy(expr("prev_team_name AS from_team"), expr("curr_team_name AS to_team"))
        .agg(
            expr("count(1) AS transfers"),
            expr("count(DISTINCT player_name) AS players"),
            expr("count_if(prev_pos_name != curr_pos_name) AS position_changes"),
            expr("max(valid_from) AS latest_transfer"),
        )
    )


def player_monthly_output(player_stats: DataFrame) -> DataFrame:
    """Compute each player's month-end totals and monthly deltas for the months in which they appear in the feed.

    Deltas are computed per club and shirt number and then summed, which avoids a skewed window partition when one
    name has many such combinations. A month whose record is older than a previous month's has a delta of zero.
    """
    snapshots = player_stats.filter("player IS NOT NULL").selectExpr(
        *PLAYER_STATS.key,
        "trunc(load_date, 'month') AS month_start",
        "line_id",
        "bigint(coalesce(appearances, 0)) AS appearances",
        "bigint(coalesce(goals, 0)) AS goals",
    )
    key_window = (
        f"OVER (PARTITION BY {', '.join(PLAYER_STATS.key)} ORDER BY month_start)"
    )
    player_window = "OVER (PARTITION BY player_name ORDER BY month_start)"
    return (
        last_per_key(snapshots, [*PLAYER_STATS.key, "month_start"])
        .selectExpr(
            "*", f"max(struct(line_id, appearances, goals)) {key_window} AS now"
        )
        .selectExpr("*", f"lag(now) {key_window} AS before")
        .groupBy(expr("player AS player_name"), "month_start")
        .agg(
            expr(
                "sum(now.appearances - coalesce(before.appearances, 0)) AS appearances_added"
            ),
            expr("sum(now.goals - coalesce(before.goals, 0)) AS goals_added"),
        )
        .selectExpr(
            "player_name",
            "month_start",
            f"sum(appearances_added) {player_window} AS total_appearances",
            f"sum(goals_added) {player_window} AS total_goals",
            "appearances_added",
            "goals_added",
        )
    )


def squad_scoring_and_cards(landed_players: DataFrame) -> DataFrame:
    """Aggregate goals and cards by the club they were recorded for, with the top scorer's share of its goals."""

    def sum_finite(column: str) -> str:
        return f"sum(if(abs({column}) < double('inf'), {column}, 0)) AS {column}"

    player_totals = (
        landed_players.dropna(subset=["team", "player"])
        .groupBy(expr("team AS team_name"), "player")
        .agg(
            *map(
                expr,
                [
                    "sum(coalesce(goals, 0)) AS scored",
                    sum_finite("yellow_cards"),
                    sum_finite("red_cards"),
                ],
            )
        )
    )
    return player_totals.groupBy("team_name").agg(
        expr("count(1) AS players"),
        expr("sum(scored) AS goals"),
        expr("sum(yellow_cards) AS yellow_cards"),
        expr("sum(red_cards) AS red_cards"),
        expr("min(struct(-scored, player)).player AS top_scorer"),
        expr(
            "CASE WHEN sum(scored) > 0 THEN max(scored) / sum(scored) END AS top_scorer_share"
        ),
    )
