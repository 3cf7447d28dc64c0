"""League tables and team form derived from results. ``matches`` has one row per match and identifies teams by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from pitchmart.functions.football import points, season_of
from pitchmart.operators.ordering import find_longest_streaks, number_rows_per_group
from pitchmart.warehouse.matches import sides

STREAKS = {
    "longest_winning": "scored > conceded",
    "longest_unbeaten": "scored >= conceded",
    "longest_losing": "scored < conceded",
    "longest_scoreless": "scored = 0",
}


def season_table_from_results(matches: DataFrame) -> DataFrame:
    """Compute each season's standings across all teams that played in it."""
    return rank_standings(season_records(matches), within=["season"])


def season_records(matches: DataFrame) -> DataFrame:
    """Aggregate matches, outcomes, goals and points by team and season."""
    return (
        sides(matches)
        .groupBy(season_of("match_date").alias("season"), "team_name")
        .agg(
            expr("count(1) AS pld"),
            expr("count_if(scored > conceded) AS w"),
            expr("count_if(scored = conceded) AS d"),
            expr("count_if(scored < conceded) AS l"),
            expr("sum(scored) AS gf"),
            expr("sum(conceded) AS ga"),
            expr("sum(scored) - sum(conceded) AS gd"),
            F.sum(points("scored", "conceded")).alias("pts"),
        )
    )


def rank_standings(records: DataFrame, within: Sequence[str]) -> DataFrame:
    """Assign ``place`` within each group of season records, ranking by points, goal difference, goals and name."""
    ranked = number_rows_per_group(
        records, within, [desc("pts"), desc("gd"), desc("gf"), "team_name"], "place"
    )
    return ranked.selectExpr(
        *within, "team_name", "place", "pld", "w", "d", "l", "gf", "ga", "gd", "pts"
    )


def team_form_progression(matches: DataFrame, form_days: int = 5) -> DataFrame:
    """Compute each team's season-to-date points and goal difference, and rolling points over recent match days."""
    season_window = "PARTITION BY team_name, season ORDER BY match_date"
    return (
        sides(matches)
        .groupBy("team_name", "match_date")
        .agg(
            F.sum(points("scored", "conceded")).alias("day_points"),
            expr("sum(scored - conceded) AS difference"),
        )
        .withColumn("season", season_of("match_date"))
        .selectExpr(
            "team_name",
            "match_date",
            "season",
            "day_points",
            f"sum(day_points) OVER ({season_window}) AS season_points",
            f"sum(difference) OVER ({season_window}) AS season_goal_difference",
            f"sum(day_points) OVER ({season_window} ROWS {form_days - 1} PRECEDING) AS form_points",
        )
    )


def result_streaks(matches: DataFrame) -> DataFrame:
    """Find each team's longest winning, unbeaten, losing and scoreless streaks. Streaks can span seasons."""
    team_matches = sides(matches).selectExpr(
        "team_name", "match_date", "opponent", "at_home", "scored", "conceded"
    )
    streaks = find_longest_streaks(
        team_matches,
        ["team_name"],
        ["match_date", "opponent", desc("at_home")],
        STREAKS,
    )
    return streaks.withColumnRenamed("group_size", "matches")


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute head-to-head records between distinct teams at either venue; ``team_a`` is the name that sorts first."""
    return (
        sides(matches)
        .filter("team_name < opponent")
        .groupBy(expr("team_name AS team_a"), expr("opponent AS team_b"))
        .agg(
            expr("count(1) AS matches"),
            expr("count_if(scored > conceded) AS a_wins"),
            expr("count_if(scored = conceded) AS draws"),
            expr("count_if(scored < conceded) AS b_wins"),
            expr("sum(scored) AS a_goals"),
            expr("sum(conceded) AS b_goals"),
            expr("max(match_date) AS latest_meeting"),
        )
    )
