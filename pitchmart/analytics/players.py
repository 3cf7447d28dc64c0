"""Player rankings and recommendations. ``players`` has one row per player with team, position, totals and ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, expr, row_number

from pitchmart.functions.ratios import cross_difference
from pitchmart.operators.ordering import number_rows
from pitchmart.operators.picks import top_per_key
from pitchmart.sources.scratch import materialize


def best_attackers(players: DataFrame) -> DataFrame:
    """Rank all players by goals, then goals per appearance, breaking ties by fewest penalties."""
    scoring_stats = players.selectExpr(
        "player_name", "goals", "goals_per_appearance", "penalties", "penalties_ratio"
    )
    return number_rows(scoring_stats, scoring_order(), "place").drop(
        "penalties", "penalties_ratio"
    )


def best_by_position(players: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` players per position, using the same ordering as :func:`best_attackers`."""
    return top_per_key(players, ["pos_name"], scoring_order(), k, "place").selectExpr(
        "pos_name", "place", "player_name", "team_name", "goals", "goals_per_appearance"
    )


def player_of_season(players: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` players by non-penalty goals, breaking ties by goals per appearance."""
    order = [
        desc("non_penalty_goals"),
        desc("goals_per_appearance"),
        asc("player_name"),
    ]
    columns = [
        "player_name",
        "team_name",
        "goals - penalties AS non_penalty_goals",
        "goals_per_appearance",
    ]
    nominees = players.selectExpr(*columns).orderBy(*order).limit(k)
    return nominees.select(
        row_number().over(Window.orderBy(*order)).alias("place"), "*"
    )


def sale_candidates(players: DataFrame, min_appearances: int = 10) -> DataFrame:
    """Return players with at least ``min_appearances`` who score at less than half their position's pooled rate."""
    columns = ["player_name", "team_name", "pos_name", "appearances", "goals"]
    valid_players = materialize(
        players.selectExpr(*columns).dropna(subset=["appearances", "goals"])
    )
    # The join key is skewed towards a few positions. Materializing lets Spark broadcast or split skewed partitions.
    position_totals = materialize(
        valid_players.groupBy("pos_name")
        .agg(
            expr("sum(goals) AS pos_goals"), expr("sum(appearances) AS pos_appearances")
        )
        .filter("pos_appearances > 0")
    )
    return (
        valid_players.filter(f"appearances >= {max(min_appearances, 1)}")
        .join(position_totals, "pos_name")
        .filter(
            cross_difference("2 * goals", "appearances", "pos_goals", "pos_appearances")
            < 0
        )
        .selectExpr(*columns, "pos_goals / pos_appearances AS position_rate")
    )


def scoring_order() -> list[Column]:
    """Return sort expressions that rank the best scorers first. Nulls sort as the smallest value."""
    descending = ("goals", "goals_per_appearance")
    ascending = ("penalties", "penalties_ratio", "player_name")
    return [*map(desc, descending), *map(asc, ascending)]
