"""Checks of the standings feed: internal consistency and reconciliation with the match results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pitchmart.functions.football import (
    POINTS_FOR_DRAW,
    POINTS_FOR_WIN,
    points,
    season_start,
)
from pitchmart.operators.picks import last_per_key
from pitchmart.warehouse.matches import sides

# Maps each rule name to its reported column and the SQL expression for the expected value.
RULES = {
    "played": ("pld", "bigint(w) + d + l"),
    "goal_difference": ("gd", "bigint(gf) - ga"),
    "points": ("pts", f"{POINTS_FOR_WIN}L * w + {POINTS_FOR_DRAW}L * d"),
}
RECONCILED_COLUMNS = ("pld", "gf", "ga", "pts")


def standings_arithmetic_check(standings: DataFrame) -> DataFrame:
    """Return rows whose games played, goal difference or points contradict their other columns; nulls are skipped."""
    stack_args = ", ".join(
        f"'{name}', bigint({column}), {expected}"
        for name, (column, expected) in RULES.items()
    )
    return (
        standings.selectExpr(
            "*", f"stack({len(RULES)}, {stack_args}) AS (rule_name, stated, expected)"
        )
        .filter("stated != expected")
        .selectExpr("line_id", "rule_name", "load_date", "team", "stated", "expected")
        .distinct()
    )


def standings_reconciliation(standings: DataFrame, matches: DataFrame) -> DataFrame:
    """Reconcile each team's latest standings row with its season's match totals up to the day before the load date."""
    stated_columns = [f"{name} AS stated_{name}" for name in RECONCILED_COLUMNS]
    stated_rows = standings.filter("team IS NOT NULL").selectExpr(
        "team AS team_name", "line_id", "load_date", *stated_columns
    )
    latest = last_per_key(stated_rows, ["team_name"]).drop("line_id")

    # Pre-aggregate by day to bound each team's rows in the join, regardless of its match count.
    min_season_start = standings.select(F.min(season_start("load_date"))).scalar()
    daily_totals = (
        sides(matches.filter(col("match_date") >= min_season_start))
        .groupBy(expr("team_name AS team"), "match_date")
        .agg(
            expr("count(1) AS pld"),
            expr("sum(scored) AS gf"),
            expr("sum(conceded) AS ga"),
            F.sum(points("scored", "conceded")).alias("pts"),
        )
    )
    join_condition = expr("team = team_name AND match_date < load_date") & (
        col("match_date") >= season_start("load_date")
    )
    agrees_expr = " AND ".join(
        f"stated_{name} <=> counted_{name}" for name in RECONCILED_COLUMNS
    )
    return (
        latest.join(daily_totals, join_condition, "left")
        .groupBy(*latest.columns)
        .agg(
            *[
                expr(f"coalesce(sum({name}), 0) AS counted_{name}")
                for name in RECONCILED_COLUMNS
            ]
        )
        .selectExpr("*", f"{agrees_expr} AS agrees")
    )
