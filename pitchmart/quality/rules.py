"""The warehouse's key and column constraints, checked against the feeds before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchmart.operators.constraints import (
    profile_columns,
    find_key_violations,
    find_orphan_keys,
)
from pitchmart.operators.merge import union_all
from pitchmart.operators.picks import first_per_key
from pitchmart.sources.feeds import MATCH_RESULTS
from pitchmart.warehouse.matches import MATCH_NATURAL_KEY
from pitchmart.warehouse.model import MAX_NAME_LENGTH


def check_primary_keys(
    match_results: DataFrame, player_stats: DataFrame, standings: DataFrame
) -> DataFrame:
    """Report null and duplicate keys that would break the match fact, the team dimension or a delivery's merge."""
    first_rows = first_per_key(
        standings.filter("team IS NOT NULL").selectExpr("team", "pos", "line_id"),
        ["team"],
    )
    checks = {
        "match_fact": (
            match_results.selectExpr(*MATCH_RESULTS.key).distinct(),
            MATCH_NATURAL_KEY,
        ),
        "team_dim": (first_rows, ["pos"]),
        "player_delivery": (player_stats, ["load_date", "team", "jersey_no", "player"]),
        "standings_delivery": (standings, ["load_date", "team"]),
    }
    max_keys = max(len(keys) for _, keys in checks.values())

    def run_check(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        key_exprs = [
            f"string({key}) AS key_{i}"
            for i, key in enumerate(keys + ["NULL"] * (max_keys - len(keys)), 1)
        ]
        return find_key_violations(df, keys).selectExpr(
            f"'{name}' AS check_name", *key_exprs, "problem", "row_count"
        )

    return union_all([run_check(name, df, keys) for name, (df, keys) in checks.items()])


def check_foreign_keys(
    match_results: DataFrame,
    player_stats: DataFrame,
    standings: DataFrame,
    team_dim: DataFrame,
    stadium_dim: DataFrame,
) -> DataFrame:
    """Report orphan team and stadium keys in the feeds, whose rows a dimension lookup would silently drop."""
    foreign_keys = (
        ("match_results", match_results, "home_team", team_dim, "team_name"),
        ("match_results", match_results, "away_team", team_dim, "team_name"),
        ("player_stats", player_stats, "team", team_dim, "team_name"),
        ("standings", standings, "pos", stadium_dim, "stadium_id"),
    )
    load_date_aggs = {
        "earliest_load": "min(load_date)",
        "latest_load": "max(load_date)",
    }
    reports = [
        find_orphan_keys(
            child, column, parent, parent_column, **load_date_aggs
        ).selectExpr(
            f"'{table}.{column}' AS child_column",
            "string(orphan_value) AS orphan_value",
            "row_count",
            *load_date_aggs,
        )
        for table, child, column, parent, parent_column in foreign_keys
    ]
    return union_all(reports)


def check_column_rules(
    match_results: DataFrame,
    player_stats: DataFrame,
    standings: DataFrame,
    stadiums: DataFrame,
) -> DataFrame:
    """Report nulls and length violations in each source column that populates a key or a name."""
    checks = (
        ("match_results", match_results, MATCH_RESULTS.key),
        ("player_stats", player_stats, ("team", "player", "pos_name")),
        ("standings", standings, ("pos", "team")),
        ("stadiums", stadiums, ("stadium_name",)),
    )
    reports = [
        profile_columns(df, columns, MAX_NAME_LENGTH).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, df, columns in checks
    ]
    return union_all(reports)
