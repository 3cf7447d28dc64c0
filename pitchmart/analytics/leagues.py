"""Infer league membership from the match graph, since no feed provides it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.analytics.form import rank_standings, season_records
from pitchmart.functions.football import season_of
from pitchmart.operators.components import connected_components
from pitchmart.sources.scratch import materialize


def league_groups(matches: DataFrame) -> DataFrame:
    """Group each season's teams into connected components linked by home-and-away pairings, ignoring one-off cup ties.

    Each group is labelled with the team name that sorts first. A team with no return match forms a singleton group.
    """
    pairs = materialize(
        matches.groupBy(
            season_of("match_date").alias("season"),
            expr("least(home_team, away_team) AS a"),
            expr("greatest(home_team, away_team) AS b"),
        ).agg(
            expr("any(home_team < away_team) AND any(home_team > away_team) AS linked")
        )
    )
    components = connected_components(
        pairs.filter("linked").drop("linked"), scope=["season"]
    )
    members = materialize(
        pairs.selectExpr("season", "explode(array(a, b)) AS node")
        .distinct()
        .join(components, ["season", "node"], "left")
        .selectExpr(
            "season", "node AS team_name", "coalesce(component, node) AS component"
        )
    )
    groups = materialize(
        members.groupBy("season", "component").agg(
            expr("min(team_name) AS group_name"), expr("count(1) AS group_size")
        )
    )
    return members.join(groups, ["season", "component"]).drop("component")


def league_tables(matches: DataFrame) -> DataFrame:
    """Compute standings for each group from :func:`league_groups`, ranking teams only within their own league."""
    results = materialize(
        matches.selectExpr(
            "match_date", "home_team", "away_team", "home_goals", "away_goals"
        )
    )
    records = season_records(results).join(
        league_groups(results).drop("group_size"), ["season", "team_name"]
    )
    return rank_standings(records, within=["season", "group_name"])
