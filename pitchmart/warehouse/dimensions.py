"""Build the team, position and date dimensions. All are append-only, so assigned ids stay valid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.operators.merge import filter_new_rows
from pitchmart.operators.ordering import number_rows
from pitchmart.operators.picks import first_per_key, last_per_key


def build_team_dim(standings: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Build the team dimension, using each team's first league position as its id and stadium join key.

    If several teams start in the same position, the first one delivered is kept.
    """
    first_teams = _get_first_team_per_position(_get_first_entry_per_team(standings))
    teams = first_teams.selectExpr("pos AS team_id", "team_name", "pos AS stadium_id")
    return teams.join(stadiums, "stadium_id", "left_semi").selectExpr(*teams.columns)


def build_additional_teams(
    standings: DataFrame,
    team_dim: DataFrame,
    stadium_dim: DataFrame,
    aliases: DataFrame,
) -> DataFrame:
    """Build dimension rows for teams that cannot use their first position as an id, excluding known aliases.

    A team's stadium comes from its first position that matches a stadium id. Ids are assigned in name order, starting
    above all existing team and stadium ids.
    """
    positions = standings.filter("team IS NOT NULL").selectExpr(
        "team AS team_name", "pos AS stadium_id", "line_id"
    )
    entries = first_per_key(positions, ["team_name", "stadium_id"]).join(
        stadium_dim, "stadium_id", "left_semi"
    )
    known_names = (
        team_dim.select("team_name").union(aliases.select("sent_name")).distinct()
    )
    new_teams = first_per_key(entries, ["team_name"]).join(
        known_names, "team_name", "left_anti"
    )
    (max_id,) = (
        stadium_dim.select("stadium_id")
        .union(team_dim.select("team_id"))
        .groupBy()
        .max()
        .first()
    )
    return number_rows(new_teams, ["team_name"], "team_id", after=max_id or 0)


def build_team_lookup(team_dim: DataFrame, aliases: DataFrame) -> DataFrame:
    """Extend the team dimension with a row for each unknown name whose latest approved alias maps to a known team."""
    approved = last_per_key(
        aliases.filter("sent_name IS NOT NULL").drop("approved_on"),
        ["sent_name"],
        ["alias_id"],
    )
    alias_rows = approved.join(team_dim, "team_name").selectExpr(
        "team_id", "sent_name AS team_name", "stadium_id"
    )
    return team_dim.unionByName(alias_rows.join(team_dim, "team_name", "left_anti"))


def get_team_load_outcomes(
    standings: DataFrame, team_dim: DataFrame, stadium_dim: DataFrame
) -> DataFrame:
    """Return each team in the standings with its id and stadium, or the reason it is missing from the dimension."""
    entries = _get_first_entry_per_team(standings)
    first_teams = _get_first_team_per_position(entries).selectExpr(
        "team_name", "true AS holds_pos"
    )
    return (
        entries.join(first_teams, "team_name", "left")
        .join(team_dim.join(stadium_dim, "stadium_id"), "team_name", "left")
        .selectExpr(
            "team_name",
            "pos",
            """CASE
                WHEN team_id IS NOT NULL THEN 'loaded'
                WHEN pos IS NULL THEN 'no_pos'
                WHEN holds_pos THEN 'no_stadium'
                ELSE 'pos_taken'
            END AS outcome""",
            "team_id",
            "stadium_id",
            "stadium_name",
        )
    )


def get_new_positions(
    landed_players: DataFrame, pos_dim: DataFrame, max_id: int
) -> DataFrame:
    """Return new position names with ids above ``max_id`` in name order. Null counts as a name and sorts first."""
    missing = filter_new_rows(
        landed_players.selectExpr("pos_name").distinct(), pos_dim, ["pos_name"]
    )
    return number_rows(missing, ["pos_name"], "pos_id", after=max_id)


def build_date_dim(results: DataFrame) -> DataFrame:
    """Build the date dimension from match results. It contains only match dates, not a full calendar."""
    return (
        results.filter("match_date IS NOT NULL")
        .groupBy(expr("match_date AS date_id"))
        .agg(expr("min(load_date) AS added_on"))
        .selectExpr(
            "date_id",
            "year(date_id) AS year",
            "month(date_id) AS month",
            "day(date_id) AS day",
            "added_on",
        )
    )


def _get_first_entry_per_team(standings: DataFrame) -> DataFrame:
    entries = standings.filter("team IS NOT NULL").selectExpr(
        "team AS team_name", "pos", "line_id"
    )
    return first_per_key(entries, ["team_name"])


def _get_first_team_per_position(entries: DataFrame) -> DataFrame:
    return first_per_key(entries.filter("pos IS NOT NULL"), ["pos"])
