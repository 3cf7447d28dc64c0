"""Team and stadium reports built from the match fact table.

Matches are aggregated by ID before names are joined in. Windows partitioned by team process only one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from pitchmart.functions.football import SEASON_START_MONTH, season_of
from pitchmart.functions.ratios import cross_difference
from pitchmart.operators.gathering import transform_by_key
from pitchmart.operators.ordering import number_rows, number_rows_per_group
from pitchmart.sources.scratch import materialize
from pitchmart.warehouse.matches import unpivot_match_fact

GRAINS = {
    "year": "trunc(date_id, 'year')",
    "month": "trunc(date_id, 'month')",
    "day": "date_id",
}


def home_away_goals(match_fact: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return home and away goals for teams with a home match. ``away_goals`` is null if a team never played away."""
    home_teams = _with_team_names(
        _venue_totals(match_fact).filter("home_matches > 0"), team_dim
    )
    return home_teams.selectExpr(
        "team_name",
        "home_goals",
        "if(away_matches > 0, away_goals, NULL) AS away_goals",
    )


def home_away_comparison(match_fact: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return home and away matches, goals and goals per match for every team that played, and its stronger venue."""
    home_lead = cross_difference(
        "home_goals", "home_matches", "away_goals", "away_matches"
    )
    return (
        _with_team_names(_venue_totals(match_fact), team_dim)
        .withColumn("home_lead", home_lead)
        .selectExpr(
            "team_name",
            "home_matches",
            "away_matches",
            "home_goals",
            "away_goals",
            "try_divide(home_goals, home_matches) AS home_per_match",
            "try_divide(away_goals, away_matches) AS away_per_match",
            """CASE
                WHEN home_matches = 0 OR away_matches = 0 THEN NULL
                WHEN home_lead > 0 THEN 'home'
                WHEN home_lead < 0 THEN 'away'
                ELSE 'equal'
            END AS stronger_venue""",
        )
    )


def team_weak_points(match_fact: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return each team's home and away attack and defence measures that are worse than the average over all matches."""
    totals = materialize(_venue_totals(match_fact))
    league = totals.selectExpr(
        "struct(sum(home_matches) AS matches, sum(home_goals) AS home, sum(away_goals) AS away)"
    )
    measures = totals.withColumn("league", league.scalar()).selectExpr(
        "team_id",
        "league.matches AS league_matches",
        """stack(4,
            'home_attack', home_goals, home_matches, away_matches, league.home, -1,
            'away_attack', away_goals, away_matches, home_matches, league.away, -1,
            'home_defence', home_conceded, home_matches, away_matches, league.away, 1,
            'away_defence', away_conceded, away_matches, home_matches, league.home, 1
        ) AS (measure, goals, matches, other_matches, league_goals, worse_if)""",
    )
    excess = cross_difference("goals", "matches", "league_goals", "league_matches")
    # Scaling by the other venue's match count gives a team's four gaps a common denominator for exact comparison.
    gap_window = "PARTITION BY team_id ORDER BY abs(excess) * greatest(other_matches, 1) DESC, measure"
    weaknesses = (
        measures.withColumn("excess", excess)
        .filter("sign(excess) = worse_if")
        .selectExpr(
            "team_id",
            "measure",
            "goals / matches AS team_value",
            "league_goals / league_matches AS league_value",
            "double(abs(excess)) / matches / league_matches AS gap",
            f"row_number() OVER ({gap_window}) AS weakness_no",
        )
    )
    return _with_team_names(weaknesses, team_dim)


def team_goals_by_month(
    match_fact: DataFrame, team_dim: DataFrame, team: str | None = None
) -> DataFrame:
    """Sum goals by calendar month across years, for one team or all; ``row_no`` is ordered by month and team name.

    Matches are deduplicated on team, date and goals scored, whereas :func:`goal_trend` counts every match.
    """
    totals = (
        unpivot_match_fact(match_fact)
        .selectExpr("team_id", "date_id", "scored")
        .distinct()
        .groupBy("team_id", expr("month(date_id) AS month"))
        .agg(expr("sum(scored) AS goals"))
    )
    selected_teams = (
        team_dim if team is None else team_dim.filter(col("team_name") == team)
    )
    return number_rows(
        _with_team_names(totals, selected_teams), ["month", "team_name"], "row_no"
    )


def team_peak_month(match_fact: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return each team's highest-scoring month per season, breaking ties by earliest month."""
    peaks = (
        unpivot_match_fact(match_fact)
        .groupBy("team_id", expr("trunc(date_id, 'month') AS month_start"))
        .agg(expr("sum(scored) AS goals"))
        .groupBy("team_id", season_of("month_start").alias("season"))
        .agg(
            expr("min(struct(-goals, month_start)).month_start AS peak_month"),
            expr("max(goals) AS peak_goals"),
            expr("sum(goals) AS season_goals"),
            expr("int(count(1)) AS months_played"),
        )
    )
    return _with_team_names(peaks, team_dim)


def goal_trend(
    match_fact: DataFrame, team_dim: DataFrame, grains: Sequence[str] = tuple(GRAINS)
) -> DataFrame:
    """Return each team's goals by year, month and day, with the change from the previous period in which it played."""
    periods = ", ".join(f"'{grain}', {GRAINS[grain]}" for grain in grains)
    change_expr = "goals - lag(goals) OVER (PARTITION BY team_id, grain ORDER BY period_start) AS goals_change"

    def compute_trend(team_matches: DataFrame) -> DataFrame:
        trend = (
            team_matches.selectExpr(
                "team_id",
                "scored",
                f"stack({len(grains)}, {periods}) AS (grain, period_start)",
            )
            .groupBy("team_id", "grain", "period_start")
            .agg(expr("sum(scored) AS goals"))
            .selectExpr("*", change_expr)
        )
        return _with_team_names(trend, team_dim).selectExpr(
            "grain", "team_name", "period_start", "goals", "goals_change"
        )

    scores = materialize(
        match_fact.select(
            "date_id", "home_team_id", "away_team_id", "home_goals", "away_goals"
        )
    )
    return transform_by_key(unpivot_match_fact(scores), "team_id", compute_trend)


def season_phase_form(
    match_fact: DataFrame, team_dim: DataFrame, start_month: int = SEASON_START_MONTH
) -> DataFrame:
    """Compute goals per match in each third of a team's season. Remainder matches go to the earlier thirds."""
    # Materialize so Spark can apply skew join handling when one opponent dominates the join key.
    opponents = materialize(
        team_dim.selectExpr("team_id AS opponent", "team_name AS opponent_name")
    )
    team_matches = (
        unpivot_match_fact(match_fact)
        .join(opponents, "opponent")
        .withColumn("season", season_of("date_id", start_month))
        .selectExpr(
            "team_id", "season", "date_id", "opponent_name", "at_home", "scored"
        )
    )
    numbered = number_rows_per_group(
        team_matches,
        ["team_id", "season"],
        ["date_id", "opponent_name", desc("at_home")],
        "match_no",
    )
    phase_expr = """CASE
        WHEN match_no <= (group_size + 2) div 3 THEN 1
        WHEN match_no <= group_size - group_size div 3 THEN 2
        ELSE 3
    END AS phase"""
    phases = numbered.groupBy("team_id", "season", expr(phase_expr)).agg(
        expr("count(1) AS matches"), expr("sum(scored) AS goals")
    )
    return _with_team_names(phases, team_dim).selectExpr(
        "*", "goals / matches AS goals_per_match"
    )


def stadium_goals(match_fact: DataFrame, stadium_dim: DataFrame) -> DataFrame:
    """Rank stadiums by total home and away goals, highest first. Stadiums with the same name are grouped together."""
    totals = (
        match_fact.groupBy("stadium_id")
        .agg(expr("sum(home_goals) + sum(away_goals) AS goals"))
        .join(stadium_dim, "stadium_id")
        .groupBy("stadium_name")
        .agg(expr("sum(goals) AS goals"))
    )
    return number_rows(totals, [desc("goals"), "stadium_name"], "place").selectExpr(
        "place", "stadium_name", "goals"
    )


def _venue_totals(match_fact: DataFrame) -> DataFrame:
    return (
        unpivot_match_fact(match_fact)
        .groupBy("team_id")
        .agg(
            expr("count_if(at_home) AS home_matches"),
            expr("count_if(NOT at_home) AS away_matches"),
            expr("sum(if(at_home, scored, 0)) AS home_goals"),
            expr("sum(if(at_home, 0, scored)) AS away_goals"),
            expr("sum(if(at_home, conceded, 0)) AS home_conceded"),
            expr("sum(if(at_home, 0, conceded)) AS away_conceded"),
        )
    )


def _with_team_names(totals: DataFrame, team_dim: DataFrame) -> DataFrame:
    other_cols = [name for name in totals.columns if name != "team_id"]
    return totals.join(team_dim, "team_id").selectExpr("team_name", *other_cols)
