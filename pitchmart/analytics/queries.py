"""Entry points that run each report directly on an archive directory, without a persisted warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchmart.analytics import (
    dashboard,
    form,
    leagues,
    players,
    ratings,
    squads,
    teams,
)
from pitchmart.warehouse.model import DASHBOARD_CUBE
from pitchmart.warehouse.star import ArchiveStar
from pitchmart.warehouse.store import Warehouse


def home_away_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home and away goal totals per team."""
    star = ArchiveStar(spark, data_dir)
    return teams.home_away_goals(star.match_fact, star.team_dim)


def home_away_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away goals per match, and its stronger venue."""
    star = ArchiveStar(spark, data_dir)
    return teams.home_away_comparison(star.match_fact, star.team_dim)


def team_weak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures on which each team is worse than average, ranked worst first."""
    star = ArchiveStar(spark, data_dir)
    return teams.team_weak_points(star.match_fact, star.team_dim)


def team_goals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goals by month of the year."""
    star = ArchiveStar(spark, data_dir)
    return teams.team_goals_by_month(star.match_fact, star.team_dim)


def team_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's highest-scoring month per season."""
    star = ArchiveStar(spark, data_dir)
    return teams.team_peak_month(star.match_fact, star.team_dim)


def goal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goals by year, month and day, with the period-over-period change."""
    star = ArchiveStar(spark, data_dir)
    return teams.goal_trend(star.match_fact, star.team_dim)


def season_phase_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's scoring rate in each third of every season."""
    star = ArchiveStar(spark, data_dir)
    return teams.season_phase_form(star.match_fact, star.team_dim)


def stadium_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total goals per stadium."""
    star = ArchiveStar(spark, data_dir)
    return teams.stadium_goals(star.match_fact, star.stadium_dim)


def best_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by scoring record."""
    return players.best_attackers(ArchiveStar(spark, data_dir).players)


def best_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three scorers per position."""
    return players.best_by_position(ArchiveStar(spark, data_dir).players)


def player_of_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nominees for player of the season."""
    return players.player_of_season(ArchiveStar(spark, data_dir).players)


def sale_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale candidates: regular players who score at less than half their position's rate."""
    return players.sale_candidates(ArchiveStar(spark, data_dir).players)


def squads_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return squad composition as of each standings load date."""
    star = ArchiveStar(spark, data_dir)
    return squads.squads_as_of(
        star.player_versions, star.standings.selectExpr("load_date AS as_of")
    )


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfer counts between each pair of clubs."""
    return squads.transfer_flows(ArchiveStar(spark, data_dir).player_versions)


def player_monthly_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's month-end totals and monthly deltas."""
    return squads.player_monthly_output(ArchiveStar(spark, data_dir).player_stats)


def squad_scoring_and_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's goals, cards and top scorer's share of goals."""
    return squads.squad_scoring_and_cards(ArchiveStar(spark, data_dir).landed_players)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard cube in a scratch warehouse and read it back."""
    star = ArchiveStar(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dashboard.refresh_dashboard(
        warehouse, star.match_fact, star.team_dim, star.stadium_dim
    )
    return warehouse.read(DASHBOARD_CUBE)


def goals_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches, goals and outcomes at every level of the date hierarchy."""
    return dashboard.goals_calendar_rollup(ArchiveStar(spark, data_dir).match_fact)


def sliced_match_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match measures for each saved dashboard slice."""
    star = ArchiveStar(spark, data_dir)
    return dashboard.sliced_match_measures(
        star.match_fact, star.team_dim, star.stadium_dim, star.dashboard_slices
    )


def sliced_player_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three players per position for each saved dashboard slice."""
    star = ArchiveStar(spark, data_dir)
    return dashboard.sliced_player_leaderboard(
        star.players, star.team_dim, star.stadium_dim, star.dashboard_slices
    )


def season_table_from_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standings for every season, including those missing from the standings feed."""
    return form.season_table_from_results(ArchiveStar(spark, data_dir).matches)


def team_form_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cumulative points and recent form per match day."""
    return form.team_form_progression(ArchiveStar(spark, data_dir).matches)


def result_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest result streaks."""
    return form.result_streaks(ArchiveStar(spark, data_dir).matches)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for every pair of teams that played each other."""
    return form.head_to_head(ArchiveStar(spark, data_dir).matches)


def league_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each season's leagues as groups of teams connected by home-and-away pairings."""
    return leagues.league_groups(ArchiveStar(spark, data_dir).matches)


def league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standings for each inferred league and season."""
    return leagues.league_tables(ArchiveStar(spark, data_dir).matches)


def opponent_adjusted_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's attack and defence ratings per season, adjusted for opponent strength."""
    return ratings.opponent_adjusted_strength(ArchiveStar(spark, data_dir).matches)


def monthly_team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating at the end of every month in which it played."""
    return ratings.monthly_team_ratings(ArchiveStar(spark, data_dir).matches)
