"""Registry of named queries, which run on an archive folder, and reports, which run on a stored warehouse."""

from __future__ import annotations

import inspect
from collections.abc import Callable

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
from pitchmart.analytics import queries as analytics
from pitchmart.models import clusters
from pitchmart.models import queries as models
from pitchmart.plans import queries as plans
from pitchmart.quality import deliveries, sketches
from pitchmart.quality import queries as quality
from pitchmart.sources import queries as sources
from pitchmart.streaming import queries as streaming
from pitchmart.warehouse.star import ArchiveStar, StoredStar

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, plans, analytics, quality, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        teams.home_away_goals,
        teams.home_away_comparison,
        teams.team_weak_points,
        teams.team_goals_by_month,
        teams.team_peak_month,
        teams.goal_trend,
        teams.season_phase_form,
        teams.stadium_goals,
        players.best_attackers,
        players.best_by_position,
        players.player_of_season,
        players.sale_candidates,
        squads.transfer_flows,
        squads.squad_scoring_and_cards,
        dashboard.dashboard_cube,
        dashboard.goals_calendar_rollup,
        dashboard.sliced_match_measures,
        dashboard.sliced_player_leaderboard,
        form.season_table_from_results,
        form.team_form_progression,
        form.result_streaks,
        form.head_to_head,
        leagues.league_groups,
        leagues.league_tables,
        ratings.opponent_adjusted_strength,
        ratings.monthly_team_ratings,
        deliveries.late_arrival_report,
        sketches.approx_scoring_quantiles,
        clusters.player_profile_clusters,
    )
}


def run_report(
    name: str, star: ArchiveStar | StoredStar, **options: object
) -> DataFrame:
    """Run a report, resolving each required parameter from the ``star`` attribute of the same name."""
    parameters = inspect.signature(REPORTS[name]).parameters.values()
    inputs = {
        param.name: getattr(star, param.name)
        for param in parameters
        if param.default is param.empty
    }
    return REPORTS[name](**{**inputs, **options})
