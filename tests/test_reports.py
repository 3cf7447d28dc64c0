"""Tests for the dashboard reports on a synthetic league, with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from pitchmart.analytics import dashboard, players, teams
from pitchmart.sources.feeds import SLICE_COLUMNS, STADIUM_COLUMNS
from pitchmart.warehouse.model import TEAM_DIM
from pitchmart.warehouse.players import with_ratios
from tests.support import assert_same_rows, create_df, collect_sorted_rows

# These four matches total 8 home goals and 4 away goals. Cedar has no home matches.
MATCHES = [
    (date(2030, 8, 10), 1, 2, 3, 0),
    (date(2030, 8, 24), 2, 1, 1, 2),
    (date(2030, 12, 5), 1, 3, 2, 2),
    (date(2031, 2, 1), 1, 2, 2, 0),
]
PLAYERS = [
    ("Ada", "Alder", "Forward", 20, 10, 4),
    ("Bo", "Birch", "Forward", 20, 10, 1),
    ("Cy", "Alder", "Forward", 10, 10, 5),
    ("Di", "Birch", "Forward", 20, 4, 0),
    ("Ed", "Cedar", "Forward", 9, 0, 0),
    ("Flo", "Cedar", "Defender", 10, 1, 0),
    ("Gil", "Alder", "Defender", 10, 3, 0),
]


@pytest.fixture(scope="module")
def league(spark):
    schema = "date_id date, home_team_id bigint, away_team_id bigint, home_goals int, away_goals int"
    team_dim = create_df(
        spark, TEAM_DIM.columns, [(1, "Alder", 1), (2, "Birch", 2), (3, "Cedar", 3)]
    )
    return (
        create_df(spark, schema, MATCHES).selectExpr("*", "home_team_id AS stadium_id"),
        team_dim,
    )


@pytest.fixture(scope="module")
def squads(spark):
    schema = "player_name string, team_name string, pos_name string, appearances int, goals int, penalties int"
    return with_ratios(create_df(spark, schema, PLAYERS))


@pytest.fixture(scope="module")
def slicers(spark):
    stadium_dim = create_df(
        spark, STADIUM_COLUMNS, [(1, "Park"), (2, "Lane"), (3, "Lane")]
    )
    return stadium_dim, create_df(
        spark,
        SLICE_COLUMNS,
        [(1, None, []), (2, ["Birch"], ["Park"]), (3, [], ["Lane"])],
    )


def test_home_away_comparison(league):
    assert_same_rows(
        teams.home_away_comparison(*league).collect(),
        [
            ("Alder", 3, 1, 7, 2, 7 / 3, 2.0, "home"),
            ("Birch", 1, 2, 1, 0, 1.0, 0.0, "home"),
            ("Cedar", 0, 1, 0, 2, None, 2.0, None),
        ],
    )


def test_goal_trend_compares_with_previous_period_with_matches(league):
    trend_df = (
        teams.goal_trend(*league, grains=["year", "month"])
        .filter("team_name = 'Alder'")
        .drop("team_name")
    )
    assert collect_sorted_rows(trend_df) == [
        ("month", date(2030, 8, 1), 5, None),
        ("month", date(2030, 12, 1), 2, -3),
        ("month", date(2031, 2, 1), 2, 0),
        ("year", date(2030, 1, 1), 7, None),
        ("year", date(2031, 1, 1), 2, -5),
    ]


def test_season_phase_form_assigns_remainder_to_first_phase(league):
    phases_df = teams.season_phase_form(*league).filter("team_name != 'Birch'")
    assert collect_sorted_rows(
        phases_df, "team_name", "season", "phase", "matches", "goals_per_match"
    ) == [
        ("Alder", 2030, 1, 2, 2.5),
        ("Alder", 2030, 2, 1, 2.0),
        ("Alder", 2030, 3, 1, 2.0),
        ("Cedar", 2030, 1, 1, 2.0),
    ]


def test_weak_points_are_measured_against_league_home_and_away_averages(league):
    assert collect_sorted_rows(
        teams.team_weak_points(*league),
        "team_name",
        "weakness_no",
        "measure",
        "team_value",
        "gap",
    ) == [
        ("Birch", 1, "away_attack", 0.0, 1.0),
        ("Birch", 2, "home_attack", 1.0, 1.0),
        ("Birch", 3, "home_defence", 2.0, 1.0),
        ("Birch", 4, "away_defence", 2.5, 0.5),
    ]


def test_leaderboard_ranks_by_scoring_rate_then_non_penalty_goals(squads):
    assert collect_sorted_rows(
        players.best_by_position(squads), "pos_name", "place", "player_name"
    ) == [
        ("Defender", 1, "Gil"),
        ("Defender", 2, "Flo"),
        ("Forward", 1, "Cy"),
        ("Forward", 2, "Bo"),
        ("Forward", 3, "Ada"),
    ]


def test_player_of_season_ranks_by_non_penalty_goals(squads):
    expected = [
        (1, "Bo", "Birch", 9, Decimal("0.5")),
        (2, "Ada", "Alder", 6, Decimal("0.5")),
    ]
    assert collect_sorted_rows(players.player_of_season(squads, k=2)) == expected


def test_sale_candidates_require_min_appearances_and_rate_below_half_position_average(
    squads,
):
    assert_same_rows(
        players.sale_candidates(squads).collect(),
        [("Di", "Birch", "Forward", 20, 4, 34 / 79)],
    )


def test_slices_filter_matches_by_either_team_and_stadium(league, slicers):
    expected = [(1, 4, 8, 4, 2, 1, 1), (2, 2, 5, 0, 2, 0, 0), (3, 1, 1, 2, 0, 0, 1)]
    assert (
        collect_sorted_rows(dashboard.sliced_match_measures(*league, *slicers))
        == expected
    )


def test_slices_filter_players_by_team_and_home_stadium(squads, league, slicers):
    leaderboard_df = dashboard.sliced_player_leaderboard(
        squads, league[1], *slicers, k=1
    )
    assert collect_sorted_rows(leaderboard_df, "slice_id", "player_name") == [
        (1, "Cy"),
        (1, "Gil"),
        (3, "Bo"),
        (3, "Flo"),
    ]
