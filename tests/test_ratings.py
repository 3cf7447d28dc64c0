"""Tests comparing the iterative ratings with Python reference implementations of the same formulas."""

from collections import defaultdict

import pytest

from pitchmart.analytics.queries import monthly_team_ratings, opponent_adjusted_strength
from pitchmart.operators import iteration
from tests.support import query_duckdb, assert_same_rows, collect_sorted_rows


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(iteration, "BROADCAST_BYTES", 0)


def group_by_first_column(rows):
    """Group rows by their first column, dropping that column from the grouped rows."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(rest)
    return groups


def test_opponent_adjusted_strength(spark, awkward_archive, either_join):
    expected = []
    rows = query_duckdb(
        awkward_archive,
        "SELECT season, team_name, opponent, scored, conceded FROM sides",
    )
    for season, season_rows in group_by_first_column(rows).items():
        mean_goals, rows_by_team = sum(row[2] for row in season_rows) / len(
            season_rows
        ), group_by_first_column(season_rows)

        def fit(goals_index, opponent_strength):
            return {
                team: (sum(row[goals_index] for row in team_rows) / mean_goals + 1)
                / (1 + sum(opponent_strength[row[0]] for row in team_rows))
                for team, team_rows in rows_by_team.items()
            }

        defence = dict.fromkeys(rows_by_team, 1.0)
        for _ in range(10):
            attack = fit(1, defence)
            defence = fit(2, attack)
        expected += [
            (season, team, len(team_rows), attack[team], defence[team])
            for team, team_rows in rows_by_team.items()
        ]
    assert_same_rows(
        opponent_adjusted_strength(spark, awkward_archive).collect(), expected
    )


def test_monthly_team_ratings(spark, awkward_archive, either_join):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    outcome_sql = "sign(scored - conceded) / 2 + 0.5"
    rows = query_duckdb(
        awkward_archive,
        f"SELECT month_start, team_name, opponent, {outcome_sql} FROM sides",
    )
    for month, month_rows in sorted(group_by_first_column(rows).items()):
        prev_ratings = ratings.copy()
        for team, team_rows in group_by_first_column(month_rows).items():
            residuals = [
                outcome
                - 1 / (1 + 10 ** ((prev_ratings[opponent] - prev_ratings[team]) / 400))
                for opponent, outcome in team_rows
            ]
            ratings[team] += 60 * sum(residuals) / len(team_rows)
            expected.append((team, month, len(team_rows), ratings[team]))
    assert_same_rows(monthly_team_ratings(spark, awkward_archive).collect(), expected)


@pytest.mark.parametrize("query", [monthly_team_ratings, opponent_adjusted_strength])
def test_empty_input_returns_no_ratings(spark, empty_archive, query):
    assert collect_sorted_rows(query(spark, empty_archive)) == []
