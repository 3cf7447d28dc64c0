"""Column expressions for football scores, outcomes, points and seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, make_date

from pitchmart.functions.conversion import full_match_sql

SCORE_PATTERN = "[0-9]{1,3}:[0-9]{1,3}"
SEASON_START_MONTH = 8
POINTS_FOR_WIN = 3
POINTS_FOR_DRAW = 1


def is_score(score: str) -> Column:
    """Check whether a string is a final ``home:away`` score, as opposed to ``P-P``, a note or a typo."""
    return expr(full_match_sql(score, SCORE_PATTERN))


def parse_score(score: str) -> dict[str, Column]:
    """Parse ``home_goals`` and ``away_goals`` from a string that passes :func:`is_score`."""
    return {
        "home_goals": expr(f"try_cast(substring_index({score}, ':', 1) AS int)"),
        "away_goals": expr(f"try_cast(substring_index({score}, ':', -1) AS int)"),
    }


def outcome(home_goals: str, away_goals: str) -> Column:
    """Return the match outcome: ``home``, ``draw`` or ``away``."""
    return expr(
        f"CASE WHEN {home_goals} > {away_goals} THEN 'home' WHEN {home_goals} = {away_goals} THEN 'draw' "
        f"WHEN {home_goals} < {away_goals} THEN 'away' END"
    )


def points(goals_for: str, goals_against: str) -> Column:
    """Return the league points a team earns from a match."""
    return expr(
        f"CASE WHEN {goals_for} > {goals_against} THEN {POINTS_FOR_WIN} "
        f"WHEN {goals_for} = {goals_against} THEN {POINTS_FOR_DRAW} ELSE 0 END"
    )


def season_of(date_col: str, start_month: int = SEASON_START_MONTH) -> Column:
    """Return the season containing a date, identified by its start year."""
    return expr(f"year({date_col}) - int(month({date_col}) < {start_month})")


def season_start(date_col: str, start_month: int = SEASON_START_MONTH) -> Column:
    """Return the first day of the season containing a date."""
    return make_date(season_of(date_col, start_month), lit(start_month), lit(1))
