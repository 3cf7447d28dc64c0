"""Transform the player feed into the player dimension and fact.

A player is identified by name alone and has one landing row per team and jersey number. The row with the most
appearances, the *top row*, determines their team, position and jersey; their totals are summed over all rows. A player
*qualifies* for the warehouse if the top row has a known team and a non-null position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pitchmart.functions.ratios import safe_ratio
from pitchmart.operators.gathering import transform_by_key
from pitchmart.operators.picks import last_per_key
from pitchmart.operators.scd import (
    VersionedDimension,
    compare_snapshots,
    build_scd2_history,
)
from pitchmart.operators.timeline import on_days, build_validity_intervals
from pitchmart.sources.feeds import PLAYER_STATS

PLAYER_SCD = VersionedDimension(
    id="player_id",
    key="player_name",
    tracked=("team_id", "pos_id"),
    overwritten=("jersey_no",),
)
TOTAL_COLUMNS = ("appearances", "goals", "penalties")

# The minimum of this struct is the top row: appearances descending, then team, position, jersey ascending, nulls last.
TOP_ROW_SORT_KEY = """struct(
    appearances IS NULL, -bigint(appearances),
    team IS NULL, team AS team_name,
    pos_name IS NULL, pos_name,
    jersey_no IS NULL, jersey_no
)"""


def landed_players(player_stats: DataFrame) -> DataFrame:
    """Return the latest row per player, team and jersey number, equivalent to an upserted landing table."""
    return last_per_key(player_stats, PLAYER_STATS.key)


def build_profiles(landing_df: DataFrame) -> DataFrame:
    """Return one row per player with their totals and the team, position and jersey of their top row."""
    return _flatten_top_row(
        _aggregate_profiles(_with_sort_key(landing_df), "player_name")
    )


def build_player_intervals(player_stats: DataFrame) -> DataFrame:
    """Return every row that was current at the end of a load date, with its validity interval."""
    projected_df = player_stats.selectExpr(
        "line_id", "load_date", *PLAYER_STATS.key, "pos_name", *TOTAL_COLUMNS
    )
    return build_validity_intervals(projected_df, PLAYER_STATS.key)


def build_daily_profiles(spans: DataFrame) -> DataFrame:
    """Return a player's profile (see :func:`build_profiles`) for each ``run_date`` on which their landing rows changed.

    Rows with the same validity interval are pre-aggregated, so a placeholder name with millions of teams and jerseys
    reduces to one row per pair of load dates. Intervals with the same start are then split into consecutive segments,
    each with a running aggregate of the intervals that cover it. A date therefore matches at most one segment per
    start, and a player never has more than one row per pair of dates.
    """
    window_spec = (
        "PARTITION BY player_name, valid_from ORDER BY valid_to DESC NULLS FIRST"
    )
    aggregated_df = _aggregate_profiles(
        _with_sort_key(spans), "player_name", "valid_from", "valid_to"
    )
    change_days_df = aggregated_df.selectExpr(
        "*", "collect_set(valid_from) OVER (PARTITION BY player_name) AS change_days"
    )
    segments_df = change_days_df.selectExpr(
        "player_name",
        "change_days",
        f"coalesce(lead(valid_to) OVER ({window_spec}), valid_from) AS valid_from",
        "valid_to",
        f"min(top) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS top",
        *[
            f"sum({name}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in TOTAL_COLUMNS
        ],
    )
    daily_df = on_days(segments_df, col("change_days"), "run_date")
    return _flatten_top_row(
        daily_df.groupBy("player_name", "run_date").agg(*_profile_agg_exprs())
    )


def build_profile_history(player_stats: DataFrame) -> DataFrame:
    """Run :func:`build_daily_profiles` on feed rows, in a single shuffle except for skewed placeholder names."""
    return transform_by_key(
        player_stats.filter("player IS NOT NULL"),
        "player",
        lambda df: build_daily_profiles(build_player_intervals(df)),
    )


def filter_qualifying_profiles(
    profiles_df: DataFrame, team_dim: DataFrame
) -> DataFrame:
    """Keep profiles with a known team and a non-null position, and add ``team_id``."""
    return profiles_df.filter("pos_name IS NOT NULL").join(
        team_dim.selectExpr("team_name", "team_id"), "team_name"
    )


def build_player_snapshot(player_stats: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return the latest state of each qualifying player from the given feed rows."""
    return filter_qualifying_profiles(
        build_profiles(landed_players(player_stats)), team_dim
    )


def build_named_versions(daily_profiles_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 player history from qualifying daily profiles, with team and position names instead of ids."""
    return build_scd2_history(
        daily_profiles_df, "player_name", "run_date", ["team_name", "pos_name"]
    )


def detect_player_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two snapshots and return the players who are new or whose team, position or both changed."""
    return compare_snapshots(
        old_df, new_df, "player_name", ["team_id", "pos_name"]
    ).selectExpr(
        "player_name",
        """CASE
            WHEN is_new THEN 'new'
            WHEN old_pos_name = new_pos_name THEN 'team'
            WHEN old_team_id = new_team_id THEN 'position'
            ELSE 'both'
        END AS change_kind""",
        "old_team_id",
        "new_team_id",
        "old_pos_name",
        "new_pos_name",
    )


def player_totals(landing_df: DataFrame) -> DataFrame:
    """Compute totals and ratios for every player, regardless of team or position."""
    by_player = landing_df.filter("player IS NOT NULL").groupBy(
        expr("player AS player_name")
    )
    return with_ratios(
        by_player.agg(*[expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS])
    )


def with_ratios(totals_df: DataFrame) -> DataFrame:
    """Add goals per appearance and the share of goals that were penalties."""
    return totals_df.withColumns(
        {
            "goals_per_appearance": safe_ratio("goals", "appearances"),
            "penalties_ratio": safe_ratio("penalties", "goals"),
        }
    )


def player_fact_rows(snapshot_df: DataFrame, player_dim: DataFrame) -> DataFrame:
    """Build player fact rows from profiles that have team and position ids."""
    ids_df = player_dim.filter("is_current").selectExpr("player_name", "player_id")
    return with_ratios(
        snapshot_df.join(ids_df, "player_name").selectExpr(
            "player_id", "team_id", "pos_id", *TOTAL_COLUMNS
        )
    )


def _with_sort_key(df: DataFrame) -> DataFrame:
    return df.filter("player IS NOT NULL").selectExpr(
        "*", "player AS player_name", f"{TOP_ROW_SORT_KEY} AS top"
    )


def _aggregate_profiles(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*_profile_agg_exprs())


def _profile_agg_exprs() -> list[Column]:
    return [
        expr("min(top) AS top"),
        *[expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS],
    ]


def _flatten_top_row(aggregated_df: DataFrame) -> DataFrame:
    return aggregated_df.selectExpr(
        "* EXCEPT (top)", "top.team_name", "top.pos_name", "top.jersey_no"
    )
