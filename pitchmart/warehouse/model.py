"""Specifications of all stored tables, grouped by namespace.

``staging`` holds the latest delivery, ``archive`` every accepted line, ``landing`` one row per load key ever seen,
``warehouse`` the star schema, ``marts`` precomputed dashboard tables, and ``audit`` the load history and rejected
records.
"""

from __future__ import annotations

from pitchmart.functions.ratios import RATIO_TYPE
from pitchmart.sources.feeds import (
    ALIAS_COLUMNS,
    FEEDS,
    LINE_COLUMNS,
    MATCH_RESULTS,
    ORIGIN_COLUMNS,
    PLAYER_STATS,
    SLICE_COLUMNS,
    STADIUM_COLUMNS,
    STANDINGS,
    Feed,
)
from pitchmart.sources.tables import TableSpec

# Names longer than this load unchanged but are reported, because downstream tools truncate them.
MAX_NAME_LENGTH = 50


def _bigint_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _build_landing_spec(
    feed: Feed, extra_columns: dict[str, str], **layout: str
) -> TableSpec:
    columns = {**feed.columns, "first_load_date": "date", **extra_columns}
    return TableSpec("landing", feed.name, columns, sequence="line_id", **layout)


STAGING = {
    feed.name: TableSpec("staging", feed.name, {**feed.columns, **ORIGIN_COLUMNS})
    for feed in FEEDS
}
ARCHIVE = {
    name: TableSpec("archive", name, spec.columns, sequence="line_id")
    for name, spec in STAGING.items()
}
LANDING = {
    MATCH_RESULTS.name: _build_landing_spec(
        MATCH_RESULTS, {"match_year": "int"}, partition_by="match_year"
    ),
    # landed_in is the table version in which a row last changed; incremental refreshes use it to find changed players.
    PLAYER_STATS.name: _build_landing_spec(
        PLAYER_STATS, {"landed_in": "int"}, bucket_by="player"
    ),
    # A team's first position determines its id, so it is preserved across updates.
    STANDINGS.name: _build_landing_spec(
        STANDINGS, _bigint_columns("first_pos", "first_line_id")
    ),
}

STADIUM_DIM = TableSpec(
    "warehouse", "stadium_dim", STADIUM_COLUMNS, key=("stadium_id",)
)

TEAM_DIM = TableSpec(
    "warehouse",
    "team_dim",
    {"team_id": "bigint", "team_name": "string", "stadium_id": "bigint"},
    key=("team_id",),
    references={"stadium_id": STADIUM_DIM},
)

TEAM_ALIASES = TableSpec("warehouse", "team_aliases", ALIAS_COLUMNS, key=("alias_id",))

POS_DIM = TableSpec(
    "warehouse",
    "pos_dim",
    {"pos_id": "bigint", "pos_name": "string"},
    key=("pos_id",),
    sequence="pos_id",
)

DATE_DIM = TableSpec(
    "warehouse",
    "date_dim",
    {
        "date_id": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "added_on": "date",
    },
    key=("date_id",),
)

PLAYER_DIM = TableSpec(
    "warehouse",
    "player_dim",
    {
        "player_id": "bigint",
        "version": "int",
        "player_name": "string",
        "jersey_no": "int",
        **_bigint_columns("prev_team_id", "curr_team_id", "prev_pos_id", "curr_pos_id"),
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
    key=("player_id", "version"),
    references={"curr_team_id": TEAM_DIM, "curr_pos_id": POS_DIM},
    sequence="player_id",
    bucket_by="player_name",
)

PLAYER_MEASURES = {
    "appearances": "bigint",
    "goals": "bigint",
    "goals_per_appearance": RATIO_TYPE,
    "penalties": "bigint",
    "penalties_ratio": RATIO_TYPE,
}

PLAYER_FACT = TableSpec(
    "warehouse",
    "player_fact",
    {**_bigint_columns("player_id", "team_id", "pos_id"), **PLAYER_MEASURES},
    key=("player_id", "team_id", "pos_id"),
    references={"player_id": PLAYER_DIM, "team_id": TEAM_DIM, "pos_id": POS_DIM},
    bucket_by="player_id",
)

MATCH_FACT = TableSpec(
    "warehouse",
    "match_fact",
    {
        **_bigint_columns("match_id", "home_team_id", "away_team_id"),
        "date_id": "date",
        "stadium_id": "bigint",
        "home_goals": "int",
        "away_goals": "int",
        "score": "string",
        "loaded_on": "date",
        "match_year": "int",
    },
    key=("match_id",),
    references={
        "home_team_id": TEAM_DIM,
        "away_team_id": TEAM_DIM,
        "date_id": DATE_DIM,
        "stadium_id": STADIUM_DIM,
    },
    not_null=("home_team_id", "away_team_id", "date_id", "stadium_id"),
    partition_by="match_year",
    sequence="match_id",
)

STAR_SCHEMA = (
    STADIUM_DIM,
    TEAM_DIM,
    POS_DIM,
    DATE_DIM,
    PLAYER_DIM,
    PLAYER_FACT,
    MATCH_FACT,
)

DASHBOARD_CUBE = TableSpec(
    "marts",
    "dashboard_cube",
    {
        "rolled_up": "int",
        "team_name": "string",
        "stadium_name": "string",
        "month_start": "date",
        **_bigint_columns("sides", "home_goals", "away_goals"),
    },
)

DASHBOARD_SLICES = TableSpec(
    "marts", "dashboard_slices", SLICE_COLUMNS, key=("slice_id",)
)

PLAYER_TOTALS = TableSpec(
    "marts",
    "player_totals",
    {"player_name": "string", **PLAYER_MEASURES},
    bucket_by="player_name",
)

PLAYER_CHANGES = TableSpec(
    "marts",
    "player_changes",
    {
        "player_name": "string",
        "changed_on": "date",
        **dict.fromkeys(
            ("team_name", "pos_name", "prev_team_name", "prev_pos_name"), "string"
        ),
    },
    partition_by="changed_on",
)

COUNTED_MATCHES = TableSpec(
    "marts",
    "counted_matches",
    {
        "match_date": "date",
        "home_team": "string",
        "away_team": "string",
        "home_goals": "int",
        "away_goals": "int",
        "batch_no": "int",
        "match_year": "int",
    },
    partition_by="match_year",
)

MONTHLY_GOALS = TableSpec(
    "marts",
    "monthly_goals",
    {
        "team_name": "string",
        "month_start": "date",
        **_bigint_columns("matches", "goals_for", "goals_against"),
    },
    partition_by="month_start",
)

RUN_LOG = TableSpec(
    "audit",
    "run_log",
    {
        "run_no": "int",
        "job": "string",
        "run_date": "date",
        "finished_at": "timestamp",
        "seconds": "double",
        "status": "string",
        "message": "string",
        "counts": "array<struct<table_name: string, measure: string, value: bigint>>",
    },
)

FILE_OUTCOMES = TableSpec(
    "audit",
    "file_outcomes",
    {
        "load_date": "date",
        "feed": "string",
        "sender": "string",
        "file_name": "string",
        **_bigint_columns("data_lines", "bad_lines"),
        "first_bad_line": "int",
        "status": "string",
        "message": "string",
    },
)

QUARANTINED_LINES = TableSpec(
    "audit",
    "quarantined_lines",
    {
        **LINE_COLUMNS,
        "file_name": "string",
        "field_count": "int",
        "reason": "string",
        "column_name": "string",
    },
)

REJECTED_MATCHES = TableSpec(
    "audit", "rejected_matches", {**MATCH_RESULTS.columns, "reason": "string"}
)

DELIVERY_COUNTS = TableSpec(
    "audit",
    "delivery_counts",
    {
        "feed": "string",
        "load_date": "date",
        **_bigint_columns(
            "staged_rows", "inserted", "updated", "unchanged", "repeated"
        ),
    },
)

LONG_NAMES = TableSpec(
    "audit",
    "long_names",
    {
        "table_name": "string",
        "member_id": "bigint",
        "member_name": "string",
        "length": "int",
    },
)

SCORE_RESTATEMENTS = TableSpec(
    "audit",
    "score_restatements",
    {
        **_bigint_columns("match_id", "home_team_id", "away_team_id"),
        "date_id": "date",
        **dict.fromkeys(
            ("old_home_goals", "old_away_goals", "new_home_goals", "new_away_goals"),
            "int",
        ),
        "line_id": "bigint",
        "corrected_on": "date",
    },
)

MARTS = (
    DASHBOARD_CUBE,
    DASHBOARD_SLICES,
    PLAYER_TOTALS,
    PLAYER_CHANGES,
    COUNTED_MATCHES,
    MONTHLY_GOALS,
)
AUDIT = (
    RUN_LOG,
    FILE_OUTCOMES,
    QUARANTINED_LINES,
    REJECTED_MATCHES,
    DELIVERY_COUNTS,
    LONG_NAMES,
    SCORE_RESTATEMENTS,
)
ALL_TABLES = (
    *STAGING.values(),
    *ARCHIVE.values(),
    *LANDING.values(),
    *STAR_SCHEMA,
    TEAM_ALIASES,
    *MARTS,
    *AUDIT,
)
