"""Definitions of the three feeds: their fields in file order and the natural keys that identify redelivered rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Feed:
    """Schema and natural key of one type of source file."""

    name: str
    fields: Mapping[str, str]
    key: tuple[str, ...]

    @property
    def columns(self) -> dict[str, str]:
        """The staging schema: arrival sequence number, load date and the feed's fields."""
        return {"line_id": "bigint", "load_date": "date", **self.fields}

    @property
    def values(self) -> list[str]:
        """The names of the non-key fields."""
        return [name for name in self.fields if name not in self.key]


MATCH_RESULTS = Feed(
    "match_results",
    {
        "match_date": "date",
        "home_team": "string",
        "score": "string",
        "away_team": "string",
    },
    key=("match_date", "home_team", "score", "away_team"),
)

PLAYER_STATS = Feed(
    "player_stats",
    {
        "team": "string",
        "jersey_no": "int",
        "player": "string",
        "pos_name": "string",
        "appearances": "int",
        "substitutions": "int",
        "goals": "int",
        "penalties": "int",
        "yellow_cards": "double",
        "red_cards": "double",
    },
    key=("player", "team", "jersey_no"),
)

STANDINGS = Feed(
    "standings",
    {
        "pos": "bigint",
        "team": "string",
        **dict.fromkeys(("pld", "w", "d", "l", "gf", "ga", "gd", "pts"), "int"),
    },
    key=("team",),
)

FEEDS = (MATCH_RESULTS, PLAYER_STATS, STANDINGS)

# Columns that identify a line's source file. Archived lines have an empty file name.
FILE_KEY = ("load_date", "feed", "sender", "file_name")
# Lineage columns that locate a staged row in the source files for its feed and load date.
ORIGIN_COLUMNS = {"sender": "string", "file_name": "string", "line_no": "int"}
LINE_COLUMNS = {
    "line_id": "bigint",
    "load_date": "date",
    "feed": "string",
    "sender": "string",
    "line_no": "int",
    "line_text": "string",
}
STADIUM_COLUMNS = {"stadium_id": "bigint", "stadium_name": "string"}
SLICE_COLUMNS = {
    "slice_id": "bigint",
    "team_names": "array<string>",
    "stadium_names": "array<string>",
}
ALIAS_COLUMNS = {
    "alias_id": "bigint",
    "approved_on": "date",
    "sent_name": "string",
    "team_name": "string",
}
