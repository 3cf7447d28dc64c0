"""Builders for test archives. All names, values and malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from pitchmart.sources import feeds
from tests.support import create_arrow_table

TABLE_COLUMNS = {
    **{feed.name: feed.columns for feed in feeds.FEEDS},
    "stadiums": feeds.STADIUM_COLUMNS,
    "feed_lines": feeds.LINE_COLUMNS,
    "dashboard_slices": feeds.SLICE_COLUMNS,
    "team_aliases": feeds.ALIAS_COLUMNS,
}
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

CLUBS = [
    "Alder",
    "Birch",
    "Cedar",
    "alder",
    "Élan",
    "Ｚ",
    "😀 United",
    "",
    "O'Neill \\ Sons",
    "Long " * 12 + "Town",
]
UNKNOWN_TEAMS = [
    "Alder ",
    " BIRCH",
    "Cdar",
    "Ceder FC",
    "Élan",
    "Long " * 11 + "Lung Towns",
    "Nowhere Wanderers",
    None,
]
ALIASES = [
    ("Alder ", "Birch"),
    ("Alder ", "Alder"),
    (" BIRCH", "Birch"),
    ("Cdar", "Cedar"),
    ("Cdar", None),
]
ALIASES += [("Ceder FC", "Alder "), ("Birch", "Alder"), (None, "Alder")]
PLAYERS = [f"Player {letter}" for letter in "ABCDEFGHIJKLMNOPQRST"] + [
    "player a ",
    "",
    "Ñu",
    "x" * 300,
    None,
]
POSITIONS = ["Forward", "Defender", "Midfielder", "Goalkeeper"] * 3 + [
    "forward ",
    "",
    None,
]
EDGE_CASE_SCORES = [
    None,
    "",
    "P-P",
    "2-1",
    " 1:0",
    "1:0\n",
    "２:１",
    "1000:0",
    "1:2:3",
    "007:01",
    "999:999",
    "1:10",
]
BAD_FIELDS = [
    "x",
    "+1",
    " 2",
    "1.",
    "1e3",
    "2147483648",
    "9" * 20,
    "31-Feb-2026",
    "9-May-2026",
    "01-Jan-0000",
    "４",
]


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Write an archive with the given rows; the other tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            create_arrow_table(columns, tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the tables of a small archive that covers the edge cases allowed in the feeds.

    Includes nulls, duplicates, hot keys, ties, extreme values, rows after the last run date, and line ids that are
    uncorrelated with load dates. Lines from different files are interleaved, and some contain an embedded newline.
    """
    rng = Random(seed)
    load_dates = [
        date(2025, 8, 1),
        date(2025, 10, 31),
        date(2025, 11, 1),
        date(2025, 12, 31),
        date(2026, 1, 31),
    ]
    load_dates += [date(2026, 2, 1), date(2026, 2, 20), date(2026, 6, 2)]
    match_dates = [date(2025, 7, 25) + timedelta(7 * week) for week in range(8)]
    match_dates += [
        date(2026, 1, 31),
        date(2026, 2, 1),
        date(2024, 2, 29),
        date(1925, 8, 8),
        date(2205, 8, 8),
        None,
    ]

    def pick_team():
        return rng.choice(
            rng.choice([["Alder"], CLUBS, CLUBS, CLUBS + UNKNOWN_TEAMS * 2])
        )

    def pick_total(max_value):
        return (
            rng.choice([None, -1, INT_MIN, INT_MAX])
            if rng.random() < 0.04
            else rng.randint(0, max_value)
        )

    def pick_card_count():
        return rng.choice([0.0, 1.0, 2.5, 1.0, -0.0, None, float("nan"), float("inf")])

    def make_match_row():
        score = (
            rng.choice(EDGE_CASE_SCORES)
            if rng.random() < 0.2
            else f"{rng.randint(0, 2)}:{rng.randint(0, 2)}"
        )
        return rng.choice(match_dates), pick_team(), score, pick_team()

    def make_player_row():
        name = rng.choice(rng.choice([["Trialist"], PLAYERS, PLAYERS]))
        use_defaults = rng.random() < 0.8 and name not in ("Trialist", None)
        club, jersey = (
            (CLUBS[PLAYERS.index(name) % 4], 5)
            if use_defaults
            else (pick_team(), rng.choice([None, 1, 5, -10]))
        )
        return (
            club,
            jersey,
            name,
            rng.choice(POSITIONS),
            pick_total(12),
            pick_total(3),
            pick_total(4),
            pick_total(2),
            pick_card_count(),
            pick_card_count(),
        )

    def make_standings_row():
        club = pick_team()
        default_position = (
            CLUBS.index(club) + 1 if club in CLUBS and rng.random() < 0.9 else None
        )
        position = default_position or rng.choice([None, 3, 40, 2**40])
        return position, club, *[pick_total(2) for _ in range(8)]

    def make_staged_rows(make_row, count):
        line_ids = rng.sample(range(-(10**6), 10**13), count)
        rows = [(line_id, rng.choice(load_dates), *make_row()) for line_id in line_ids]
        return rows + rng.choices(rows, k=count // 10) + rows[:1] * 15

    row_factories = {
        "match_results": make_match_row,
        "player_stats": make_player_row,
        "standings": make_standings_row,
    }
    stadium_names = [
        "Shared Park",
        "Shared Park",
        None,
        None,
        "The " + "Very " * 12 + "Long Road",
        "",
        "Hill",
        "Éire",
    ]
    return {
        "match_results": make_staged_rows(make_match_row, 900),
        "player_stats": make_staged_rows(make_player_row, 400),
        "standings": make_staged_rows(make_standings_row, 150),
        "stadiums": [*enumerate(stadium_names, 1), (10, "Ten"), (2**40, "Far Field")],
        "feed_lines": _generate_feed_lines(rng, row_factories),
        "dashboard_slices": [
            (1, None, None),
            (2, [], []),
            (3, ["Alder", "Alder", "Birch", None], None),
            (4, [None], None),
            (5, None, ["Shared Park", "Shared Park", "", None]),
            (6, ["Alder", "Cedar", "Unheard Of"], ["Shared Park", "Hill"]),
            (7, [], [None]),
            (8, CLUBS, []),
        ],
        "team_aliases": [
            (7 * index - 20, load_dates[0], *names)
            for index, names in enumerate(ALIASES)
        ],
    }


def _generate_feed_lines(rng: Random, row_factories: dict) -> list[tuple]:
    def format_field(value):
        if isinstance(value, date):
            return rng.choice([str.upper, str.lower, str])(value.strftime("%d-%b-%Y"))
        return (
            ""
            if value is None or str(value) in ("nan", "inf")
            else str(value).replace("P-P", "%0A\r\n%25")
        )

    def corrupt_fields(fields):
        index = rng.randrange(len(fields))
        corrupted = [*fields[:index], rng.choice(BAD_FIELDS), *fields[index + 1 :]]
        corrupted_twice = [rng.choice(BAD_FIELDS), *corrupted[1:]]
        return rng.choice(
            [corrupted, corrupted, corrupted_twice, fields[1:], [*fields, ""], [" "]]
        )

    files = [
        (date(2026, 5, 1), "weather", "north", ["sky", "blue"]),
        (date(2026, 6, 9), "standings", "quiet", ["pos"]),
    ]
    for load_date in (date(2026, 5, 11), date(2026, 5, 18)):
        for feed, make_row in row_factories.items():
            for sender in ("north", "", "süd/west,\n100%2C " + "x" * 300):
                line_ending, is_corrupt = rng.choice(["", "\r"]), rng.random() < 0.4
                file_lines = ["﻿any,header"]
                for _ in range(25):
                    fields = [format_field(value) for value in make_row()]
                    fields = (
                        corrupt_fields(fields)
                        if is_corrupt and rng.random() < 0.4
                        else fields
                    )
                    file_lines.append(
                        ""
                        if rng.random() < 0.05
                        else ",".join(fields).replace("Birch", '"Birch"', 1)
                    )
                files.append(
                    (
                        load_date,
                        feed,
                        sender,
                        [text + line_ending for text in file_lines],
                    )
                )
    rng.shuffle(files)
    lines = [
        (*file_key, line_no, text)
        for *file_key, file_lines in files
        for line_no, text in enumerate(file_lines, 1)
    ]
    rng.shuffle(lines)
    return [(7 * index - 500, *line) for index, line in enumerate(lines)]
