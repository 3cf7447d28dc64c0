"""CSV test data for three daily loads of a four-team league. All teams, players and results are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

DAYS = (date(2030, 8, 15), date(2030, 12, 27), date(2031, 1, 3))
STADIUMS = [(1, "North Park"), (2, "South Lane"), (3, "West Field"), (4, "King's Road")]
STANDINGS = [
    "1,Northgate,3,3,0,0,9,1,8,9",
    "2,Southwick,1,0,1,0,1,1,0,1",
    "3,Westfell,2,0,1,1,2,5,-3,1",
    "4,Eastmoor,2,0,0,2,0,5,-5,0",
]
RESULTS = [
    "14-Aug-2030,Northgate,2:0,Eastmoor",
    "14-Aug-2030,Southwick,1:1,Westfell",
    "26-Dec-2030,Eastmoor,0:3,Northgate",
    "02-Jan-2031,Northgate,4:1,Westfell",
]
_PLAYERS_FROM_SECOND_DAY = [
    "Northgate,9,Ada Roe,Forward,3,0,1,0,0.0,0.0",
    "Eastmoor,4,Bo Lind,Defender,32,0,1,0,2.0,0.0",
    "Southwick,7,Cy Núñez,Midfielder,2,0,0,0,1.0,0.0",
    "Westfell,1,Di Wu,Goalkeeper,2,0,0,0,0.0,1.0",
]
PLAYERS = (
    [
        "Northgate,9,Ada Roe,Forward,3,0,1,0,0.0,0.0",
        "Eastmoor,4,Bo Lind,Defender,0,0,0,0,0.0,0.0",
    ],
    [*_PLAYERS_FROM_SECOND_DAY, "Eastmoor,11,Ada Roe,Forward,5,1,2,1,0.0,0.0"],
    [*_PLAYERS_FROM_SECOND_DAY, "Eastmoor,11,Ada Roe,Midfielder,5,1,2,1,0.0,0.0"],
)


def write_feed_file(
    inbox: Path,
    load_date: date,
    feed: str,
    lines: list[str],
    sender: str = "league",
    name: str = "data.csv",
) -> Path:
    """Write a CSV file with a header and CRLF line endings to its inbox partition."""
    path = inbox / f"load_date={load_date}" / f"feed={feed}" / f"sender={sender}" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in ["any header", *lines]).encode())
    return path


def write_daily_feeds(inbox: Path, day_index: int) -> dict[str, Path]:
    """Write all three feeds for day 0, 1 or 2. Match results are cumulative, so each day repeats earlier rows."""
    feeds = {
        "match_results": RESULTS[: day_index + 2],
        "player_stats": PLAYERS[day_index],
        "standings": STANDINGS,
    }
    return {
        feed: write_feed_file(inbox, DAYS[day_index], feed, lines)
        for feed, lines in feeds.items()
    }
