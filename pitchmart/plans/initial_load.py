"""The initial load that creates the star schema and populates its five dimensions."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from pitchmart.operators.merge import union_all
from pitchmart.plans import steps
from pitchmart.plans.landing import keep_lines, land
from pitchmart.plans.run_log import Run, logged_run
from pitchmart.session import run_concurrently
from pitchmart.sources.archive import Archive
from pitchmart.sources.feeds import FEEDS, Feed
from pitchmart.warehouse import model
from pitchmart.warehouse.store import Warehouse

NAME_COLUMNS = (
    (model.STADIUM_DIM, "stadium_name"),
    (model.TEAM_DIM, "team_name"),
    (model.POS_DIM, "pos_name"),
    (model.PLAYER_DIM, "player_name"),
)


def run_initial_load(warehouse: Warehouse, stadiums: DataFrame, load_date: date) -> Run:
    """Populate the dimensions from the landing tables and the stadium list. The daily refresh loads the facts.

    Rerunning preserves existing ids and only adds new members, such as additional stadiums and their clubs.
    """
    with logged_run(warehouse, "initial_load", load_date) as run:

        def load_teams_and_players() -> None:
            run.count(
                "stadium_dim", rows_added=steps.extend_stadium_dim(warehouse, stadiums)
            )
            run.count(
                "team_dim",
                rows_added=steps.extend_team_dim(
                    warehouse, steps.get_first_standings(warehouse)
                ),
            )
            snapshot, positions_added = steps.take_player_snapshot(
                warehouse, model.PLAYER_DIM
            )
            run.count("pos_dim", rows_added=positions_added)
            run.count(
                "player_dim",
                rows_added=steps.refresh_player_dim(warehouse, snapshot, load_date),
            )

        def load_dates() -> None:
            results = warehouse.read(model.LANDING["match_results"])
            run.count("date_dim", rows_added=steps.extend_date_dim(warehouse, results))

        for spec in model.STAR_SCHEMA:
            warehouse.table(spec).create()
        run_concurrently(warehouse.spark, load_teams_and_players, load_dates)
        run.count(
            "long_names",
            rows_added=warehouse.table(model.LONG_NAMES).replace(
                find_long_names(warehouse)
            ),
        )
    return run


def land_history(
    warehouse: Warehouse, archive: Archive, feeds: tuple[Feed, ...] = FEEDS
) -> None:
    """Backfill the landing tables with all rows from an archive."""
    landing_tasks = [
        partial(land, warehouse, feed, archive.staged(feed), order_by=archive.newness)
        for feed in feeds
    ]
    run_concurrently(warehouse.spark, *landing_tasks)


def copy_archive(warehouse: Warehouse, archive: Archive) -> None:
    """Copy an archive into the warehouse's archive tables, so restatements and rebuilds need no source folder."""
    run_concurrently(
        warehouse.spark,
        *[partial(keep_lines, warehouse, feed, archive.staged(feed)) for feed in FEEDS],
    )


def load_teams(warehouse: Warehouse, archive: Archive) -> None:
    """Load only the stadium and team dimensions from an archive. All other loads use them for name lookups."""
    steps.extend_stadium_dim(warehouse, archive.stadiums)
    steps.extend_team_dim(warehouse, archive.standings)


def find_long_names(warehouse: Warehouse) -> DataFrame:
    """Return the dimension members whose name exceeds the length limit."""
    member_dfs = [
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS table_name",
            f"{spec.key[0]} AS member_id",
            f"{column} AS member_name",
            f"length({column}) AS length",
        )
        for spec, column in NAME_COLUMNS
    ]
    return union_all(member_dfs).filter(f"length > {model.MAX_NAME_LENGTH}").distinct()
