"""Jobs that extend the team lookup by adding late-arriving teams or applying approved aliases.

Both change only the lookup. Previously unmatched rows remain in landing and are loaded by the next refresh.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from pitchmart.plans import steps
from pitchmart.plans.refresh import daily_refresh
from pitchmart.plans.run_log import Run, logged_run
from pitchmart.warehouse import dimensions
from pitchmart.warehouse.model import ARCHIVE, STADIUM_DIM, TEAM_ALIASES, TEAM_DIM
from pitchmart.warehouse.store import Warehouse


def add_new_teams(warehouse: Warehouse, run_date: date | None = None) -> Run:
    """Add teams that have appeared in the standings since the initial load. Existing team ids never change.

    A team's id is its first league position if that id is unused and has a stadium. Any other team whose position ever
    matched a stadium shares the first such stadium and gets an id above all stadium ids, unless its name is an
    approved alias.
    """
    table = warehouse.table(TEAM_DIM)
    with logged_run(warehouse, "admit_teams", run_date) as run:
        added_by_position = steps.extend_team_dim(
            warehouse, steps.get_first_standings(warehouse)
        )
        standings, stadiums, aliases = map(
            warehouse.read, (ARCHIVE["standings"], STADIUM_DIM, TEAM_ALIASES)
        )
        additional_teams = dimensions.build_additional_teams(
            standings, table.read(), stadiums, aliases
        )
        run.count(
            "team_dim", rows_added=added_by_position + table.append(additional_teams)
        )
    return run


def store_aliases(warehouse: Warehouse, aliases: DataFrame) -> int:
    """Append newly approved aliases. All later loads apply them."""
    table = warehouse.table(TEAM_ALIASES)
    return table.append(aliases.join(table.read(), "alias_id", "left_anti"))


def apply_aliases(warehouse: Warehouse, aliases: DataFrame, run_date: date) -> Run:
    """Store approved aliases and backfill the matches and players they resolve. Landing keeps the raw names."""
    with logged_run(warehouse, "store_aliases", run_date) as run:
        run.count("team_aliases", rows_added=store_aliases(warehouse, aliases))
    return daily_refresh(warehouse, run_date)
