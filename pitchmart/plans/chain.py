"""An end-to-end pipeline that sets up and demonstrates a match warehouse in one call."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.plans.csv_load import load_csv_files
from pitchmart.plans.initial_load import run_initial_load, land_history
from pitchmart.plans.refresh import refresh_matches
from pitchmart.sources.archive import Archive
from pitchmart.sources.feeds import MATCH_RESULTS, STANDINGS
from pitchmart.warehouse.matches import unpivot_match_fact
from pitchmart.warehouse.model import MATCH_FACT, TEAM_DIM
from pitchmart.warehouse.store import Warehouse


def build_and_report(
    warehouse: Warehouse, archive: Archive, inbox: str, run_date: date
) -> DataFrame:
    """Build the warehouse from the archive, ingest the match files in the inbox and report each team's goals.

    Every stage is recorded in the run log. ``new_home_matches`` counts the home matches added by the inbox files.
    """
    land_history(warehouse, archive, (MATCH_RESULTS, STANDINGS))
    run_initial_load(warehouse, archive.stadiums, run_date)
    refresh_matches(warehouse, run_date)
    max_archived_match_id = warehouse.table(MATCH_FACT).version().highest

    load_csv_files(warehouse, inbox, load_date=None, feeds=[MATCH_RESULTS])
    refresh_matches(warehouse, run_date)

    totals = (
        unpivot_match_fact(warehouse.read(MATCH_FACT))
        .groupBy("team_id")
        .agg(
            expr("sum(scored) FILTER (WHERE at_home) AS home_goals"),
            expr("sum(scored) FILTER (WHERE NOT at_home) AS away_goals"),
            expr(
                f"count_if(at_home AND match_id > {max_archived_match_id}) AS new_home_matches"
            ),
        )
    )
    teams = warehouse.read(TEAM_DIM).join(totals, "team_id", "left")
    return teams.select(
        "team_name", "home_goals", "away_goals", "new_home_matches"
    ).fillna(0)
