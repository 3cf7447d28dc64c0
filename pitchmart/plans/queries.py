"""Dry runs: each function runs a job against an archive in a scratch warehouse and returns the stored result.

They preview the effect of a load without modifying a production warehouse.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchmart.operators.merge import union_all
from pitchmart.plans import migration, restatement, steps, teams
from pitchmart.plans.chain import build_and_report
from pitchmart.plans.initial_load import run_initial_load, land_history, load_teams
from pitchmart.plans.landing import LoadMode, archive_and_land, land
from pitchmart.plans.run_log import logged_run, get_run_counts
from pitchmart.session import run_concurrently
from pitchmart.sources import csv_lines, replay
from pitchmart.sources.archive import Archive
from pitchmart.sources.feeds import MATCH_RESULTS, PLAYER_STATS, STANDINGS, Feed
from pitchmart.sources.scratch import create_scratch_folder
from pitchmart.warehouse import dimensions, matches, model, players
from pitchmart.warehouse.star import ArchiveStar, StoredStar
from pitchmart.warehouse.store import Warehouse

# Quarter-end dates on which the dry runs refresh the warehouse.
RUN_DATES = (date(2025, 10, 31), date(2026, 1, 31), date(2026, 4, 30))
# The admissions dry run performs its initial load after the first standings arrive.
ADMISSION_DATES = (date(2025, 9, 30), *RUN_DATES[1:])


def retype_imported_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the pending files as text, migrate them to their target types and count cast failures."""
    warehouse = Warehouse.scratch(spark)
    migration.import_as_text(warehouse, Archive(spark, data_dir).feed_lines)
    return migration.migrate_imported_tables(warehouse)


def land_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match landing table, with the first row for each combination of date, teams and score."""
    return _build_landing_table(
        spark, data_dir, MATCH_RESULTS, LoadMode.INSERT_ONLY
    ).selectExpr(*MATCH_RESULTS.columns)


def land_player_stats_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player landing table in insert-only mode, with the first row per team, jersey number and name."""
    return _build_landing_table(
        spark, data_dir, PLAYER_STATS, LoadMode.INSERT_ONLY
    ).selectExpr(*PLAYER_STATS.columns)


def land_player_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player landing table in upsert mode, with each key's latest totals and first load date."""
    return _build_landing_table(spark, data_dir, PLAYER_STATS, LoadMode.UPSERT).drop(
        "landed_in"
    )


def land_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings landing table in both modes: each team's first row (insert-only) and latest row (upsert)."""

    def load_with_mode(mode: LoadMode) -> DataFrame:
        return _build_landing_table(spark, data_dir, STANDINGS, mode).selectExpr(
            f"'{mode}' AS load_mode", *STANDINGS.columns
        )

    return union_all(
        run_concurrently(spark, *[partial(load_with_mode, mode) for mode in LoadMode])
    )


def team_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stadiums and teams, and return each team's id or rejection reason."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_teams(warehouse, archive)
    star = StoredStar(warehouse)
    return dimensions.get_team_load_outcomes(
        archive.standings, star.team_dim, star.stadium_dim
    )


def position_dim_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position dimension after three runs, with the run that added each position."""
    warehouse = Warehouse.scratch(spark)
    table = warehouse.table(model.POS_DIM)
    additions = []
    for run_no, _ in enumerate(
        _replay_landing_runs(
            warehouse, Archive(spark, data_dir), PLAYER_STATS, with_teams=False
        ),
        1,
    ):
        previous_version = table.version().number
        steps.extend_pos_dim(
            warehouse, warehouse.read(model.LANDING[PLAYER_STATS.name])
        )
        additions.append(
            table.read(since=previous_version).selectExpr("*", f"{run_no} AS run_no")
        )
    return union_all(additions)


def date_dim_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after three runs, with the day on which each date was first delivered."""
    warehouse = Warehouse.scratch(spark)
    for _, batch in replay.split_by_run_date(
        Archive(spark, data_dir).match_results, RUN_DATES
    ):
        steps.extend_date_dim(warehouse, batch)
    return warehouse.read(model.DATE_DIM)


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archive, run the initial load and list the members of all five dimensions."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    land_history(warehouse, archive)
    run_initial_load(warehouse, archive.stadiums, RUN_DATES[-1])

    projections = (
        (model.STADIUM_DIM, "stadium_id", "stadium_name"),
        (model.TEAM_DIM, "team_id", "team_name", "stadium_id"),
        (model.POS_DIM, "pos_id", "pos_name"),
        (model.DATE_DIM, "year * 10000L + month * 100 + day", "NULL"),
        (
            model.PLAYER_DIM,
            "player_id",
            "player_name",
            "curr_team_id AS team_id",
            "curr_pos_id AS pos_id",
        ),
    )
    member_dfs = [
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS dimension",
            f"{key} member_id",
            f"{name} member_name",
            *extra_cols,
        )
        for spec, key, name, *extra_cols in projections
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), member_dfs
    )


def player_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the last run: return players who are new or changed team, position or both since the previous run."""
    star = ArchiveStar(spark, data_dir)
    previous_snapshot = players.build_player_snapshot(
        star.player_stats.filter(f"load_date <= DATE '{RUN_DATES[-2]}'"), star.team_dim
    )
    return players.detect_player_changes(previous_snapshot, star.players)


def player_dim_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player history after three refreshes of the stored dimension."""
    return _read_player_history(_build_player_warehouse(spark, data_dir))


def player_jersey_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player history with jersey numbers, which each run overwrites on all versions (SCD type 1)."""
    return StoredStar(
        _build_player_warehouse(spark, data_dir)
    ).player_versions.selectExpr(
        "player_name",
        "version",
        "curr_team_name AS team_name",
        "curr_pos_name AS pos_name",
        "jersey_no",
    )


def player_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player fact table after three merges, with ids resolved to names."""
    return StoredStar(
        _build_player_warehouse(spark, data_dir, with_fact=True)
    ).player_fact.drop("is_current")


def match_fact_delta_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match fact table after three incremental loads."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_teams(warehouse, archive)
    for run_date, batch in replay.split_by_run_date(archive.match_results, RUN_DATES):
        with logged_run(warehouse, "match_delta_load", run_date) as run:
            delta, _ = steps.prepare_matches(warehouse, batch)
            run.count(
                "match_fact",
                rows_added=steps.append_matches(warehouse, delta),
                **delta.rejected,
            )
    return warehouse.read(model.MATCH_FACT).drop("loaded_on", "match_year")


def match_score_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match fact table, apply the score corrections that the load ignores, and return the restated matches."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_teams(warehouse, archive)
    delta, _ = steps.prepare_matches(warehouse, archive.match_results)
    steps.append_matches(warehouse, delta)
    restatement.restate_scores(warehouse, archive.match_results)
    return restatement.get_restated_matches(warehouse)


def _build_landing_table(
    spark: SparkSession, data_dir: str, feed: Feed, mode: LoadMode
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    for batch in replay.split_by_line_id(Archive(spark, data_dir).staged(feed)):
        land(warehouse, feed, batch, mode)
    return warehouse.read(model.LANDING[feed.name])


def _replay_landing_runs(
    warehouse: Warehouse, archive: Archive, *feeds: Feed, with_teams: bool = True
) -> Iterator[date]:
    """Load the feeds into the landing tables up to each run date, then yield that date."""
    setup_tasks = [partial(load_teams, warehouse, archive)] if with_teams else []
    feed_batches = [
        (feed, dict(replay.split_by_run_date(archive.staged(feed), RUN_DATES)))
        for feed in feeds
    ]
    for run_date in RUN_DATES:
        landing_tasks = [
            partial(land, warehouse, feed, batches[run_date])
            for feed, batches in feed_batches
        ]
        run_concurrently(warehouse.spark, *setup_tasks, *landing_tasks)
        setup_tasks = []
        yield run_date


def _build_player_warehouse(
    spark: SparkSession, data_dir: str, with_fact: bool = False
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    for run_date in _replay_landing_runs(
        warehouse, Archive(spark, data_dir), PLAYER_STATS
    ):
        snapshot, _ = steps.take_player_snapshot(
            warehouse, model.PLAYER_FACT if with_fact else model.PLAYER_DIM
        )
        steps.refresh_player_dim(warehouse, snapshot, run_date)
        if with_fact:
            steps.merge_player_fact(warehouse, snapshot, run_date)
    return warehouse


def _read_player_history(warehouse: Warehouse) -> DataFrame:
    tracked_cols = ("prev_team_id", "curr_team_id", "prev_pos_name", "curr_pos_name")
    return StoredStar(warehouse).player_versions.selectExpr(
        "player_id",
        "version",
        "player_name",
        *tracked_cols,
        "valid_from",
        "valid_to",
        "is_current",
    )
