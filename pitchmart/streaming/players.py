"""Stream staged player statistics. Only the players present in a batch are recomputed.

The stored result is independent of file arrival order and micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from pitchmart.operators.merge import union_all, upsert
from pitchmart.plans.landing import archive_and_land
from pitchmart.session import run_concurrently
from pitchmart.sources.feeds import PLAYER_STATS
from pitchmart.sources.scratch import materialize_with_metrics
from pitchmart.sources.tables import slots_sql
from pitchmart.streaming.inbox import Inbox
from pitchmart.warehouse import players
from pitchmart.warehouse.model import (
    ARCHIVE,
    LANDING,
    PLAYER_CHANGES,
    PLAYER_TOTALS,
    TEAM_DIM,
)
from pitchmart.warehouse.store import Warehouse


def start_player_totals_stream(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Start a stream that maintains each player's totals and ratios."""
    return inbox.follow_parquet(
        warehouse, "player_totals", PLAYER_STATS.columns, update_player_totals
    )


def update_player_totals(warehouse: Warehouse, batch: DataFrame) -> None:
    """Land a batch, recompute its players' totals from the landing table and upsert them."""
    (batch_players, metrics), _ = run_concurrently(
        warehouse.spark,
        lambda: _get_batch_players(batch),
        lambda: archive_and_land(warehouse, PLAYER_STATS, batch),
    )
    landed = _filter_by_players(
        batch_players,
        warehouse.table(LANDING[PLAYER_STATS.name]).read(slots=metrics["slots"]),
    )
    table = warehouse.table(PLAYER_TOTALS)
    totals = players.player_totals(landed)
    partition_sql = table.part_sql(batch_players.count())
    table.rewrite(
        metrics["slots"],
        lambda existing: upsert(existing, totals, ["player_name"], partition_sql),
        in_parts=True,
    )


def start_player_changes_stream(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Start a stream that records new players, transfers and position changes, each dated by its load date."""
    return inbox.follow_parquet(
        warehouse, "player_changes", PLAYER_STATS.columns, report_player_changes
    )


def report_player_changes(warehouse: Warehouse, batch: DataFrame) -> None:
    """Detect and store player changes as of each load date in a batch, then archive and land the batch.

    Changes for new dates are appended. If rows arrive for an already processed date, the changes of the batch's
    players are recomputed and replaced from that date onwards, so replaying a batch creates no duplicates.
    """
    table = warehouse.table(PLAYER_CHANGES)
    version = table.version()
    last_processed_day = version.notes.get("last_day", "")
    batch_players, metrics = _get_batch_players(batch)
    if first_day := metrics["first_day"]:
        sources = [
            warehouse.table(LANDING[PLAYER_STATS.name]).read(slots=metrics["slots"])
        ]
        if first_day < last_processed_day:
            # Landing holds only the latest rows, so a player's state as of a past date needs the archive.
            sources.append(warehouse.read(ARCHIVE[PLAYER_STATS.name]))
        history = union_all(
            [
                batch,
                *[
                    _filter_by_players(batch_players, df).select(*batch.columns)
                    for df in sources
                ],
            ]
        )
        existing = table.read(version).join(batch_players, "player_name", "left_semi")
        changes = _detect_changes_since(first_day, history, existing, warehouse)
        last_day = max(metrics["last_day"], last_processed_day)
        if first_day > last_processed_day:
            table.append(changes, last_day=last_day)
        else:
            unaffected = (
                table.read(version)
                .filter(f"changed_on >= '{first_day}'")
                .join(batch_players, "player_name", "left_anti")
            )
            days = [day for day in version.partitions if day >= first_day]
            table.replace_partitions(
                unaffected.unionByName(changes), emptied=days, last_day=last_day
            )
    archive_and_land(warehouse, PLAYER_STATS, batch)


def _detect_changes_since(
    first_day: str, rows: DataFrame, existing: DataFrame, warehouse: Warehouse
) -> DataFrame:
    history = players.build_profile_history(rows)
    profiles = players.filter_qualifying_profiles(
        history.filter(f"run_date >= '{first_day}'"), warehouse.read(TEAM_DIM)
    )
    prior_changes = existing.filter(f"changed_on < '{first_day}'")
    prior_profiles = prior_changes.selectExpr(
        "player_name", "changed_on AS run_date", "team_name", "pos_name"
    )
    versions = players.build_named_versions(
        prior_profiles.union(profiles.selectExpr(*prior_profiles.columns))
    )
    column_mapping = {
        "valid_from": "changed_on",
        "curr_team_name": "team_name",
        "curr_pos_name": "pos_name",
    }
    changes = versions.filter(f"valid_from >= '{first_day}'").withColumnsRenamed(
        column_mapping
    )
    return changes.select(*PLAYER_CHANGES.columns).hint("rebalance", "changed_on")


def _get_batch_players(batch: DataFrame) -> tuple[DataFrame, dict]:
    """Return a batch's distinct players, plus metrics with their hash slots and first and last load date."""
    date_bounds = [
        expr("min(load_date) AS first_day"),
        expr("max(load_date) AS last_day"),
    ]
    return materialize_with_metrics(
        batch.filter("player IS NOT NULL")
        .groupBy(expr("player AS player_name"))
        .agg(*date_bounds),
        slots=slots_sql("player_name"),
        first_day="string(min(first_day))",
        last_day="string(max(last_day))",
    )


def _filter_by_players(batch_players: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(batch_players, expr("player = player_name"), "left_semi")
