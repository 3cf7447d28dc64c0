"""Reusable job steps. Each reads the stored state, writes one table and returns the number of rows added."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame

from pitchmart.operators.merge import get_candidate_keys_by_day, upsert
from pitchmart.session import run_concurrently
from pitchmart.sources.scratch import materialize, materialize_with_metrics
from pitchmart.sources.tables import NUM_SLOTS, Slots, Table, TableSpec, slots_sql
from pitchmart.warehouse import dimensions, matches, players
from pitchmart.warehouse.model import (
    DATE_DIM,
    LANDING,
    MATCH_FACT,
    PLAYER_DIM,
    PLAYER_FACT,
    POS_DIM,
    STADIUM_DIM,
    TEAM_ALIASES,
    TEAM_DIM,
)
from pitchmart.warehouse.store import Warehouse


def get_current_bookmark(warehouse: Warehouse, feed_name: str) -> dict[str, int]:
    """Return the current state of a fact table's sources. It is stored with the fact to drive incremental loads."""
    return {
        "landing_version": warehouse.table(LANDING[feed_name]).version().number,
        "teams": warehouse.table(TEAM_DIM).version().rows,
        "aliases": warehouse.table(TEAM_ALIASES).version().rows,
    }


def get_processed_landing_version(
    warehouse: Warehouse, target: TableSpec, bookmark: dict[str, int]
) -> int:
    """Return the last landing version ``target`` processed, or 0 if new teams or aliases require reprocessing."""
    saved_bookmark = warehouse.table(target).version().notes
    lookup_unchanged = all(
        saved_bookmark.get(name, 0) == bookmark[name] for name in ("teams", "aliases")
    )
    return saved_bookmark.get("landing_version", 0) if lookup_unchanged else 0


def read_team_lookup(warehouse: Warehouse) -> DataFrame:
    """Return the team lookup table: the team dimension plus any approved aliases."""
    teams = warehouse.read(TEAM_DIM)
    aliases = warehouse.table(TEAM_ALIASES)
    return (
        materialize(dimensions.build_team_lookup(teams, aliases.read()))
        if aliases.version().rows
        else teams
    )


def get_first_standings(warehouse: Warehouse) -> DataFrame:
    """Return each landed team with the position and line id of its first row, ignoring later updates."""
    return warehouse.read(LANDING["standings"]).selectExpr(
        "team", "first_pos AS pos", "first_line_id AS line_id"
    )


def extend_stadium_dim(warehouse: Warehouse, stadiums: DataFrame) -> int:
    """Append stadiums whose id is not yet in the dimension."""
    table = warehouse.table(STADIUM_DIM)
    return table.append(stadiums.join(table.read(), "stadium_id", "left_anti"))


def extend_team_dim(warehouse: Warehouse, standings: DataFrame) -> int:
    """Append teams whose name and id are both new, so existing team ids never change."""
    table = warehouse.table(TEAM_DIM)
    stored = table.read()
    teams = dimensions.build_team_dim(standings, warehouse.read(STADIUM_DIM))
    return table.append(
        teams.join(stored, "team_id", "left_anti").join(
            stored, "team_name", "left_anti"
        )
    )


def extend_date_dim(warehouse: Warehouse, results: DataFrame) -> int:
    """Append match dates that are not yet in the dimension."""
    table = warehouse.table(DATE_DIM)
    return table.append(
        dimensions.build_date_dim(results).join(table.read(), "date_id", "left_anti")
    )


def extend_pos_dim(warehouse: Warehouse, landed_players: DataFrame) -> int:
    """Append playing positions that are not yet in the dimension."""
    table = warehouse.table(POS_DIM)
    version = table.version()
    return table.append(
        dimensions.get_new_positions(
            landed_players, table.read(version), version.highest
        )
    )


@dataclass
class PlayerSnapshot:
    """Qualifying players with team and position ids, the hash slots of their names, and the bookmark to commit.

    ``lapsed`` holds the names that received new rows but do not qualify. It is None for a full snapshot of landing.
    """

    rows: DataFrame
    row_count: int
    slots: Slots
    bookmark: dict[str, int]
    lapsed: DataFrame | None


def take_player_snapshot(
    warehouse: Warehouse, target: TableSpec = PLAYER_FACT
) -> tuple[PlayerSnapshot, int]:
    """Return a snapshot of players with rows landed since ``target``'s bookmark, and the number of positions added."""
    landing = warehouse.table(LANDING["player_stats"])
    bookmark = get_current_bookmark(warehouse, "player_stats")
    version = landing.version(bookmark["landing_version"])
    if since_version := get_processed_landing_version(warehouse, target, bookmark):
        changed = landing.read(version, since_version).filter(
            f"landed_in > {since_version}"
        )
        bucket_rows = landing.read(
            version, slots=landing.slots_written(version, since_version)
        )
        landed = bucket_rows.join(
            changed.select("player").distinct(), "player", "left_semi"
        )
    else:
        changed = landed = landing.read(version)
    (snapshot, metrics), positions_added = run_concurrently(
        warehouse.spark,
        lambda: materialize_with_metrics(
            players.filter_qualifying_profiles(
                players.build_profiles(landed), read_team_lookup(warehouse)
            ),
            slots=slots_sql("player_name"),
            row_count="count(1)",
        ),
        lambda: extend_pos_dim(warehouse, changed),
    )
    slots = metrics["slots"] if len(metrics["slots"]) < NUM_SLOTS // 2 else None
    changed_names = changed.selectExpr("player AS player_name").distinct()
    lapsed = (
        changed_names.join(snapshot, "player_name", "left_anti")
        if since_version
        else None
    )
    rows = snapshot.join(warehouse.read(POS_DIM), "pos_name")
    return (
        PlayerSnapshot(rows, metrics["row_count"], slots, bookmark, lapsed),
        positions_added,
    )


def get_last_refresh_date(warehouse: Warehouse) -> date:
    """Return the date of the player dimension's latest refresh."""
    as_of = warehouse.table(PLAYER_DIM).version().notes.get("as_of")
    return date.fromisoformat(as_of) if as_of else date.min


def check_run_date(warehouse: Warehouse, run_date: date) -> None:
    """Raise if ``run_date`` precedes the last refresh, since SCD versions would then end before they start."""
    if run_date < (last_refresh_date := get_last_refresh_date(warehouse)):
        raise ValueError(
            f"The player history already reaches {last_refresh_date}, which is after {run_date}"
        )


def roll_back_lapsed_players(
    warehouse: Warehouse, snapshot: PlayerSnapshot, run_date: date
) -> dict[str, int]:
    """Roll back same-day writes for players who no longer qualify and return the number of rows removed per table.

    The fact table is rolled back first so that it never references a deleted dimension row.
    """
    dimension = warehouse.table(PLAYER_DIM)
    removed_counts = {}
    if (
        snapshot.lapsed is None
        or _get_start_of_day_version(dimension, run_date) == dimension.version().number
    ):
        return removed_counts
    if _is_only_refresh_of_day(dimension, snapshot, run_date):
        return removed_counts
    lapsed_names, metrics = materialize_with_metrics(
        snapshot.lapsed, slots=slots_sql("player_name")
    )
    members, slots = materialize_with_metrics(
        dimension.read(slots=metrics["slots"])
        .filter("is_current")
        .join(lapsed_names, "player_name", "left_semi"),
        **{spec.name: slots_sql(spec.bucket_by) for spec in (PLAYER_FACT, PLAYER_DIM)},
    )
    for table in (warehouse.table(PLAYER_FACT), dimension):
        if affected_slots := slots[table.spec.name]:
            removed_counts[table.spec.name] = -table.rewrite(
                affected_slots,
                partial(
                    _restore_start_of_day_rows, table, affected_slots, members, run_date
                ),
            )
    return removed_counts


def refresh_player_dim(
    warehouse: Warehouse, snapshot: PlayerSnapshot, run_date: date
) -> int:
    """Insert new players, version team and position changes (SCD Type 2), and overwrite jersey numbers (Type 1)."""
    check_run_date(warehouse, run_date)
    table = warehouse.table(PLAYER_DIM)
    if _is_only_refresh_of_day(table, snapshot, run_date):
        return 0
    start_of_day_version = _get_start_of_day_version(table, run_date)
    partition_expr = table.part_sql(snapshot.row_count)

    def apply_scd(stored: DataFrame) -> DataFrame:
        return players.PLAYER_SCD.apply(
            stored, snapshot.rows, run_date, table.version().highest, partition_expr
        )

    metadata = {
        "as_of": run_date.isoformat(),
        "morning": start_of_day_version,
        **snapshot.bookmark,
    }
    return table.rewrite(snapshot.slots, apply_scd, in_parts=True, **metadata)


def merge_player_fact(
    warehouse: Warehouse, snapshot: PlayerSnapshot, run_date: date
) -> int:
    """Upsert each player's totals under their current team and position, preserving historical rows.

    A same-day rerun first restores its players' start-of-day rows, so a partial delivery leaves no stale rows.
    """
    table, slots = warehouse.table(PLAYER_FACT), None
    start_of_day_version = _get_start_of_day_version(table, run_date)
    updates = players.player_fact_rows(
        snapshot.rows, warehouse.table(PLAYER_DIM).read(slots=snapshot.slots)
    )
    if snapshot.slots is not None:
        updates, metrics = materialize_with_metrics(
            updates, slots=slots_sql("player_id")
        )
        slots = metrics["slots"]
    partition_expr = table.part_sql(snapshot.row_count)

    def merge(stored: DataFrame) -> DataFrame:
        return upsert(
            _restore_start_of_day_rows(table, slots, updates, run_date, stored),
            updates,
            PLAYER_FACT.key,
            partition_expr,
        )

    return table.rewrite(
        slots,
        merge,
        in_parts=True,
        as_of=run_date.isoformat(),
        morning=start_of_day_version,
        **snapshot.bookmark,
    )


def _get_start_of_day_version(table: Table, run_date: date) -> int:
    """Return a player table's version number from before the first refresh on ``run_date``."""
    version = table.version()
    recorded_version = (
        version.notes.get("morning")
        if version.notes.get("as_of") == run_date.isoformat()
        else None
    )
    return version.number if recorded_version is None else recorded_version


def _is_only_refresh_of_day(
    dimension: Table, snapshot: PlayerSnapshot, run_date: date
) -> bool:
    """Return whether the dimension was written exactly once on ``run_date``, with the same bookmark as the snapshot.

    This happens on a restart. The dimension then has every player in the snapshot and no writes for lapsed players.
    """
    version = dimension.version()
    return (
        _get_start_of_day_version(dimension, run_date) == version.number - 1
        and snapshot.bookmark.items() <= version.notes.items()
    )


def _restore_start_of_day_rows(
    table: Table, slots: Slots, members: DataFrame, run_date: date, stored: DataFrame
) -> DataFrame:
    """Return ``stored`` with the rows for ``members`` reverted to their start-of-day state."""
    start_of_day_version = _get_start_of_day_version(table, run_date)
    key = table.spec.bucket_by
    if start_of_day_version == table.version().number:
        return stored
    restored = table.read(table.version(start_of_day_version), slots=slots).join(
        members, key, "left_semi"
    )
    return stored.join(members, key, "left_anti").unionByName(restored)


@dataclass
class MatchDelta:
    """New matches to append, rejected row counts by reason, and the bookmark to commit with them."""

    find_new: Callable[[], DataFrame]
    rejected: dict[str, int]
    bookmark: dict[str, int] = field(default_factory=dict)

    @cached_property
    def rows(self) -> DataFrame:
        """New matches with ids assigned. Computed lazily, so a run that stops before the fact load skips the work."""
        return self.find_new()


def prepare_matches(warehouse: Warehouse, results: DataFrame) -> tuple[MatchDelta, int]:
    """Return the matches in ``results`` that are not yet in the fact table, and the number of dates added."""
    table = warehouse.table(MATCH_FACT)
    teams = read_team_lookup(warehouse)
    version = table.version()
    (valid_results, rejected_counts), dates_added = run_concurrently(
        warehouse.spark,
        lambda: matches.validate_results(results, teams),
        lambda: extend_date_dim(warehouse, results),
    )

    def find_new_matches() -> DataFrame:
        existing = table.read(version)
        if version.rows:
            existing = get_candidate_keys_by_day(
                existing, valid_results, matches.MATCH_KEY, "date_id", "match_year"
            )
        return matches.new_matches(valid_results, existing, version.highest)

    return MatchDelta(find_new_matches, rejected_counts), dates_added


def prepare_landed_matches(warehouse: Warehouse) -> tuple[MatchDelta, int]:
    """Run :func:`prepare_matches` on rows landed since the fact's bookmark, so cost scales with the new data.

    If teams or aliases were added, older rows rejected against the previous team dimension are retried as well.
    """
    landing = warehouse.table(LANDING["match_results"])
    saved_bookmark = warehouse.table(MATCH_FACT).version().notes
    bookmark = get_current_bookmark(warehouse, "match_results")
    since_version = saved_bookmark.get("landing_version", 0)
    version = landing.version(bookmark["landing_version"])
    results = landing.read(version, since_version)
    if since_version and not get_processed_landing_version(
        warehouse, MATCH_FACT, bookmark
    ):
        processed_version = landing.version(since_version)
        teams = _read_team_dim_at_count(warehouse, saved_bookmark.get("teams", 0))
        processed_rows = landing.read(
            replace(
                version,
                folders=sorted({*version.folders} & {*processed_version.folders}),
            )
        )
        results = results.union(
            materialize(
                matches.find_candidate_rejects(
                    processed_rows, teams, processed_version.rows
                )
            )
        )
    delta, dates_added = prepare_matches(warehouse, results)
    delta.bookmark = bookmark
    return delta, dates_added


def _read_team_dim_at_count(warehouse: Warehouse, row_count: int) -> DataFrame:
    """Read the append-only team dimension as of the version that had ``row_count`` rows."""
    table = warehouse.table(TEAM_DIM)
    versions = map(table.version, range(table.version().number, -1, -1))
    return table.read(
        next(version for version in versions if version.rows <= row_count)
    )


def append_matches(warehouse: Warehouse, delta: MatchDelta) -> int:
    """Append the prepared matches and save their bookmark in a single commit."""
    return warehouse.table(MATCH_FACT).append(delta.rows, **delta.bookmark)
