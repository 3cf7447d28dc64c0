"""Stream staged match results. Files must arrive in ``line_id`` order, as deduplication keeps a match's first row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from pitchmart.operators.merge import (
    filter_partitions,
    split_by_batch_keys,
    filter_by_dates,
)
from pitchmart.plans.landing import keep_lines, land
from pitchmart.plans.refresh import refresh_matches
from pitchmart.session import run_concurrently
from pitchmart.sources.feeds import MATCH_RESULTS
from pitchmart.sources.scratch import materialize_with_metrics
from pitchmart.sources.tables import Table
from pitchmart.streaming.inbox import Inbox
from pitchmart.warehouse.matches import MATCH_NATURAL_KEY, deduplicate_matches, sides
from pitchmart.warehouse.model import COUNTED_MATCHES, MONTHLY_GOALS
from pitchmart.warehouse.store import Warehouse

MONTHLY_MEASURES = {
    "matches": "count(1)",
    "goals_for": "sum(scored)",
    "goals_against": "sum(conceded)",
}


def start_match_stream(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Load each new file into landing, the date dimension and the match fact. The teams must be loaded already."""
    return inbox.follow_parquet(
        warehouse, "match_ingest", MATCH_RESULTS.columns, ingest_matches
    )


def ingest_matches(warehouse: Warehouse, batch: DataFrame) -> None:
    """Archive and land a batch, then incrementally load the fact table with all rows landed since its bookmark."""

    def land_and_refresh() -> None:
        land(warehouse, MATCH_RESULTS, batch)
        refresh_matches(warehouse)

    run_concurrently(
        warehouse.spark,
        land_and_refresh,
        lambda: keep_lines(warehouse, MATCH_RESULTS, batch),
    )


def start_monthly_goals_stream(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Start a stream that maintains monthly goal totals per team, updating past months for late-arriving results."""
    return inbox.follow_parquet(
        warehouse, "monthly_goals", MATCH_RESULTS.columns, update_monthly_goals
    )


def update_monthly_goals(warehouse: Warehouse, batch: DataFrame) -> None:
    """Record a batch's new matches, then add them to the monthly totals, overwriting only the affected partitions.

    The totals store a bookmark into the counted matches table, so each match is added exactly once even if the job
    fails between the two writes.
    """
    counted_matches = warehouse.table(COUNTED_MATCHES)
    _append_new_matches(counted_matches, batch)
    _update_monthly_totals(warehouse.table(MONTHLY_GOALS), counted_matches)


def _append_new_matches(counted_matches: Table, batch: DataFrame) -> None:
    version = counted_matches.version()
    incoming, metrics = materialize_with_metrics(
        deduplicate_matches(batch).selectExpr(
            "*", f"{version.number + 1} AS batch_no", "year(match_date) AS match_year"
        ),
        matches="count(1)",
        days="collect_set(string(match_date))",
    )
    existing = filter_by_dates(
        counted_matches.read(version), "match_date", "match_year", metrics["days"]
    )
    existing, _ = split_by_batch_keys(
        existing, incoming, MATCH_NATURAL_KEY, version.rows, metrics["matches"]
    )
    counted_matches.append(incoming.join(existing, MATCH_NATURAL_KEY, "left_anti"))


def _update_monthly_totals(totals: Table, counted_matches: Table) -> None:
    latest = counted_matches.version()
    bookmark = totals.version().notes.get("added_through", 0)
    increments, metrics = materialize_with_metrics(
        sides(
            counted_matches.read(latest, since=bookmark).filter(
                f"batch_no > {bookmark}"
            )
        )
        .groupBy("team_name", expr("trunc(match_date, 'month') AS month_start"))
        .agg(*[expr(f"{sql} AS {name}") for name, sql in MONTHLY_MEASURES.items()]),
        months="collect_set(string(month_start))",
    )
    updated_totals = (
        filter_partitions(totals.read(), "month_start", metrics["months"])
        .unionByName(increments)
        .groupBy("team_name", "month_start")
        .agg(*[expr(f"sum({name}) AS {name}") for name in MONTHLY_MEASURES])
    )
    totals.replace_partitions(
        updated_totals.hint("rebalance", "month_start"), added_through=latest.number
    )
