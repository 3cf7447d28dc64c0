"""On-demand restatement of match scores, applying corrections that the append-only daily load ignores."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchmart.functions.football import outcome
from pitchmart.operators.merge import filter_partitions, filter_new_rows, update_matched
from pitchmart.plans.run_log import Run, logged_run
from pitchmart.plans.steps import read_team_lookup
from pitchmart.sources.scratch import materialize_with_metrics
from pitchmart.warehouse.matches import (
    MATCH_NATURAL_KEY,
    loadable_results,
    find_score_corrections,
    with_team_names,
)
from pitchmart.warehouse.model import ARCHIVE, MATCH_FACT, SCORE_RESTATEMENTS, TEAM_DIM
from pitchmart.warehouse.store import Warehouse


def restate_scores(warehouse: Warehouse, results: DataFrame | None = None) -> Run:
    """Update each loaded match to its latest reported score, keeping ids and rewriting only affected year partitions.

    ``results`` holds staged rows and defaults to the warehouse's archive. The landing table cannot be used: it stores
    each score only once, so it does not show when a correction is reverted.
    """
    results = warehouse.read(ARCHIVE["match_results"]) if results is None else results
    fact_table = warehouse.table(MATCH_FACT)
    audit_table = warehouse.table(SCORE_RESTATEMENTS)
    with logged_run(warehouse, "restate_scores") as run:
        existing = fact_table.read()
        corrections, metrics = materialize_with_metrics(
            find_score_corrections(
                loadable_results(results, read_team_lookup(warehouse)), existing
            ),
            matches="count(1)",
            years="collect_set(match_year)",
        )
        # Write the audit trail first: once the fact table is updated, a restart can no longer detect what changed.
        audit_table.append(
            filter_new_rows(corrections, audit_table.read(), ["match_id", "line_id"])
        )
        updates = corrections.selectExpr(
            "match_id",
            "new_home_goals AS home_goals",
            "new_away_goals AS away_goals",
            "score",
        )
        affected = filter_partitions(existing, "match_year", metrics["years"])
        fact_table.replace_partitions(update_matched(affected, updates, ["match_id"]))
        run.count("match_fact", rows_updated=metrics["matches"])
    return run


def get_restated_matches(warehouse: Warehouse) -> DataFrame:
    """Return all restatements to date, with team names and whether the match outcome changed."""
    restated = with_team_names(
        warehouse.read(SCORE_RESTATEMENTS), warehouse.read(TEAM_DIM)
    )
    old_score_cols = ("old_home_goals", "old_away_goals")
    new_score_cols = ("new_home_goals", "new_away_goals")
    score_changes = restated.selectExpr(
        *MATCH_NATURAL_KEY, *old_score_cols, *new_score_cols, "corrected_on"
    )
    return score_changes.withColumn(
        "outcome_changed", outcome(*old_score_cols) != outcome(*new_score_cols)
    )
