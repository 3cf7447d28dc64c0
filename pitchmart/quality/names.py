"""Reports that find likely misspellings. Names are compared byte by byte, so a misspelt team is a different team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.operators.constraints import find_orphan_keys
from pitchmart.operators.picks import first_per_key
from pitchmart.operators.similarity import find_similar_pairs
from pitchmart.sources.scratch import materialize
from pitchmart.warehouse.matches import MATCH_KEY, loadable_results


def name_collation_conflicts(
    match_results: DataFrame, player_stats: DataFrame, standings: DataFrame
) -> DataFrame:
    """Return names that collide when case and trailing spaces are ignored, with their most frequent spelling."""
    occurrences = (
        match_results.selectExpr(
            "'team' AS name_kind", "explode(array(home_team, away_team)) AS name"
        )
        .union(
            player_stats.selectExpr(
                "stack(3, 'team', team, 'player', player, 'position', pos_name)"
            )
        )
        .union(standings.selectExpr("'team'", "team"))
    )
    return (
        occurrences.filter("name IS NOT NULL")
        .groupBy("name_kind", "name")
        .agg(expr("count(1) AS uses"))
        .groupBy(expr("lower(rtrim(name)) AS folded_name"), "name_kind")
        .agg(
            expr("count(1) AS spellings"),
            expr("sum(uses) AS occurrences"),
            expr("min(struct(-uses, name)).name AS usual_spelling"),
        )
        .filter("spellings > 1")
        .selectExpr(
            "name_kind", "folded_name", "spellings", "occurrences", "usual_spelling"
        )
    )


def unknown_team_suggestions(
    match_results: DataFrame, team_dim: DataFrame
) -> DataFrame:
    """Suggest the nearest team within edit distance 2 for each unknown match feed name, ignoring case and padding."""
    known = materialize(
        team_dim.selectExpr("team_name", "lower(trim(team_name)) AS candidate")
    )
    names = match_results.selectExpr("explode(array(home_team, away_team)) AS name")
    unknown = materialize(
        find_orphan_keys(names, "name", known, "team_name").selectExpr(
            "orphan_value AS unknown_name",
            "row_count AS occurrences",
            "lower(trim(orphan_value)) AS probe",
        )
    )
    candidates = known.groupBy("candidate").agg(
        expr("min(team_name) AS suggested_team")
    )

    # Names that differ only in case or padding match exactly once normalized, so they skip fuzzy matching.
    exact_matches = candidates.selectExpr(
        "candidate AS probe", "suggested_team", "0 AS distance"
    )
    unmatched = (
        unknown.selectExpr("probe").distinct().join(exact_matches, "probe", "left_anti")
    )
    fuzzy_matches = (
        find_similar_pairs(unmatched, candidates)
        .join(candidates, "candidate")
        .groupBy("probe")
        .agg(expr("min(struct(distance, suggested_team)) AS best"))
        .selectExpr("probe", "best.*")
    )
    return unknown.join(exact_matches.unionByName(fuzzy_matches), "probe", "left").drop(
        "probe"
    )


def recoverable_matches(
    match_results: DataFrame, team_dim: DataFrame, suggestions: DataFrame
) -> DataFrame:
    """Return the additional matches that would load if each ``unknown_name`` were mapped to its ``suggested_team``.

    Matches also reported under the correct names are excluded. Each row shows the first report with its raw team
    names, so a reviewer can approve the suggestions that matter.
    """
    team_dim = materialize(team_dim)
    aliases = suggestions.join(team_dim, expr("suggested_team = team_name"))
    team_lookup = materialize(
        team_dim.selectExpr("team_name", "team_id", "stadium_id").union(
            aliases.selectExpr("unknown_name", "team_id", "stadium_id")
        )
    )
    results = loadable_results(match_results, team_lookup).selectExpr(
        *MATCH_KEY,
        "line_id",
        "home_team AS sent_home_team",
        "away_team AS sent_away_team",
        "home_goals",
        "away_goals",
    )
    loaded_keys = loadable_results(match_results, team_dim).selectExpr(*MATCH_KEY)
    recoverable = first_per_key(results, MATCH_KEY).join(
        loaded_keys.distinct(), MATCH_KEY, "left_anti"
    )
    for role in ("home_team", "away_team"):
        recoverable = recoverable.join(
            team_dim.selectExpr(f"team_id AS {role}_id", f"team_name AS {role}"),
            f"{role}_id",
        )
    return recoverable.selectExpr(
        "date_id AS match_date",
        "home_team",
        "away_team",
        *results.columns[len(MATCH_KEY) :],
    )
