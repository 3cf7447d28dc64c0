"""Transform match results into match fact rows.

A match is identified by its date, home team and away team. The first record with a valid score is loaded; duplicates
and corrections are ignored unless the fact is explicitly restated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, when

from pitchmart.functions.football import is_score, parse_score
from pitchmart.operators.merge import build_key_prefilter, split_by_batch_keys
from pitchmart.operators.ordering import deduplicate_and_number, number_rows
from pitchmart.operators.picks import first_per_key, last_per_key, top_per_key
from pitchmart.sources.scratch import materialize_with_metrics

MATCH_KEY = ["date_id", "home_team_id", "away_team_id"]
MATCH_NATURAL_KEY = ["match_date", "home_team", "away_team"]
REPORT_COLUMNS = [
    *MATCH_KEY,
    "stadium_id",
    "home_goals",
    "away_goals",
    "score",
    "load_date",
    "line_id",
]
REJECT_REASONS = ("no_date", "unknown_home_team", "unknown_away_team", "bad_score")


def deduplicate_matches(results: DataFrame) -> DataFrame:
    """Return the first valid record per match, whether or not its teams are in the team dimension."""
    valid_df = results.dropna(subset=MATCH_NATURAL_KEY).filter(is_score("score"))
    return first_per_key(
        valid_df.withColumns(parse_score("score")).drop("score"), MATCH_NATURAL_KEY
    )


def screen_results(results: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Add dimension keys, parsed goals and a rejection ``reason`` (null if valid) to every result row."""
    reason = (
        when(expr("date_id IS NULL"), "no_date")
        .when(expr("home_team_id IS NULL"), "unknown_home_team")
        .when(expr("away_team_id IS NULL"), "unknown_away_team")
        .when(is_score("score"), None)
        .otherwise("bad_score")
    )
    return _with_keys(results, team_dim, "left").withColumn("reason", reason)


def validate_results(
    results: DataFrame, team_dim: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Return the valid result rows and the reject count per reason, running the team lookup only once."""
    metric_exprs = {
        reason: f"count_if(reason = '{reason}')" for reason in REJECT_REASONS
    }
    screened_df = (
        screen_results(results, team_dim)
        .select(*REPORT_COLUMNS, "reason")
        .drop(*parse_score("score"))
    )
    screened_df, reject_counts = materialize_with_metrics(
        screened_df, compression="zstd", **metric_exprs
    )
    return (
        screened_df.filter("reason IS NULL")
        .withColumns(parse_score("score"))
        .select(*REPORT_COLUMNS),
        reject_counts,
    )


def find_candidate_rejects(
    results: DataFrame, team_dim: DataFrame, row_count: int
) -> DataFrame:
    """Return a superset of the rows rejected with the given teams. ``row_count`` is an upper bound on the input size.

    The first scan finds the unknown team names, shuffling only the names; the second selects the rows.
    """
    names_df = results.selectExpr(
        "explode(array(home_team, away_team)) AS team_name"
    ).distinct()
    unknown_df, metrics = materialize_with_metrics(
        names_df.join(team_dim, "team_name", "left_anti"), names="count(1)"
    )
    is_invalid = expr("match_date IS NULL OR score IS NULL") | ~is_score("score")
    extra_filter = (
        build_key_prefilter(unknown_df.toDF("away_team"), ["away_team"]) | is_invalid
    )
    candidates_df, _ = split_by_batch_keys(
        results,
        unknown_df.toDF("home_team"),
        ["home_team"],
        row_count,
        metrics["names"],
        extra_filter,
    )
    return candidates_df


def loadable_results(results: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Return the rows that pass :func:`screen_results`, with the filters applied at the scan."""
    return _with_keys(
        results.filter("match_date IS NOT NULL").filter(is_score("score")),
        team_dim,
        "inner",
    )


def new_matches(
    loadable: DataFrame, match_fact: DataFrame, highest_id: int
) -> DataFrame:
    """Build fact rows for matches not yet loaded, assigning ids after ``highest_id`` in date and team order.

    A single shuffle drops duplicates and already loaded matches and sorts the rest. Goals are parsed from the score
    after the shuffle.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return top_per_key(
            df, MATCH_KEY, [desc("is_loaded"), "line_id"], 1, "_place"
        ).drop("_place")

    def exclude_loaded(df: DataFrame) -> DataFrame:
        return df.filter("is_loaded IS NULL").drop("is_loaded", "line_id")

    goal_columns = parse_score("score")
    loaded_df = match_fact.selectExpr(*MATCH_KEY, "true AS is_loaded")
    combined_df = (
        loadable.selectExpr(*REPORT_COLUMNS)
        .drop(*goal_columns)
        .unionByName(loaded_df, allowMissingColumns=True)
    )
    return _to_fact_rows(
        deduplicate_and_number(
            combined_df,
            MATCH_KEY,
            deduplicate,
            exclude_loaded,
            "match_id",
            after=highest_id,
        ).withColumns(goal_columns)
    )


def build_match_history(loadable: DataFrame) -> DataFrame:
    """Backfill the match fact in one pass, with the same rows and ids that daily incremental loads would produce."""
    earliest_df = first_per_key(
        loadable.selectExpr(*REPORT_COLUMNS), MATCH_KEY, ["load_date", "line_id"]
    )
    return _to_fact_rows(
        number_rows(earliest_df.drop("line_id"), ["load_date", *MATCH_KEY], "match_id")
    )


def find_score_corrections(loadable: DataFrame, match_fact: DataFrame) -> DataFrame:
    """Return loaded matches whose latest reported goals differ from the fact, with the old and new values."""
    latest_df = last_per_key(
        loadable.selectExpr(*REPORT_COLUMNS), MATCH_KEY
    ).selectExpr(
        *MATCH_KEY,
        "home_goals AS new_home_goals",
        "away_goals AS new_away_goals",
        "score",
        "line_id",
        "load_date AS corrected_on",
    )
    loaded_df = match_fact.selectExpr(
        "match_id",
        "match_year",
        *MATCH_KEY,
        "home_goals AS old_home_goals",
        "away_goals AS old_away_goals",
    )
    return loaded_df.join(latest_df, MATCH_KEY).filter(
        "old_home_goals != new_home_goals OR old_away_goals != new_away_goals"
    )


def with_team_names(df: DataFrame, team_dim: DataFrame) -> DataFrame:
    """Add the ``MATCH_NATURAL_KEY`` columns to rows keyed by ``MATCH_KEY``."""
    for role in ("home_team", "away_team"):
        df = df.join(
            team_dim.selectExpr(f"team_id AS {role}_id", f"team_name AS {role}"),
            f"{role}_id",
        )
    return df.selectExpr("*", "date_id AS match_date")


def sides(
    matches: DataFrame,
    home_col: str = "home_team",
    away_col: str = "away_team",
    team: str = "team_name",
) -> DataFrame:
    """Unpivot each match into a row per team, adding the team, ``opponent``, ``at_home``, ``scored``, ``conceded``."""
    return matches.selectExpr("*", "explode(array(true, false)) AS at_home").selectExpr(
        "*",
        f"if(at_home, {home_col}, {away_col}) AS {team}",
        f"if(at_home, {away_col}, {home_col}) AS opponent",
        "if(at_home, home_goals, away_goals) AS scored",
        "if(at_home, away_goals, home_goals) AS conceded",
    )


def unpivot_match_fact(match_fact: DataFrame) -> DataFrame:
    """Apply :func:`sides` to the match fact, identifying each team by ``team_id``."""
    return sides(match_fact, "home_team_id", "away_team_id", "team_id")


def _with_keys(results: DataFrame, team_dim: DataFrame, how: str) -> DataFrame:
    """Join the team dimension for the home and away teams, and add the date key and parsed goals.

    The dimension grows with the data, so there is no broadcast hint: Spark broadcasts it while it is small, and
    otherwise splits skewed partitions at run time.
    """
    home_df = team_dim.selectExpr(
        "team_name AS home_team", "team_id AS home_team_id", "stadium_id"
    )
    away_df = team_dim.selectExpr("team_name AS away_team", "team_id AS away_team_id")
    joined_df = results.join(home_df, "home_team", how).join(away_df, "away_team", how)
    return joined_df.withColumns(
        {"date_id": expr("match_date"), **parse_score("score")}
    )


def _to_fact_rows(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("load_date", "loaded_on").selectExpr(
        "*", "year(date_id) AS match_year"
    )
