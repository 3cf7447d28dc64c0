"""Dashboard aggregations: the cube, the date hierarchy rollup and measures for saved slicer selections."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct, when

from pitchmart.analytics.players import scoring_order
from pitchmart.operators.gathering import transform_by_key
from pitchmart.operators.picks import top_per_key
from pitchmart.sources.scratch import materialize
from pitchmart.warehouse.matches import unpivot_match_fact
from pitchmart.warehouse.model import DASHBOARD_CUBE
from pitchmart.warehouse.store import Warehouse

# These measures are additive, so they can be pre-aggregated at a fine grain and rolled up.
MATCH_MEASURES = {
    "matches": "count(1)",
    "home_goals": "sum(home_goals)",
    "away_goals": "sum(away_goals)",
    "home_wins": "count_if(home_goals > away_goals)",
    "draws": "count_if(home_goals = away_goals)",
    "away_wins": "count_if(home_goals < away_goals)",
}


def dashboard_cube(
    match_fact: DataFrame, team_dim: DataFrame, stadium_dim: DataFrame
) -> DataFrame:
    """Build a cube of home and away goals by team, stadium and month.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for team, 2 for stadium and 1 for month.
    """
    dim_cols = ["stadium_name", "month_start"]
    measure_cols = ["sides", "home_goals", "away_goals"]
    score_cols = ["home_team_id", "away_team_id", "home_goals", "away_goals"]
    matches = match_fact.selectExpr(
        *score_cols, "stadium_id", "trunc(date_id, 'month') AS month_start"
    )
    team_matches = unpivot_match_fact(
        materialize(
            matches.join(stadium_dim, "stadium_id").select(*score_cols, *dim_cols)
        )
    )
    agg_exprs = {
        "sides": "count(1)",
        "home_goals": "sum(if(at_home, scored, 0))",
        "away_goals": "sum(if(at_home, 0, scored))",
        "hosted": "count_if(at_home)",
        "visitors_goals": "sum(if(at_home, conceded, 0))",
    }

    def aggregate_team_levels(df: DataFrame) -> DataFrame:
        # Unlike cube(), exploding the grouping levels preserves the partitioning by team.
        levels = df.join(team_dim, "team_id").selectExpr(
            "*", "explode(array(0, 1, 2, 3)) AS rolled_up"
        )
        dim_exprs = [
            "if(rolled_up < 2, stadium_name, NULL)",
            "if(rolled_up % 2 = 0, month_start, NULL)",
        ]
        return (
            levels.withColumns(dict(zip(dim_cols, map(expr, dim_exprs))))
            .groupBy("team_id", "team_name", "rolled_up", *dim_cols)
            .agg(*[expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()])
            .drop("team_id")
        )

    by_team = materialize(
        transform_by_key(team_matches, "team_id", aggregate_team_levels)
    )
    # Each match has exactly one home team, so totals across teams can be derived from the home aggregates.
    all_teams = (
        by_team.filter("hosted > 0")
        .groupBy(expr("rolled_up + 4 AS rolled_up"), *dim_cols)
        .agg(
            expr("2 * sum(hosted) AS sides"),
            *_sum_columns(["home_goals"]),
            expr("sum(visitors_goals) AS away_goals"),
        )
    )
    cube = by_team.unionByName(all_teams, allowMissingColumns=True)
    return cube.selectExpr("rolled_up", "team_name", *dim_cols, *measure_cols)


def refresh_dashboard(
    warehouse: Warehouse,
    match_fact: DataFrame,
    team_dim: DataFrame,
    stadium_dim: DataFrame,
) -> None:
    """Replace the stored cube. Readers see the previous version until the write completes."""
    warehouse.table(DASHBOARD_CUBE).replace(
        dashboard_cube(match_fact, team_dim, stadium_dim)
    )


def goals_calendar_rollup(match_fact: DataFrame) -> DataFrame:
    """Roll up matches, goals and outcomes by day, month and year, with a grand total."""
    return (
        match_fact.groupBy("date_id")
        .agg(*_measure_columns())
        .selectExpr(
            "*",
            "year(date_id) AS year",
            "month(date_id) AS month",
            "day(date_id) AS day",
        )
        .rollup(*map(col, ["year", "month", "day"]))
        .agg(*_sum_columns(MATCH_MEASURES))
        .selectExpr(
            "nvl2(day, 'day', nvl2(month, 'month', nvl2(year, 'year', 'all'))) AS grain",
            "year",
            "month",
            "day",
            "matches",
            "home_goals + away_goals AS goals",
            "home_wins",
            "draws",
            "away_wins",
        )
    )


def slice_matches(
    match_fact: DataFrame,
    team_dim: DataFrame,
    stadium_dim: DataFrame,
    teams: Sequence[str] = (),
    stadiums: Sequence[str] = (),
) -> DataFrame:
    """Filter the match fact by team and stadium, for use as input to any report. An empty list applies no filter."""

    def lookup_ids(
        dimension: DataFrame, dim_name: str, names: Sequence[str]
    ) -> DataFrame:
        return dimension.filter(col(f"{dim_name}_name").isin(*names)).selectExpr(
            f"{dim_name}_id AS chosen_id"
        )

    if teams:
        team_ids = lookup_ids(team_dim, "team", teams)
        match_fact = match_fact.filter(
            col("home_team_id").isin(team_ids) | col("away_team_id").isin(team_ids)
        )
    if stadiums:
        match_fact = match_fact.filter(
            col("stadium_id").isin(lookup_ids(stadium_dim, "stadium", stadiums))
        )
    return match_fact


def slice_players(
    players: DataFrame,
    team_dim: DataFrame,
    stadium_dim: DataFrame,
    teams: Sequence[str] = (),
    stadiums: Sequence[str] = (),
) -> DataFrame:
    """Filter players by team and home stadium. As in :func:`slice_matches`, an empty list applies no filter."""
    selected_teams = team_dim.join(stadium_dim, "stadium_id")
    for column, names in (("team_name", teams), ("stadium_name", stadiums)):
        selected_teams = (
            selected_teams.filter(col(column).isin(*names)) if names else selected_teams
        )
    return players.join(selected_teams, "team_name", "left_semi")


def sliced_player_leaderboard(
    players: DataFrame,
    team_dim: DataFrame,
    stadium_dim: DataFrame,
    dashboard_slices: DataFrame,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` players per position for each saved slice, filtering by team and home stadium.

    A slice's top players must also be in their own team's top ``k``, so only those rows are replicated across slices.
    """
    slices = _with_slice_flags(dashboard_slices)
    stadium_teams = _resolve_slice_filters(
        slices, team_dim.join(stadium_dim, "stadium_id"), "stadium", "team_id"
    )
    selected_teams = (
        _resolve_slice_filters(slices, team_dim, "team")
        .union(stadium_teams)
        .groupBy("slice_id", "team_id", "by_team", "by_stadium")
        .count()
        .filter("count = int(by_team) + int(by_stadium)")
    )

    columns = [
        "pos_name",
        "player_name",
        "team_name",
        "goals",
        "goals_per_appearance",
        "penalties",
        "penalties_ratio",
    ]
    leaders = materialize(
        top_per_key(
            players.select(*columns),
            ["team_name", "pos_name"],
            scoring_order(),
            k,
            "place",
        )
    )
    filtered = leaders.join(selected_teams.join(team_dim, "team_id"), "team_name")
    unfiltered_ids = (
        slices.filter("NOT (by_team OR by_stadium)")
        .agg(collect_list("slice_id"))
        .scalar()
    )
    overall = top_per_key(
        leaders, ["pos_name"], scoring_order(), k, "place"
    ).withColumn("slice_ids", unfiltered_ids)
    candidates = filtered.select("slice_id", *columns).union(
        overall.selectExpr("explode(slice_ids)", *columns)
    )
    return top_per_key(
        candidates, ["slice_id", "pos_name"], scoring_order(), k, "place"
    ).select(
        "slice_id",
        "pos_name",
        "place",
        "player_name",
        "team_name",
        "goals",
        "goals_per_appearance",
    )


def sliced_match_measures(
    match_fact: DataFrame,
    team_dim: DataFrame,
    stadium_dim: DataFrame,
    dashboard_slices: DataFrame,
) -> DataFrame:
    """Aggregate match measures for each saved slice, filtering by both team (home or away) and stadium.

    A null or empty list applies no filter. Slices are equi-joined to matches on the selected IDs and handled in three
    cases: filtered by team, filtered by stadium only, and unfiltered.
    """
    slices = _with_slice_flags(dashboard_slices)
    teams = _resolve_slice_filters(slices, team_dim, "team")
    stadiums = _resolve_slice_filters(slices, stadium_dim, "stadium")
    fixtures = materialize(
        match_fact.groupBy("home_team_id", "away_team_id", "stadium_id").agg(
            *_measure_columns()
        )
    )

    home_teams = teams.withColumnRenamed("team_id", "home_team_id")
    away_teams = teams.withColumnRenamed("team_id", "away_team_id")
    away_only = fixtures.join(away_teams, "away_team_id").join(
        home_teams, ["slice_id", "home_team_id"], "left_anti"
    )
    by_team = (
        fixtures.join(home_teams, "home_team_id")
        .unionByName(away_only)
        .join(
            stadiums.selectExpr("slice_id", "stadium_id", "true AS chosen"),
            ["slice_id", "stadium_id"],
            "left",
        )
        .filter("chosen OR NOT by_stadium")
    )
    by_stadium = fixtures.join(stadiums.filter("NOT by_team"), "stadium_id")
    grand_total = fixtures.agg(struct(*_sum_columns(MATCH_MEASURES))).scalar()
    # Emit a row for every slice so that slices with no matches still appear in the output.
    unfiltered = slices.select(
        "slice_id",
        when(expr("NOT (by_team OR by_stadium)"), grand_total).alias("total"),
    )

    columns = ["slice_id", *MATCH_MEASURES]
    filtered = by_team.selectExpr(*columns).union(by_stadium.selectExpr(*columns))
    combined = filtered.union(unfiltered.selectExpr("slice_id", "total.*"))
    return combined.groupBy("slice_id").agg(*_sum_columns(MATCH_MEASURES)).fillna(0)


def _with_slice_flags(dashboard_slices: DataFrame) -> DataFrame:
    return dashboard_slices.selectExpr(
        "*",
        "coalesce(size(team_names), 0) > 0 AS by_team",
        "coalesce(size(stadium_names), 0) > 0 AS by_stadium",
    )


def _resolve_slice_filters(
    slices: DataFrame, dimension: DataFrame, dim_name: str, id_col: str | None = None
) -> DataFrame:
    names = slices.selectExpr(
        "*", f"explode(array_distinct({dim_name}_names)) AS {dim_name}_name"
    )
    return names.join(dimension, f"{dim_name}_name").selectExpr(
        "slice_id", "by_team", "by_stadium", id_col or f"{dim_name}_id"
    )


def _measure_columns() -> list[Column]:
    return [expr(f"{sql} AS {name}") for name, sql in MATCH_MEASURES.items()]


def _sum_columns(names: Iterable[str]) -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in names]
