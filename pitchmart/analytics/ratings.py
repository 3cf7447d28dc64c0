"""Team ratings adjusted for opponent strength.

Both algorithms are iterative. Teams are assigned integer node IDs up front, since these are much cheaper to shuffle
and broadcast than names. Each iteration joins the previous iteration's ratings to the matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from pitchmart.functions.football import season_of
from pitchmart.operators.iteration import (
    BlockGraphIteration,
    GraphIteration,
    iterate_in_blocks,
    iterate_over,
)
from pitchmart.operators.merge import union_all
from pitchmart.operators.ordering import number_rows
from pitchmart.sources.scratch import materialize, materialize_with_metrics
from pitchmart.warehouse.matches import sides

# Elo parameters: initial rating, rating difference for 10:1 odds, and maximum monthly change (K-factor).
INITIAL_RATING = 1500
RATING_SCALE = 400
MONTHLY_STEP = 60

# Estimated broadcast size of one rating row.
ROW_BYTES = 48


def opponent_adjusted_strength(matches: DataFrame, passes: int = 10) -> DataFrame:
    """Fit attack and defence ratings per team and season as multiples of the season mean; lower defence is better.

    Attack is the ratio of goals scored to the goals an average team would be expected to score against the same
    opponents. Defence is defined analogously, and the two are fitted by alternating updates. Each rating is smoothed
    with one average pseudo-match to stabilize small samples.
    """
    # One row per season and team pair; the name that sorts first is treated as the home team.
    pair_totals = materialize(
        sides(matches)
        .filter("at_home = (home_team <= away_team)")
        .groupBy(season_of("match_date"), "team_name", "opponent")
        .agg(expr("count(1)"), F.sum("scored"), F.sum("conceded"))
        .toDF("season", "home_team", "away_team", "matches", "home_goals", "away_goals")
    )
    sum_exprs = [
        expr(f"sum({name}) AS {name}") for name in ("matches", "scored", "conceded")
    ]
    records = materialize(
        sides(pair_totals).groupBy("season", "team_name").agg(*sum_exprs)
    )
    season_means = (
        records.groupBy("season")
        .agg(expr("sum(scored) / sum(matches) AS mean"))
        .filter("mean > 0")
    )
    teams = number_rows(
        records.join(broadcast(season_means), "season"),
        ["season", "team_name"],
        "node",
        after=-1,
    )
    nodes = teams.selectExpr(
        "node", "scored / mean AS scored", "conceded / mean AS conceded"
    )
    edges = sides(_with_node_ids(pair_totals, teams, "season"), "home", "away", "node")

    with iterate_in_blocks(
        nodes, edges.selectExpr("node", "opponent AS other", "matches AS weight")
    ) as iteration:
        attack = defence = iteration.start(1)
        for _ in range(passes):
            attack = _fit_strength(iteration, "scored", defence)
            defence = _fit_strength(iteration, "conceded", attack)
    rated = teams.join(iteration.by_node(attack, "attack"), "node").join(
        iteration.by_node(defence, "defence"), "node"
    )
    return rated.selectExpr("season", "team_name", "matches", "attack", "defence")


def monthly_team_ratings(matches: DataFrame) -> DataFrame:
    """Compute an Elo rating per team and month played, carrying ratings forward between months.

    All matches in a month use the start-of-month ratings, so their order within the month does not affect the result.
    """
    # Keep the month as a string: Spark inlines date literals in generated code and would recompile on every iteration.
    month_expr = "string(trunc(match_date, 'month')) AS month"
    results, match_metrics = materialize_with_metrics(
        matches.selectExpr(
            month_expr,
            "home_team",
            "away_team",
            "int(sign(home_goals - away_goals)) AS result",
        ),
        months="CAST(sort_array(CAST(collect_set(month) AS array<date>)) AS array<string>)",
    )
    names = results.selectExpr(
        "explode(array(home_team, away_team)) AS team_name"
    ).distinct()
    teams, team_metrics = materialize_with_metrics(
        names.withColumn("node", monotonically_increasing_id()), teams="count(1)"
    )
    edges = _with_node_ids(results, teams).select("month", "home", "away", "result")
    ratings = teams.selectExpr(
        "node", "0L AS matches", f"double({INITIAL_RATING}) AS rating"
    )

    def build_snapshot(month: str, month_end_ratings: DataFrame) -> DataFrame:
        active_teams = month_end_ratings.filter("matches > 0")
        return active_teams.selectExpr(
            "node", f"DATE '{month}' AS month_start", "matches", "rating"
        )

    snapshots = []
    with iterate_over(
        edges,
        "home",
        team_metrics["teams"] * ROW_BYTES * len(match_metrics["months"]),
        filtered_by="month",
    ) as iteration:
        for month in match_metrics["months"]:
            ratings = _update_monthly_ratings(iteration, month, ratings)
            snapshots.append(build_snapshot(month, ratings))
    rated = union_all(snapshots or [build_snapshot("epoch", ratings)]).join(
        teams, "node"
    )
    return rated.select("team_name", "month_start", "matches", "rating")


def _with_node_ids(matches: DataFrame, teams: DataFrame, *scope_cols: str) -> DataFrame:
    for side in ("home", "away"):
        node_ids = teams.selectExpr(
            *scope_cols, f"team_name AS {side}_team", f"node AS {side}"
        )
        matches = matches.join(node_ids, [*scope_cols, f"{side}_team"])
    return matches


def _fit_strength(
    iteration: BlockGraphIteration, goals_col: str, opponent_ratings: DataFrame
) -> DataFrame:
    return iteration.step(
        opponent_ratings,
        lambda weighted_sum: f"(node.{goals_col} + 1) / ({weighted_sum} + 1)",
    )


def _update_monthly_ratings(
    iteration: GraphIteration, month: str, ratings: DataFrame
) -> DataFrame:
    prev_ratings = iteration.lookup(ratings.drop("matches"))
    residual_expr = f"(result + 1) / 2 - 1 / (1 + pow(10, (away_rating - home_rating) / {RATING_SCALE}))"
    # Residuals (actual minus expected score) are zero-sum, so negate the home residual for the away team.
    residuals = (
        iteration.edges.filter(f"month = '{month}'")
        .join(prev_ratings.toDF("home", "home_rating"), "home")
        .join(prev_ratings.toDF("away", "away_rating"), "away")
        .selectExpr("home", "away", f"{residual_expr} AS gain")
        .selectExpr(
            "inline(array(struct(home AS node, gain AS surprise), struct(away AS node, -gain AS surprise)))"
        )
    )
    return iteration.settle(
        residuals.unionByName(ratings.drop("matches"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("count(surprise) AS matches"),
            expr(
                f"max(rating) + {MONTHLY_STEP} * coalesce(try_divide(sum(surprise), count(surprise)), 0) AS rating"
            ),
        )
    )
