"""Forecast each player's goals per appearance for the rest of the season using empirical Bayes.

True rates have a gamma prior centred on the position's rate, and goals are modelled as Poisson counts. The forecast is
the posterior mean, which starts at the position's rate and approaches the player's observed rate as appearances grow.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.operators.merge import join_null_safe
from pitchmart.operators.picks import prepend_key_hash
from pitchmart.sources.feeds import PLAYER_STATS
from pitchmart.sources.scratch import materialize_with_metrics

# Pseudo-count of appearances at the overall rate, which smooths the rates of rare positions.
POSITION_PRIOR_APPEARANCES = 20
# Lower bound on the variance of true rates relative to their position's rate.
MIN_VARIANCE = 0.01


def forecast_rates(df: DataFrame) -> DataFrame:
    """Add ``predicted_rate`` to rows with ``pos_name``, ``appearances`` and ``goals``, fitting on those rows only.

    Rows with missing or invalid totals do not affect the fit and receive their position's rate.
    """
    is_valid = "appearances > 0 AND goals >= 0"
    observations_df, overall_metrics = materialize_with_metrics(
        df.selectExpr(
            "*",
            f"double(if({is_valid}, appearances, 0)) AS _played",
            f"double(if({is_valid}, goals, 0)) AS _scored",
        ),
        rate="coalesce(try_divide(sum(_scored), sum(_played)), 0)",
    )
    prior = POSITION_PRIOR_APPEARANCES
    # Estimate the variance as the squared deviation from expected goals, minus the part explained by Poisson noise.
    positions_df, position_metrics = materialize_with_metrics(
        observations_df.groupBy("pos_name").agg(
            expr(
                f"(sum(_scored) + {prior * overall_metrics['rate']}) / (sum(_played) + {prior}) AS _rate"
            ),
            expr("sum(_scored * (_scored - 1)) AS goal_pairs"),
            expr("sum(_scored * _played) AS products"),
            expr("sum(_played * _played) AS squares"),
        ),
        variance="try_divide(sum(goal_pairs - 2 * _rate * products), sum(_rate * _rate * squares)) + 1",
    )
    shape = 1 / max(position_metrics["variance"] or 0, MIN_VARIANCE)
    return join_null_safe(
        observations_df, positions_df.selectExpr("pos_name", "_rate"), ["pos_name"]
    ).selectExpr(
        *df.columns,
        f"_rate * (_scored + {shape}) / (_rate * _played + {shape}) AS predicted_rate",
    )


def backtest(player_stats: DataFrame, cutoff: date) -> DataFrame:
    """Return a forecast per team, jersey number and player from data through ``cutoff``, with the later actuals."""
    cutoff_filter = f"FILTER (WHERE load_date <= DATE '{cutoff}')"
    totals_df = (
        player_stats.dropna(subset=list(PLAYER_STATS.key))
        .groupBy(*map(expr, prepend_key_hash(PLAYER_STATS.key)))
        .agg(
            expr(
                f"max_by(struct(pos_name, appearances, goals), line_id) {cutoff_filter} AS early"
            ),
            expr("max_by(struct(appearances, goals), line_id) AS final"),
        )
        .filter("early IS NOT NULL")
        .selectExpr(
            "team",
            "jersey_no",
            "player",
            "early.*",
            "bigint(final.appearances) - early.appearances AS later_appearances",
            "bigint(final.goals) - early.goals AS later_goals",
        )
    )
    return forecast_rates(totals_df).drop("pos_name", "appearances", "goals")
