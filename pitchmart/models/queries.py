"""Queries that fit each model on an archive directory and apply it to held-out rows for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitchmart.functions.football import outcome
from pitchmart.models import clusters, forecast
from pitchmart.models.outcomes import OutcomeModel
from pitchmart.models.positions import POSITIONS, PositionModel
from pitchmart.sources.scratch import materialize
from pitchmart.warehouse.matches import MATCH_NATURAL_KEY
from pitchmart.warehouse.star import ArchiveStar

LATEST_SEASON_START = date(2025, 8, 1)
MID_SEASON = date(2025, 12, 31)
# Hold out every fifth jersey number from training to measure the position model's accuracy.
HOLDOUT_CONDITION = "jersey_no % 5 <=> 0"


def match_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted probabilities and actual outcomes for the latest season, training on earlier seasons."""
    matches_df = ArchiveStar(spark, data_dir).matches
    fixtures_df = matches_df.filter(
        f"match_date >= DATE '{LATEST_SEASON_START}'"
    ).select(*MATCH_NATURAL_KEY, outcome("home_goals", "away_goals").alias("outcome"))
    return OutcomeModel.fit(matches_df, before=LATEST_SEASON_START).predict(fixtures_df)


def player_goal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's mid-season goal rate forecast with their subsequent appearances and goals."""
    return forecast.backtest(ArchiveStar(spark, data_dir).player_stats, MID_SEASON)


def player_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regular players into six clusters by goal, penalty and substitution rates."""
    return clusters.player_profile_clusters(ArchiveStar(spark, data_dir).landed_players)


def missing_position_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict positions for landed rows with a null position and for the labelled holdout rows."""
    landed_df = materialize(
        ArchiveStar(spark, data_dir).landed_players.drop("player", "team", "load_date")
    )
    model = PositionModel.fit(landed_df.filter(f"NOT {HOLDOUT_CONDITION}"))
    inference_df = landed_df.filter(
        f"pos_name IS NULL OR ({HOLDOUT_CONDITION} AND pos_name IN {POSITIONS})"
    )
    return inference_df.select(
        "line_id", "pos_name", model.likeliest_position().alias("predicted_pos")
    )
