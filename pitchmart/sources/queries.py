"""Read an archive's pending CSV files as typed rows. Duplicates are kept; malformed lines are dropped individually."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchmart.sources.archive import Archive
from pitchmart.sources.csv_lines import parse_typed_rows
from pitchmart.sources.feeds import MATCH_RESULTS, PLAYER_STATS, STANDINGS


def read_match_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows from the match result files."""
    return parse_typed_rows(Archive(spark, data_dir).feed_lines, MATCH_RESULTS)


def read_player_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows from the player statistics files."""
    return parse_typed_rows(Archive(spark, data_dir).feed_lines, PLAYER_STATS)


def read_standings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows from the league standings files."""
    return parse_typed_rows(Archive(spark, data_dir).feed_lines, STANDINGS)
