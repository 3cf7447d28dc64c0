"""Entry points that run each data quality report on an archive folder. Audit tables go to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchmart.operators.merge import union_all
from pitchmart.quality import deliveries, names, rules, sketches, standings
from pitchmart.sources.feeds import FEEDS
from pitchmart.warehouse.model import DELIVERY_COUNTS, REJECTED_MATCHES
from pitchmart.warehouse.star import ArchiveStar
from pitchmart.warehouse.store import Warehouse


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys that would violate a primary key or break a merge."""
    star = ArchiveStar(spark, data_dir)
    return rules.check_primary_keys(
        star.match_results, star.player_stats, star.standings
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report teams and stadiums that are referenced by the feeds but missing from the dimensions."""
    star = ArchiveStar(spark, data_dir)
    feeds = star.match_results, star.player_stats, star.standings
    return rules.check_foreign_keys(*feeds, star.team_dim, star.stadium_dim)


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and length violations in each key and name column."""
    star = ArchiveStar(spark, data_dir)
    return rules.check_column_rules(
        star.match_results, star.player_stats, star.standings, star.stadiums
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each delivery's staged row counts by outcome to the audit table and return them."""
    star = ArchiveStar(spark, data_dir)
    table = Warehouse.scratch(spark).table(DELIVERY_COUNTS)
    table.replace(
        union_all(
            [
                deliveries.compute_delivery_counts(star.staged(feed), feed)
                for feed in FEEDS
            ]
        )
    )
    return table.read()


def match_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged match rows that are not loaded into the fact table and return their rejection reasons."""
    star = ArchiveStar(spark, data_dir)
    table = Warehouse.scratch(spark).table(REJECTED_MATCHES)
    table.replace(deliveries.rejected_matches(star.match_results, star.team_dim))
    return table.read().selectExpr("line_id", "load_date", "reason")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delays of results per match month."""
    return deliveries.late_arrival_report(ArchiveStar(spark, data_dir).matches)


def player_total_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows where a player's cumulative total decreased."""
    return deliveries.player_total_regressions(
        ArchiveStar(spark, data_dir).player_stats
    )


def standings_arithmetic_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report standings rows with inconsistent totals."""
    return standings.standings_arithmetic_check(ArchiveStar(spark, data_dir).standings)


def standings_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each team's latest standings row with its match results."""
    star = ArchiveStar(spark, data_dir)
    return standings.standings_reconciliation(star.standings, star.matches)


def name_collation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names that differ only in case or trailing spaces."""
    star = ArchiveStar(spark, data_dir)
    return names.name_collation_conflicts(
        star.match_results, star.player_stats, star.standings
    )


def unknown_team_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely known team for each unknown name in the match feed."""
    star = ArchiveStar(spark, data_dir)
    return names.unknown_team_suggestions(star.match_results, star.team_dim)


def recoverable_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected matches that would load if the suggested team names were accepted."""
    star = ArchiveStar(spark, data_dir)
    suggestions = names.unknown_team_suggestions(star.match_results, star.team_dim)
    return names.recoverable_matches(star.match_results, star.team_dim, suggestions)


def approx_feed_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct load keys per feed, to show how much data is redelivered."""
    star = ArchiveStar(spark, data_dir)
    return union_all(
        [sketches.approx_key_counts(star.staged(feed), feed) for feed in FEEDS]
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report team and player names that make up at least 0.5% of a feed column's non-null values."""
    star = ArchiveStar(spark, data_dir)
    return sketches.frequent_names(star.match_results, star.player_stats)


def approx_scoring_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of goals per appearance by position, as a benchmark for comparing players."""
    return sketches.approx_scoring_quantiles(
        ArchiveStar(spark, data_dir).landed_players
    )
