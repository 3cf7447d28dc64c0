"""The archive: a folder of Parquet tables holding all delivered data, typed but not cleaned."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pitchmart.sources import feeds
from pitchmart.sources.feeds import Feed


class Archive:
    """Reads ``<folder>/<table>.parquet`` with explicit schemas.

    In the three feed tables, ``line_id`` and ``load_date`` are never null, and rows with the same ``line_id`` are exact
    duplicates. ``newness`` lists the ordering columns that determine the latest record for a key.
    """

    newness: tuple[str, ...] = ("line_id",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def staged(self, feed: Feed) -> DataFrame:
        """Read all staged rows of a feed."""
        return self._read(feed.name, feed.columns)

    @cached_property
    def match_results(self) -> DataFrame:
        """One row per reported result."""
        return self.staged(feeds.MATCH_RESULTS)

    @cached_property
    def player_stats(self) -> DataFrame:
        """One row per report of a player's cumulative totals for one team and jersey number."""
        return self.staged(feeds.PLAYER_STATS)

    @cached_property
    def standings(self) -> DataFrame:
        """One row per team and standings delivery."""
        return self.staged(feeds.STANDINGS)

    @cached_property
    def stadiums(self) -> DataFrame:
        """The manually maintained stadium list; a stadium's id is the first league position of its team."""
        return self._read("stadiums", feeds.STADIUM_COLUMNS)

    @cached_property
    def feed_lines(self) -> DataFrame:
        """The raw lines of CSV files that have not been loaded yet."""
        return self._read("feed_lines", feeds.LINE_COLUMNS)

    @cached_property
    def dashboard_slices(self) -> DataFrame:
        """Saved selections for the dashboard's team and stadium slicers."""
        return self._read("dashboard_slices", feeds.SLICE_COLUMNS)

    @cached_property
    def team_aliases(self) -> DataFrame:
        """Approved team name aliases; if an alias has several approvals, the latest takes precedence."""
        return self._read("team_aliases", feeds.ALIAS_COLUMNS)

    def _read(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        return self.spark.read.schema(feeds.to_ddl(columns)).parquet(
            f"{self.folder}/{table}.parquet"
        )
