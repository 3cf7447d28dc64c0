"""A common interface to the report inputs, either read from a stored warehouse or derived directly from an archive."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from pitchmart.operators.merge import update_matched
from pitchmart.operators.picks import first_per_key
from pitchmart.sources.archive import Archive
from pitchmart.warehouse import dimensions, matches, model, players
from pitchmart.warehouse.store import Warehouse


class ArchiveStar(Archive):
    """The star schema as views over an archive. Nothing is stored, so no match or player ids are generated."""

    @cached_property
    def stadium_dim(self) -> DataFrame:
        """One row per stadium."""
        return self.stadiums

    @cached_property
    def team_dim(self) -> DataFrame:
        """One row per known team."""
        return dimensions.build_team_dim(self.standings, self.stadiums)

    @cached_property
    def match_fact(self) -> DataFrame:
        """One row per match between known teams."""
        loadable_df = matches.loadable_results(self.match_results, self.team_dim)
        results_df = loadable_df.selectExpr(
            *matches.MATCH_KEY, "stadium_id", "home_goals", "away_goals", "line_id"
        )
        return first_per_key(results_df, matches.MATCH_KEY).drop("line_id")

    @cached_property
    def matches(self) -> DataFrame:
        """One row per match, including matches with unknown teams."""
        return matches.deduplicate_matches(self.match_results)

    @cached_property
    def landed_players(self) -> DataFrame:
        """The latest feed row per player, team and jersey number."""
        return players.landed_players(self.player_stats)

    @cached_property
    def players(self) -> DataFrame:
        """One row per player with their current team and position names, totals and ratios."""
        return players.with_ratios(
            players.build_player_snapshot(self.player_stats, self.team_dim)
        )

    @cached_property
    def player_versions(self) -> DataFrame:
        """The player history with team and position names, as if it had been refreshed after every delivery."""
        daily_profiles_df = players.build_profile_history(self.player_stats)
        return players.build_named_versions(
            players.filter_qualifying_profiles(daily_profiles_df, self.team_dim)
        )


class StoredArchive(Archive):
    """An archive backed by a warehouse's own archive and reference tables.

    A corrected file is loaded after later deliveries, so recency is determined by load date first, then line id.
    """

    newness = ("load_date", "line_id")

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self._warehouse = warehouse

    def _read(self, table: str, columns: Mapping[str, str]) -> DataFrame:
        reference_specs = {"stadiums": model.STADIUM_DIM} | {
            spec.name: spec for spec in (model.TEAM_ALIASES, model.DASHBOARD_SLICES)
        }
        return self._warehouse.read((model.ARCHIVE | reference_specs)[table]).select(
            *columns
        )


class StoredStar:
    """The same inputs as :class:`ArchiveStar`, read from a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self._read = warehouse.read
        self._table = warehouse.table

    @cached_property
    def stadium_dim(self) -> DataFrame:
        """One row per stadium."""
        return self._read(model.STADIUM_DIM)

    @cached_property
    def team_dim(self) -> DataFrame:
        """One row per known team."""
        return self._read(model.TEAM_DIM)

    @cached_property
    def match_fact(self) -> DataFrame:
        """One row per match between known teams."""
        return self._read(model.MATCH_FACT)

    @cached_property
    def matches(self) -> DataFrame:
        """One row per match, including unknown teams. Aliases are resolved, and loaded matches use the fact's score."""
        results_df = self._read(model.LANDING["match_results"])
        loaded_df = self.match_fact
        if self._table(model.TEAM_ALIASES).version().rows:
            lookup_df = dimensions.build_team_lookup(
                self.team_dim, self._read(model.TEAM_ALIASES)
            )
            name_map_df = lookup_df.selectExpr("team_id", "team_name AS sent").join(
                self.team_dim, "team_id"
            )
            for role in ("home_team", "away_team"):
                named_df = results_df.join(
                    name_map_df.filter("sent != team_name"),
                    col(role) == col("sent"),
                    "left",
                )
                results_df = named_df.withColumn(
                    role, coalesce("team_name", role)
                ).select(*results_df.columns)
        elif self._table(model.SCORE_RESTATEMENTS).version().rows:
            loaded_df = loaded_df.join(
                self._read(model.SCORE_RESTATEMENTS), matches.MATCH_KEY, "left_semi"
            )
        else:
            return matches.deduplicate_matches(results_df)
        named_df = matches.with_team_names(loaded_df, self.team_dim)
        scores_df = named_df.select(
            *matches.MATCH_NATURAL_KEY, "home_goals", "away_goals"
        )
        return update_matched(
            matches.deduplicate_matches(results_df),
            scores_df,
            matches.MATCH_NATURAL_KEY,
        )

    @cached_property
    def dashboard_slices(self) -> DataFrame:
        """Saved selections for the dashboard's team and stadium slicers."""
        return self._read(model.DASHBOARD_SLICES)

    @cached_property
    def landed_players(self) -> DataFrame:
        """The latest feed row per player, team and jersey number."""
        return self._read(model.LANDING["player_stats"])

    @cached_property
    def player_fact(self) -> DataFrame:
        """All player fact rows with names. ``is_current`` is false for previous teams or positions."""
        current_df = self._read(model.PLAYER_DIM).filter("is_current")
        return (
            self._read(model.PLAYER_FACT)
            .join(current_df, "player_id")
            .join(self.team_dim, "team_id")
            .join(self._read(model.POS_DIM), "pos_id")
            .selectExpr(
                "player_name",
                "team_name",
                "pos_name",
                *model.PLAYER_MEASURES,
                "team_id = curr_team_id AND pos_id = curr_pos_id AS is_current",
            )
        )

    @cached_property
    def players(self) -> DataFrame:
        """One row per player. Fact rows for previous teams or positions hold stale totals and are excluded."""
        return self.player_fact.filter("is_current").drop("is_current")

    @cached_property
    def player_versions(self) -> DataFrame:
        """The player dimension with team and position names alongside the ids."""
        versions_df = self._read(model.PLAYER_DIM)
        pos_dim = self._read(model.POS_DIM)
        for role in ("prev", "curr"):
            for dim_df, kind in ((self.team_dim, "team"), (pos_dim, "pos")):
                names_df = dim_df.selectExpr(
                    f"{kind}_id AS {role}_{kind}_id",
                    f"{kind}_name AS {role}_{kind}_name",
                )
                versions_df = versions_df.join(names_df, f"{role}_{kind}_id", "left")
        return versions_df

    @cached_property
    def team_summary(self) -> DataFrame:
        """Per-team summary of the star schema, for reconciling two warehouses or validating one after a recovery."""
        match_stats_df = (
            matches.unpivot_match_fact(self.match_fact)
            .groupBy("team_id")
            .agg(
                expr("count(1) AS matches"),
                expr("sum(scored) AS goals_for"),
                expr("sum(conceded) AS goals_against"),
                expr("max(match_id) AS latest_match_id"),
            )
        )
        player_counts_df = (
            self._read(model.PLAYER_DIM)
            .groupBy(expr("curr_team_id AS team_id"))
            .agg(
                expr("count_if(is_current) AS current_players"),
                expr("count(1) AS player_versions"),
            )
        )
        fact_counts_df = (
            self._read(model.PLAYER_FACT)
            .groupBy("team_id")
            .agg(expr("count(1) AS player_fact_rows"))
        )
        summary_df = self.team_dim.join(self.stadium_dim, "stadium_id").drop(
            "stadium_id"
        )
        for metrics_df in (match_stats_df, player_counts_df, fact_counts_df):
            summary_df = summary_df.join(metrics_df, "team_id", "left")
        return summary_df.fillna(
            0, [name for name in summary_df.columns if name != "latest_match_id"]
        )
