"""Expose the warehouse to SQL users and dashboard tools: one catalog database per namespace, one view per table."""

from __future__ import annotations

from pitchmart.sources import files
from pitchmart.sources.tables import Table
from pitchmart.warehouse.model import ALL_TABLES, MATCH_FACT, TEAM_DIM
from pitchmart.warehouse.store import Warehouse

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Each team's combined home and away record. Defined on top of the table views so it stays consistent with them.
TEAM_RESULTS_SQL = """
    SELECT team_name, coalesce(matches, 0) AS matches, coalesce(wins, 0) AS wins,
        coalesce(goals_for, 0) AS goals_for, coalesce(goals_against, 0) AS goals_against
    FROM `{0}warehouse`.team_dim LEFT JOIN (
        SELECT team_id, count(1) AS matches, count_if(scored > conceded) AS wins,
            sum(scored) AS goals_for, sum(conceded) AS goals_against
        FROM `{0}warehouse`.match_fact
        LATERAL VIEW stack(2, home_team_id, home_goals, away_goals, away_team_id, away_goals, home_goals)
            AS team_id, scored, conceded
        GROUP BY team_id
    ) USING (team_id)"""


def publish_views(
    warehouse: Warehouse, prefix: str = "", keep_current: bool = True
) -> list[str]:
    """Point a view such as ``<prefix>warehouse.match_fact`` at each existing table, and return the views' names.

    With ``keep_current`` the warehouse remembers the prefix, and every job moves the views on once it has succeeded.
    Readers thus go from one complete load to the next.
    """
    marker = f"{prefix}.prefix"
    if keep_current and marker not in files.list_names(
        warehouse.spark, _get_marker_folder(warehouse)
    ):
        files.create_text_file(
            warehouse.spark, _get_marker_folder(warehouse), marker, ""
        )
    warehouse.viewed.clear()
    _create_or_replace_views(warehouse, prefix)
    return list(warehouse.viewed)


def refresh_views(warehouse: Warehouse) -> None:
    """Update the published views of changed tables to their latest versions."""
    for marker in files.list_names(warehouse.spark, _get_marker_folder(warehouse)):
        if marker.endswith(".prefix"):
            _create_or_replace_views(warehouse, marker.removesuffix(".prefix"))


def _get_marker_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_catalog/_published"


def _create_or_replace_views(warehouse: Warehouse, prefix: str) -> None:
    spark = warehouse.spark
    root = files.qualify_path(warehouse.spark, warehouse.root)

    def register_view(namespace: str, name: str, query: str) -> None:
        database = f"{prefix}{namespace}"
        if warehouse.viewed.get(f"{database}.{name}") != query:
            # Give the database a separate location, so that dropping it can never delete table files.
            location = f"{root}/_catalog/{database}".replace("'", r"\'")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'"
            )
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.{name} AS {query}")
            warehouse.viewed[f"{database}.{name}"] = query

    for spec in ALL_TABLES:
        table = warehouse.table(spec)
        if table.version().number or spec in (TEAM_DIM, MATCH_FACT):
            register_view(
                spec.namespace,
                spec.name,
                _select_all_sql(table, f"{root}/{spec.namespace}/{spec.name}"),
            )
    register_view("marts", "team_results", TEAM_RESULTS_SQL.format(prefix))


def _select_all_sql(table: Table, path: str) -> str:
    """Build a table's view query. Partition values are parsed from file paths, so that filters on them prune files."""
    columns = table.spec.columns
    partition_by = table.spec.partition_by
    folders = table.version().folders
    if not folders:
        return table.spec.no_rows_sql
    value_sql = f"nullif(regexp_extract(_metadata.file_path, '=([^/]*)/[^/]*$', 1), '{NULL_PARTITION}')"
    exprs = [
        f"{dtype}({value_sql}) AS {name}" if name == partition_by else name
        for name, dtype in columns.items()
    ]
    return f"SELECT {', '.join(exprs)} FROM parquet.`{path}/{{{','.join(folders)}}}`"
