"""Full integrity audit of a stored star schema. Loads validate only the rows they write; this validates every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.operators.constraints import find_key_violations
from pitchmart.operators.merge import union_all
from pitchmart.warehouse import model
from pitchmart.warehouse.matches import MATCH_KEY
from pitchmart.warehouse.store import Warehouse


def build_integrity_report(warehouse: Warehouse) -> DataFrame:
    """Return the ``offending_rows`` count for each table and rule. All counts are 0 in a consistent warehouse."""
    violations = {
        spec.name: warehouse.offenders(spec, warehouse.read(spec))
        for spec in model.STAR_SCHEMA
    }
    violations["team_dim"]["one id per name"] = find_key_violations(
        warehouse.read(model.TEAM_DIM), ["team_name"]
    )
    violations["match_fact"]["one row per date and teams"] = find_key_violations(
        warehouse.read(model.MATCH_FACT), MATCH_KEY
    )
    violations["player_dim"] |= _check_scd2_rules(warehouse.read(model.PLAYER_DIM))

    counts = [
        df.selectExpr(
            f"'{table}' AS table_name",
            f"'{rule}' AS rule",
            "coalesce(sum(row_count), 0) offending_rows",
        )
        for table, violations_by_rule in violations.items()
        for rule, df in violations_by_rule.items()
    ]
    return union_all(counts)


def _check_scd2_rules(player_dim: DataFrame) -> dict[str, DataFrame]:
    version_counts = player_dim.groupBy("player_name").agg(
        expr("count(1) AS row_count"), expr("count_if(is_current) AS current_versions")
    )
    with_next_version = player_dim.selectExpr(
        "*",
        "1 AS row_count",
        "lead(valid_from) OVER (PARTITION BY player_id ORDER BY version) AS next_from",
    )
    return {
        "one current version per name": version_counts.filter("current_versions != 1"),
        "versions meet without gap or overlap": with_next_version.filter(
            "NOT valid_to <=> next_from OR valid_to < valid_from"
        ),
    }
