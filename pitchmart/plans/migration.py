"""A one-time schema migration for feeds that were originally imported with every column as a string."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.functions.conversion import safe_cast, safe_cast_sql
from pitchmart.operators.merge import union_all
from pitchmart.session import run_concurrently
from pitchmart.sources.csv_lines import parse_text_rows
from pitchmart.sources.feeds import FEEDS, Feed
from pitchmart.sources.tables import TableSpec
from pitchmart.warehouse.store import Warehouse

# The imported league position is a label and stays a string; only the team dimension reads it as a number.
UNCONVERTED_COLUMNS = {"pos"}


def get_target_types(feed: Feed) -> dict[str, str]:
    """Return the target type of each feed column that the migration casts."""
    return {
        name: dtype
        for name, dtype in feed.fields.items()
        if dtype != "string" and name not in UNCONVERTED_COLUMNS
    }


def get_text_table_spec(feed: Feed) -> TableSpec:
    """Return the table spec of an imported feed before the migration."""
    return TableSpec(
        "imported_text",
        feed.name,
        {**feed.columns, **dict.fromkeys(feed.fields, "string")},
    )


def get_typed_table_spec(feed: Feed) -> TableSpec:
    """Return the table spec of an imported feed after the migration."""
    text_spec = get_text_table_spec(feed)
    return replace(
        text_spec,
        namespace="imported",
        columns={**text_spec.columns, **get_target_types(feed)},
    )


def import_as_text(warehouse: Warehouse, lines: DataFrame) -> None:
    """Store each feed's lines that have the expected number of fields, without casting any values."""
    import_tasks = [
        partial(
            warehouse.table(get_text_table_spec(feed)).replace,
            parse_text_rows(lines, feed),
        )
        for feed in FEEDS
    ]
    run_concurrently(warehouse.spark, *import_tasks)


def migrate_imported_tables(warehouse: Warehouse) -> DataFrame:
    """Cast the three imported tables to their target types and count converted, null and failed values per column.

    Values that fail to cast become null. The text tables are kept, so the original values can still be looked up.
    """
    return union_all(
        run_concurrently(
            warehouse.spark,
            *[partial(_migrate_table, warehouse, feed) for feed in FEEDS],
        )
    )


def _migrate_table(warehouse: Warehouse, feed: Feed) -> DataFrame:
    text_df = warehouse.read(get_text_table_spec(feed))
    target_types = get_target_types(feed)
    warehouse.table(get_typed_table_spec(feed)).replace(
        text_df.withColumns(
            {name: safe_cast(name, dtype) for name, dtype in target_types.items()}
        )
    )
    stats_exprs = [f"""struct(
            '{name}' AS column_name,
            count({safe_cast_sql(name, dtype)}) AS converted_values,
            count(1) - count({name}) AS null_values,
            count({name}) - count({safe_cast_sql(name, dtype)}) AS failed_values
        )""" for name, dtype in target_types.items()]
    stats_df = text_df.agg(expr(f"array({', '.join(stats_exprs)}) AS reports"))
    return stats_df.selectExpr(f"'{feed.name}' AS feed", "inline(reports)")
