"""Landing table loads that store one row per load key, regardless of redelivery or batch boundaries."""

from __future__ import annotations

from collections.abc import Sequence
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.operators.gathering import transform_by_key
from pitchmart.operators.merge import (
    filter_partitions,
    split_by_batch_keys,
    get_candidate_keys_by_day,
    count_rows_per_day,
    filter_new_rows,
)
from pitchmart.operators.picks import first_per_key, last_per_key
from pitchmart.session import run_concurrently
from pitchmart.sources.feeds import ORIGIN_COLUMNS, Feed
from pitchmart.sources.scratch import materialize_with_metrics, short_lived_pins
from pitchmart.sources.tables import Slots, Table, slots_sql
from pitchmart.warehouse.model import ARCHIVE, LANDING
from pitchmart.warehouse.store import Warehouse


class LoadMode(StrEnum):
    """How to handle a row whose key already exists: ignore it, or let it replace an older row."""

    INSERT_ONLY = "insert_only"
    UPSERT = "upsert"


def land(
    warehouse: Warehouse,
    feed: Feed,
    batch: DataFrame,
    mode: LoadMode = LoadMode.UPSERT,
    order_by: Sequence[str] = ("line_id",),
) -> int:
    """Merge staged rows into a feed's landing table and return the number of new keys.

    ``order_by`` determines which row is newer, so a late or redelivered row never overwrites a newer one.
    A feed with no non-key values has nothing to update, so the first line for each key is kept.
    """
    table = warehouse.table(LANDING[feed.name])
    # Derived landing columns, mapped to (expression for a new row, aggregate applied on update).
    derived_rules = {
        "first_load_date": ("load_date", "min(first_load_date)"),
        "first_pos": ("pos", "min_by(first_pos, first_line_id)"),
        "first_line_id": ("line_id", "min(first_line_id)"),
        "landed_in": (
            table.version().number + 1,
            f"max_by(landed_in, struct({', '.join(order_by)}, -landed_in))",
        ),
        "match_year": ("year(match_date)", None),
    }
    derived_cols = [name for name in table.spec.columns if name in derived_rules]
    batch = batch.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in feed.columns.items()]
    )
    derived_exprs = [f"{derived_rules[name][0]} AS {name}" for name in derived_cols]
    if not feed.values:
        with short_lived_pins(warehouse.spark):
            return _insert(table, batch, feed.key, ["line_id"], derived_exprs)
    if LoadMode(mode) is LoadMode.INSERT_ONLY:
        return _insert(table, batch, feed.key, order_by, derived_exprs)
    batch = batch.selectExpr("*", *derived_exprs)
    return _upsert(
        table,
        batch,
        feed.key,
        order_by,
        {name: derived_rules[name][1] for name in derived_cols},
    )


def keep_lines(warehouse: Warehouse, feed: Feed, batch: DataFrame) -> int:
    """Append staged rows to the warehouse's archive, skipping duplicate lines, and return the number added.

    Landing tables drop duplicates and superseded values, which restatements and rebuilds need. A line from a file gets
    a new id on every load, so it is identified by its origin and content. Other lines are identified by ``line_id``.
    """
    table = warehouse.table(ARCHIVE[feed.name])
    dedup_keys = [name for name in table.spec.columns if name != "line_id"]
    daily_counts = count_rows_per_day(batch, "load_date")
    last_day = table.version().notes.get("last_day", "")
    if "sender" not in batch.columns:
        lines = _deduplicate_lines(
            batch.select(*feed.columns), sum(daily_counts.values())
        )
        batch = lines.selectExpr("*", *[f"NULL AS {name}" for name in ORIGIN_COLUMNS])
        dedup_keys = ["line_id"]
    if overlapping_days := [day for day in daily_counts if day <= last_day]:
        batch = filter_new_rows(
            batch,
            filter_partitions(table.read(), "load_date", overlapping_days),
            dedup_keys,
        )
    return table.append(batch, last_day=max([last_day, *daily_counts]))


def archive_and_land(warehouse: Warehouse, feed: Feed, batch: DataFrame) -> None:
    """Run :func:`keep_lines` and :func:`land` concurrently."""
    run_concurrently(
        warehouse.spark,
        lambda: keep_lines(warehouse, feed, batch),
        lambda: land(warehouse, feed, batch),
    )


def _deduplicate_lines(lines: DataFrame, line_count: int) -> DataFrame:
    """Drop duplicate lines. Duplicates share a ``line_id``, so if there are few, the other lines avoid a shuffle."""
    candidate_ids, metrics = materialize_with_metrics(
        _find_candidate_duplicate_ids(lines), ids="count(1)"
    )
    if not metrics["ids"]:
        return lines
    candidate_lines, unique_lines = split_by_batch_keys(
        lines, candidate_ids, ["line_id"], line_count, metrics["ids"]
    )
    return unique_lines.union(candidate_lines.distinct())


def _find_candidate_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Return a superset of the duplicated ``line_id`` values, using one bitmap per block of 64 consecutive ids.

    Ids that occur an even number of times are duplicates. If one extra copy of each does not account for the block's
    row count, all ids in the block are candidates.
    """
    id_mask = "shiftleft(1L, int(line_id & 63))"
    present_mask = f"bit_or({id_mask})"
    even_mask = f"bit_or({id_mask}) ^ bit_xor({id_mask})"
    candidate_mask = f"if(count(1) = bit_count({present_mask}) + bit_count({even_mask}), {even_mask}, nvl({present_mask}, 1L)) AS suspects"
    blocks = (
        lines.groupBy(expr("line_id & -64 AS first_id"))
        .agg(expr(candidate_mask))
        .filter("suspects != 0")
    )
    set_bits = blocks.selectExpr("*", "explode(sequence(0, 63)) AS bit").filter(
        "getbit(suspects, bit) = 1"
    )
    return set_bits.selectExpr("first_id + bit AS line_id")


def _insert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    derived_exprs: Sequence[str],
) -> int:
    version = table.version()
    partition_by = table.spec.partition_by
    existing = table.read(version)
    if version.rows and partition_by:
        existing = get_candidate_keys_by_day(
            existing, batch, keys, "match_date", partition_by
        )
    elif version.rows:
        batch_count, slots = _get_batch_stats(table, batch)
        existing, _ = split_by_batch_keys(
            table.read(version, slots=slots), batch, keys, version.rows, batch_count
        )
    # A single aggregation finds both the first row per key and whether the key already exists.
    combined = batch.unionByName(
        existing.selectExpr(*keys, "true AS is_stored"), allowMissingColumns=True
    )
    deduplicate = partial(
        first_per_key, keys=keys, order_by=order_by, is_stored="max(is_stored)"
    )
    # Cluster results by home team so the names compress well, both on disk and in later shuffles by home team.
    first_rows = (
        transform_by_key(combined, "home_team", deduplicate)
        if "home_team" in keys
        else deduplicate(combined)
    )
    return table.append(
        first_rows.filter("is_stored IS NULL").selectExpr("*", *derived_exprs)
    )


def _upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_exprs: dict[str, str],
) -> int:
    existing_count = table.version().rows
    is_bucketed = bool(table.spec.bucket_by)
    batch_count, slots = (
        _get_batch_stats(table, batch)
        if existing_count
        else (batch.count() if is_bucketed else 0, None)
    )

    def get_latest_rows(df: DataFrame) -> DataFrame:
        if not is_bucketed:
            return last_per_key(df, keys, order_by, **agg_exprs)
        with_partition = df.selectExpr("*", f"{table.part_sql(batch_count)} AS part")
        return transform_by_key(
            with_partition,
            "part",
            lambda rows: last_per_key(rows, [*keys, "part"], order_by, **agg_exprs),
        ).drop("part")

    def merge(existing: DataFrame) -> DataFrame:
        affected, unaffected = split_by_batch_keys(
            existing, batch, keys, existing_count, batch_count
        )
        return unaffected.unionByName(get_latest_rows(affected.unionByName(batch)))

    return (
        table.rewrite(slots, merge, in_parts=is_bucketed)
        if batch_count or not existing_count
        else 0
    )


def _get_batch_stats(table: Table, batch: DataFrame) -> tuple[int, Slots]:
    bucket_by = table.spec.bucket_by
    return tuple(
        batch.selectExpr(
            "count(1)", slots_sql(bucket_by) if bucket_by else "NULL"
        ).first()
    )
