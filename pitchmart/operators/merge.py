"""Row-level merge operations that apply a batch to stored rows and return the new state. Key matching is null-safe."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from pitchmart.sources.scratch import materialize

# A batch counts as small if its 8-byte key hashes can be broadcast and the table is several times larger.
SMALL_BATCH_ROWS = 2_000_000
SMALL_BATCH_FRACTION = 1 / 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, using a balanced tree to keep query planning fast."""
    dfs = list(dfs)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:])) if mid else dfs[0]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the key columns from the left side."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not already stored."""
    return join_null_safe(batch, stored.selectExpr(*keys), keys, "left_anti")


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    partition_sql: str | None = None,
) -> DataFrame:
    """Replace stored rows whose key is in the batch, insert new rows and keep all other stored rows.

    For ``partition_sql``, see :func:`with_max_per_key`.
    """
    tagged_df = stored.selectExpr("*", "false AS _fresh").unionByName(
        batch.selectExpr(*stored.columns, "true AS _fresh")
    )
    return (
        with_max_per_key(tagged_df, keys, "_fresh", "_sent", partition_sql)
        .filter("_fresh = _sent")
        .select(*stored.columns)
    )


def with_max_per_key(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    partition_sql: str | None,
) -> DataFrame:
    """Add the maximum ``value`` per key as ``output_col``. Each key is expected to have few rows.

    ``partition_sql`` is an optional SQL expression over the keys. Unlike a join, the window can leave the output
    partitioned by it, ready to be written.
    """
    if partition_sql:
        df = df.withColumn("_part", expr(partition_sql)).repartition("_part")
        keys = [*keys, "_part"]
    return df.withColumn(
        output_col, expr(f"max({value}) OVER (PARTITION BY {', '.join(keys)})")
    ).drop("_part")


def update_matched(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching stored rows with the non-key columns of ``updates``, which must have one row per key."""
    update_cols = [name for name in updates.columns if name not in keys]
    joined_df = join_null_safe(
        stored,
        updates.selectExpr(*keys, f"struct({', '.join(update_cols)}) AS _new"),
        keys,
        "left",
    )
    assignments = {
        name: f"if(_new IS NULL, {name}, _new.{name}) AS {name}" for name in update_cols
    }
    return joined_df.selectExpr(
        *[assignments.get(name, name) for name in stored.columns]
    )


def filter_partitions(stored: DataFrame, column: str, values: Collection) -> DataFrame:
    """Return the stored rows in the given partitions, using a literal filter to enable partition pruning."""
    predicate = col(column).isin([value for value in values if value is not None])
    return stored.filter(
        predicate | col(column).isNull() if None in values else predicate
    )


def count_rows_per_day(batch: DataFrame, date_col: str) -> dict[str | None, int]:
    """Return row counts keyed by ``yyyy-MM-dd`` date. With one entry per date, the result is safe to collect."""
    return dict(
        batch.groupBy(date_col)
        .count()
        .selectExpr(f"string({date_col})", "count")
        .collect()
    )


def filter_by_dates(
    stored: DataFrame, date_col: str, year_col: str, dates: Collection[str | None]
) -> DataFrame:
    """Return the stored rows on the given dates from a table partitioned by the year of ``date_col``."""
    years = {day and int(day.rsplit("-", 2)[0]) for day in dates}
    return filter_partitions(stored, year_col, years).filter(
        f"{date_col} IN ({_date_literals_sql(dates)}) OR {date_col} IS NULL"
    )


def build_key_prefilter(batch: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches the batch's broadcast key hashes. Hash collisions can cause false positives."""
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    return key_hash.isin(broadcast(batch.select(key_hash)))


def split_by_batch_keys(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    stored_rows: int,
    batch_rows: int,
    also: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into candidates that may match a batch key and rows that definitely do not.

    Merging shuffles the stored rows. That is wasteful for a small batch, so its key hashes are broadcast to filter out
    most stored rows during the scan. For larger batches, every row is a candidate. Key types must match on both sides.
    Rows that satisfy ``also``, which must never evaluate to null, are always included as candidates in the same scan.
    """
    if batch_rows > min(SMALL_BATCH_ROWS, stored_rows * SMALL_BATCH_FRACTION):
        return stored, stored.limit(0)
    if also is not None:
        is_candidate = also | build_key_prefilter(batch, keys)
        return stored.filter(is_candidate), stored.filter(~is_candidate)
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes_df = broadcast(batch.selectExpr(f"{key_hash} AS _hash"))
    condition = expr(f"{key_hash} = _hash")
    return stored.join(hashes_df, condition, "left_semi"), stored.join(
        hashes_df, condition, "left_anti"
    )


def get_candidate_keys_by_day(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    date_col: str,
    year_col: str,
) -> DataFrame:
    """Return the stored keys that may occur in a batch. ``date_col`` must be in ``keys``; see :func:`filter_by_dates`.

    A few late-arriving rows can touch most historical dates. Even a large batch is sparse on those dates, so they are
    prefiltered with :func:`split_by_batch_keys`, most selective first. Other dates are kept in full. A small result is
    materialized so that downstream counts, sampling and shuffles do not each rescan the history.
    """
    batch_counts = count_rows_per_day(batch, date_col)
    stored_counts = count_rows_per_day(
        filter_by_dates(stored, date_col, year_col, batch_counts), date_col
    )
    ratios = {
        day: batch_counts[day] / stored_counts[day]
        for day in stored_counts
        if day in batch_counts
    }
    sparse_days = sorted(
        (day for day in ratios if ratios[day] <= SMALL_BATCH_FRACTION), key=ratios.get
    )
    sparse_days = [
        day
        for day, total in zip(
            sparse_days, accumulate(map(batch_counts.get, sparse_days))
        )
        if total <= SMALL_BATCH_ROWS
    ]
    stored = filter_by_dates(stored, date_col, year_col, ratios).select(*keys)
    if not sparse_days:
        return stored
    is_sparse = expr(
        f"if({date_col} IS NULL, {None in sparse_days}, nvl({date_col} IN ({_date_literals_sql(sparse_days)}), false))"
    )
    sparse_stored_rows = sum(map(stored_counts.get, sparse_days))
    sparse_batch_rows = sum(map(batch_counts.get, sparse_days))
    candidates_df, _ = split_by_batch_keys(
        stored,
        batch.filter(is_sparse),
        keys,
        sparse_stored_rows,
        sparse_batch_rows,
        also=~is_sparse,
    )
    unfiltered_rows = sum(map(stored_counts.get, ratios)) - sparse_stored_rows
    return (
        materialize(candidates_df)
        if unfiltered_rows <= sparse_stored_rows * SMALL_BATCH_FRACTION
        else candidates_df
    )


def _date_literals_sql(dates: Iterable[str | None]) -> str:
    return ", ".join(f"DATE '{day}'" for day in dates if day) or "NULL"
