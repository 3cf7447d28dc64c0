"""Split archived rows into batches to replay a load's history. Each row belongs to exactly one batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame


def split_by_run_date(
    rows: DataFrame, run_dates: Sequence[date]
) -> Iterator[tuple[date, DataFrame]]:
    """Pair each run date with the rows delivered since the previous run. The last run gets all remaining rows."""
    bounds = [f"DATE '{run_date}'" for run_date in run_dates[:-1]]
    return zip(run_dates, _split_by_bounds(rows, "load_date", bounds))


def split_by_line_id(rows: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Split rows into batches covering equal ranges of ``line_id``, oldest first."""
    return _split_by_bounds(
        rows,
        "line_id",
        [str(bound) for bound in _compute_range_bounds(rows, "line_id", num_batches)],
    )


def split_by_load_date(rows: DataFrame, num_batches: int = 2) -> list[DataFrame]:
    """Split rows into batches covering equal ranges of ``load_date``, oldest first."""
    bounds = _compute_range_bounds(rows, "unix_date(load_date)", num_batches)
    return _split_by_bounds(
        rows, "load_date", [f"date_from_unix_date({bound})" for bound in bounds]
    )


def _compute_range_bounds(
    rows: DataFrame, value_sql: str, num_ranges: int
) -> list[int]:
    low, high = rows.selectExpr(
        f"coalesce(min({value_sql}), 0)", f"coalesce(max({value_sql}), 0)"
    ).first()
    return [low + (high - low) * index // num_ranges for index in range(1, num_ranges)]


def _split_by_bounds(
    rows: DataFrame, column: str, bounds: Sequence[str]
) -> list[DataFrame]:
    return [
        rows.filter(f"{column} > {low}" if low else "true").filter(
            f"{column} <= {high}" if high else "true"
        )
        for low, high in pairwise([None, *bounds, None])
    ]
