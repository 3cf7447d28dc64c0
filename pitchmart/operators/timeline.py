"""Point-in-time queries over a log of upserts, without replaying it day by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from pitchmart.operators.picks import prepend_key_hash, last_per_key


def build_validity_intervals(
    changelog: DataFrame,
    keys: Sequence[str],
    date_col: str = "load_date",
    order_by: str = "line_id",
) -> DataFrame:
    """Return each key's latest row as of the end of each day, with a half-open ``[valid_from, valid_to)`` interval.

    A row that arrives after a newer one is dropped. Rows are first deduplicated per key and day, so the size of each
    window partition is bounded by the number of days.
    """
    window = f"OVER (PARTITION BY _key_hash, {', '.join(keys)} ORDER BY {date_col})"
    output_cols = [name for name in changelog.columns if name != date_col]
    return (
        last_per_key(changelog, [*keys, date_col], [order_by])
        .selectExpr("*", f"{prepend_key_hash(keys)[0]} AS _key_hash")
        .selectExpr("*", f"max({order_by}) {window} AS _newest")
        .filter(f"{order_by} = _newest")
        .selectExpr(
            *output_cols,
            f"{date_col} AS valid_from",
            f"lead({date_col}) {window} AS valid_to",
        )
    )


def on_days(spans: DataFrame, days: Column, name: str) -> DataFrame:
    """Explode each validity interval into one row per date in the ``days`` array that falls within it."""
    in_interval = "day -> day >= valid_from AND (valid_to IS NULL OR day < valid_to)"
    return spans.withColumn("_days", days).selectExpr(
        *spans.columns, f"explode(filter(_days, {in_interval})) AS {name}"
    )
