"""Type 6 slowly changing dimensions: dated versions (type 2), previous-value columns (type 3) and overwrites (type 1).

Each member has a durable id, and its versions are numbered from 1. A tracked attribute ``x`` is stored as ``curr_x``
and ``prev_x``. Validity intervals are half-open: a version's ``valid_to`` equals the next version's ``valid_from``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchmart.operators.merge import with_max_per_key
from pitchmart.operators.ordering import number_rows
from pitchmart.sources.scratch import materialize


def compare_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, tracked: Sequence[str]
) -> DataFrame:
    """Return the new (``is_new``) and changed members of ``new_df``, with ``old_x`` and ``new_x`` columns."""
    before = old_df.selectExpr(
        key, "true AS _known", *[f"{name} AS old_{name}" for name in tracked]
    )
    after = new_df.selectExpr(key, *[f"{name} AS new_{name}" for name in tracked])
    is_unchanged = " AND ".join(f"old_{name} <=> new_{name}" for name in tracked)
    compared = (
        after.join(before, key, "left")
        .selectExpr("*", "_known IS NULL AS is_new")
        .drop("_known")
    )
    return compared.filter(f"is_new OR NOT ({is_unchanged})")


def build_scd2_history(
    snapshots: DataFrame,
    key: str,
    date_col: str,
    tracked: Sequence[str],
    overwritten: Sequence[str] = (),
) -> DataFrame:
    """Build the full version history, without ids, from snapshots with one row per member and day.

    The size of each window partition is bounded by the number of days.
    """
    window = f"PARTITION BY {key} ORDER BY {date_col}"
    compared = snapshots.selectExpr(
        key,
        date_col,
        f"row_number() OVER ({window}) = 1 AS _first",
        *[f"{name} AS curr_{name}" for name in tracked],
        *[f"lag({name}) OVER ({window}) AS prev_{name}" for name in tracked],
        *[
            f"last({name}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS {name}"
            for name in overwritten
        ],
    )
    is_unchanged = " AND ".join(f"prev_{name} <=> curr_{name}" for name in tracked)
    return compared.filter(f"_first OR NOT ({is_unchanged})").selectExpr(
        key,
        f"row_number() OVER ({window}) AS version",
        *overwritten,
        *[f"{prefix}_{name}" for name in tracked for prefix in ("prev", "curr")],
        f"{date_col} AS valid_from",
        f"lead({date_col}) OVER ({window}) AS valid_to",
        f"lead({date_col}) OVER ({window}) IS NULL AS is_current",
    )


@dataclass(frozen=True)
class VersionedDimension:
    """A type 6 dimension, defined by its id, its non-null natural key, and its tracked and overwritten attributes."""

    id: str
    key: str
    tracked: tuple[str, ...]
    overwritten: tuple[str, ...] = ()

    def apply(
        self,
        dimension: DataFrame,
        snapshot: DataFrame,
        as_of: date,
        max_id: int,
        partition_expr: str | None = None,
    ) -> DataFrame:
        """Merge a snapshot with one row per member into the dimension. Members not in the snapshot are unchanged.

        If ``partition_expr``, a SQL expression over the key, is given, the result is partitioned by it.
        """
        new_members = self.newcomers(dimension, snapshot, as_of, max_id)
        # New members pass through revise() unchanged, which co-partitions them with the existing members.
        return self.revise(
            dimension.unionByName(new_members, allowMissingColumns=True),
            snapshot,
            as_of,
            partition_expr,
        )

    def newcomers(
        self, dimension: DataFrame, snapshot: DataFrame, as_of: date, max_id: int
    ) -> DataFrame:
        """Return version 1 of each new member, assigning ids after ``max_id`` in key order."""
        new_members = snapshot.selectExpr(
            self.key, *self.tracked, *self.overwritten
        ).join(dimension, self.key, "left_anti")
        return number_rows(new_members, [self.key], self.id, after=max_id).selectExpr(
            self.id,
            "1 AS version",
            self.key,
            *self.overwritten,
            *[f"NULL AS prev_{name}" for name in self.tracked],
            *[f"{name} AS curr_{name}" for name in self.tracked],
            f"DATE '{as_of}' AS valid_from",
            "date(NULL) AS valid_to",
            "true AS is_current",
        )

    def revise(
        self,
        dimension: DataFrame,
        snapshot: DataFrame,
        as_of: date,
        partition_expr: str | None = None,
    ) -> DataFrame:
        """Apply a snapshot to the existing members and return their versions.

        Runs in a single pass: a changed current row is exploded into the closed version and the next version. There is
        at most one version per day, so a second change that day amends the version, or removes it if it is a revert.
        """
        incoming = snapshot.selectExpr(
            self.key, f"struct({', '.join(self.tracked + self.overwritten)}) AS _new"
        )
        matches_current = " AND ".join(
            f"curr_{name} <=> _new.{name}" for name in self.tracked
        )
        matches_previous = " AND ".join(
            f"prev_{name} <=> _new.{name}" for name in self.tracked
        )
        actions = expr(f"""explode(CASE
                WHEN _new IS NULL THEN array('keep')
                WHEN {matches_current} THEN array(if(valid_to = DATE '{as_of}', 'reopen', 'keep'))
                WHEN NOT is_current THEN array('keep')
                WHEN valid_from != DATE '{as_of}' THEN array('close', 'open')
                WHEN version = 1 OR NOT ({matches_previous}) THEN array('amend')
            END)""")
        combined = dimension.selectExpr("*", "true AS _stored").unionByName(
            incoming, allowMissingColumns=True
        )
        return (
            with_max_per_key(combined, [self.key], "_new", "_new", partition_expr)
            .filter("_stored")
            .withColumn("_action", actions)
            .selectExpr(
                self.id,
                "if(_action = 'open', version + 1, version) AS version",
                self.key,
                *[
                    f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
                    for name in self.overwritten
                ],
                *[
                    f"if(_action = 'open', curr_{name}, prev_{name}) AS prev_{name}"
                    for name in self.tracked
                ],
                *[
                    f"if(_action IN ('open', 'amend'), _new.{name}, curr_{name}) AS curr_{name}"
                    for name in self.tracked
                ],
                f"if(_action = 'open', DATE '{as_of}', valid_from) AS valid_from",
                f"CASE _action WHEN 'close' THEN DATE '{as_of}' WHEN 'reopen' THEN NULL ELSE valid_to END AS valid_to",
                "is_current AND _action != 'close' OR _action = 'reopen' AS is_current",
            )
        )

    def rebuild(self, snapshots: DataFrame, date_col: str) -> DataFrame:
        """Rebuild the dimension from all daily snapshots in one pass. Equivalent to applying them in date order."""
        versions = materialize(
            build_scd2_history(
                snapshots, self.key, date_col, self.tracked, self.overwritten
            )
        )
        first_versions = versions.filter("version = 1").selectExpr(
            "valid_from", self.key
        )
        ids = number_rows(first_versions, ["valid_from", self.key], self.id).drop(
            "valid_from"
        )
        return versions.join(ids, self.key)
