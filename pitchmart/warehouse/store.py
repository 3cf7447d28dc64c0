"""A file-based warehouse whose tables enforce their declared key constraints on write."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pitchmart.operators.constraints import find_key_violations, find_unmatched_rows
from pitchmart.operators.merge import union_all
from pitchmart.session import can_broadcast
from pitchmart.sources.scratch import create_scratch_folder
from pitchmart.sources.tables import Table, TableSpec


class IntegrityError(Exception):
    """Raised when a write violates a primary key, foreign key or not-null constraint."""


class Warehouse:
    """The tables under ``root``, with one folder per namespace.

    ``notify`` is called with a subject and a message after every job, for email, chat or paging. ``viewed`` holds the
    SQL statement of each catalog view that this instance has published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        notify: Callable[[str, str], None] | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.notify = notify
        self.viewed: dict[str, str] = {}
        self._tables: dict[int, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space for trial loads. It lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``. The instance is cached because it tracks its latest version."""
        table = Table(
            self.spark,
            self.root,
            spec,
            audit=partial(self._enforce, spec) if spec.key else None,
        )
        return self._tables.setdefault(id(spec), table)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current snapshot, empty if it was never written. Later writes do not affect the result."""
        return self.table(spec).read()

    def offenders(
        self, spec: TableSpec, df: DataFrame, existing_df: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Map each declared constraint to a DataFrame whose ``row_count`` sums to the number of violating rows.

        ``existing_df`` holds previously validated rows and is only used to detect duplicate primary keys. Foreign key
        values are aggregated before the lookup, so a hot key adds only one row to the shuffle.
        """
        combined_df = df if existing_df is None else df.union(existing_df)
        violations = {
            f"primary key ({', '.join(spec.key)})": find_key_violations(
                combined_df, spec.key
            )
        }
        for column, parent in spec.references.items():
            child_df = (
                df if column in spec.not_null else df.filter(f"{column} IS NOT NULL")
            )
            orphans_df = find_unmatched_rows(
                child_df.groupBy(column).count(),
                column,
                self.read(parent),
                parent.key[0],
            )
            violations[_format_foreign_key_rule(spec, column)] = orphans_df.selectExpr(
                "count AS row_count"
            )
        return violations

    def _enforce(self, spec: TableSpec, df: DataFrame, existing_df: DataFrame) -> None:
        broadcast_keys = self._small_parents(spec)
        remaining_refs = {
            column: parent
            for column, parent in spec.references.items()
            if column not in broadcast_keys
        }
        violations = self.offenders(
            replace(spec, references=remaining_refs), df, existing_df
        )
        count_dfs = [
            rule_df.selectExpr(f"'{rule}' AS rule", "row_count")
            for rule, rule_df in violations.items()
        ]
        if broadcast_keys:
            count_dfs.append(_count_foreign_key_violations(spec, df, broadcast_keys))
        violation_counts = sorted(
            union_all(count_dfs).groupBy("rule").sum("row_count").collect()
        )
        if violation_counts:
            raise IntegrityError(
                f"{spec}: "
                + "; ".join(
                    f"{count} rows break {rule}" for rule, count in violation_counts
                )
            )

    def _small_parents(self, spec: TableSpec) -> dict[str, DataFrame]:
        """Return the broadcastable parent keys by foreign key column, provided at least two can share a scan."""
        parent_keys = {
            column: self.read(parent).select(parent.key[0])
            for column, parent in spec.references.items()
        }
        broadcast_keys = {
            column: keys_df
            for column, keys_df in parent_keys.items()
            if can_broadcast(keys_df)
        }
        return broadcast_keys if len(broadcast_keys) > 1 else {}


def _count_foreign_key_violations(
    spec: TableSpec, df: DataFrame, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Check several foreign keys in a single scan and return the ``row_count`` of each violated ``rule``."""
    match_flags = {
        f"{column}_found": col(column).isin(keys_df)
        for column, keys_df in parent_keys.items()
    }
    violation_exprs = {
        _format_foreign_key_rule(
            spec, column
        ): f"count({1 if column in spec.not_null else column}) - count_if({column}_found)"
        for column in parent_keys
    }
    counts_df = df.withColumns(match_flags).agg(
        *[expr(sql).alias(rule) for rule, sql in violation_exprs.items()]
    )
    return counts_df.unpivot([], list(violation_exprs), "rule", "row_count").filter(
        "row_count > 0"
    )


def _format_foreign_key_rule(spec: TableSpec, column: str) -> str:
    return f"{column} references {spec.references[column].name}"
