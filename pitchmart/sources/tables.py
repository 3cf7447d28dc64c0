"""Versioned Parquet tables, updated with the write-audit-publish pattern.

Spark cannot overwrite a folder that it is reading, and an interrupted overwrite loses the old rows. Every write
therefore goes to a new folder, is audited there, and becomes visible only once a numbered JSON manifest lists it. A job
that fails before publishing leaves the table unchanged. One writer per table is assumed, and nothing is ever deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pitchmart.sources import files
from pitchmart.sources.feeds import to_ddl
from pitchmart.sources.scratch import write_with_metrics

WriteValidator = Callable[[DataFrame, DataFrame], None]
# A value hashes to one of NUM_SLOTS slots, and a bucketed table maps each slot to a bucket. None selects all slots.
Slots = Collection[int] | None
NUM_SLOTS = 4096
MIN_BUCKETS = 8
ROWS_PER_BUCKET = 250_000
MOST_FILES_PER_BUCKET = 8


def slots_sql(column: str) -> str:
    """Return a SQL aggregate that collects the distinct hash slots of a column's values."""
    return f"collect_set(pmod(xxhash64({column}), {NUM_SLOTS}))"


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and storage layout of a table.

    ``key`` is the primary key. ``references`` maps a foreign key to the table whose first key column it references;
    a foreign key is nullable unless it is listed in ``not_null``. ``sequence`` names a column whose high-water mark is
    tracked, so that new ids can be assigned without a scan. ``bucket_by`` hash-buckets the table on a column, so that
    changing a few values rewrites few files; rows with the same primary key must have the same value in that column.
    """

    namespace: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    references: Mapping[str, TableSpec] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    partition_by: str | None = None
    sequence: str | None = None
    bucket_by: str | None = None

    def __str__(self) -> str:
        return f"{self.namespace}.{self.name}"

    @property
    def no_rows_sql(self) -> str:
        """A query that returns an empty result with the table's schema."""
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {name}' for name, dtype in self.columns.items())} LIMIT 0"


@dataclass(frozen=True)
class Version:
    """A published table snapshot. ``notes`` holds bookmarks that must be committed atomically with the rows."""

    number: int = 0
    schema: str = ""
    folders: Sequence[str] = ()
    rows: int = 0
    highest: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)
    buckets: int = 0

    @property
    def writes(self) -> set[str]:
        """The top-level write folders, without the partition subfolders included in ``folders``."""
        return {folder.split("/")[0] for folder in self.folders}

    @property
    def partitions(self) -> set[str]:
        """The values of the non-empty partitions, or the numbers of the non-empty buckets."""
        return set(map(_parse_partition_value, self.folders))

    def folders_of(self, slots: Slots) -> Sequence[str]:
        """Return the folders of the buckets that contain the given hash slots."""
        if slots is None or not self.buckets:
            return self.folders
        bucket_ids = {str(slot % self.buckets) for slot in slots}
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in bucket_ids
        ]


class Table:
    """A versioned Parquet table.

    ``audit`` can reject a write by raising. It receives the new rows and the existing rows whose keys could conflict.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        audit: WriteValidator | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.namespace}/{spec.name}"
        self._audit = audit
        self._latest = Version()

    def version(self, number: int | None = None) -> Version:
        """Return a published version, by default the latest. Version 0 represents the table before its creation."""
        cached = self._latest
        if number is None:
            self._latest = latest = self.version(self._last_number(cached.number))
            return latest
        if number in (0, cached.number):
            return cached if number else Version()
        return Version(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/_versions/{number:09d}.json")
            )
        )

    def read(
        self, version: Version | None = None, since: int = 0, slots: Slots = None
    ) -> DataFrame:
        """Read a version of the table, by default the latest.

        ``since`` selects only rows written or rewritten after that version; ``slots`` prunes to the matching buckets.
        """
        older = set(self.version(since).folders)
        return self._read(
            [
                folder
                for folder in (version or self.version()).folders_of(slots)
                if folder not in older
            ]
        )

    def slots_written(self, version: Version, since: int) -> Slots:
        """Return one hash slot for each bucket written after version ``since``."""
        new_folders = set(version.folders) - set(self.version(since).folders)
        return (
            {int(_parse_partition_value(folder)) for folder in new_folders}
            if version.buckets
            else None
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self.version().number == 0:
            self._publish(Version(1, to_ddl(self.spec.columns)))

    def append(self, rows: DataFrame, **notes: Any) -> int:
        """Append rows. Like the other writes, return the net change in row count and skip publishing a no-op."""
        return self._write(rows, notes, dropped=lambda added: [])

    def replace(self, rows: DataFrame, **notes: Any) -> int:
        """Overwrite the table with the given rows, which may be derived from the table itself."""
        return self._write(rows, notes, dropped=None)

    def replace_partitions(
        self, rows: DataFrame, emptied: Collection[str] = (), **notes: Any
    ) -> int:
        """Overwrite the partitions present in ``rows`` or listed in ``emptied``, leaving the others unchanged."""

        def get_replaced_folders(added: Sequence[str]) -> list[str]:
            partitions = {*map(_parse_partition_value, added), *emptied}
            return [
                folder
                for folder in self.version().folders
                if _parse_partition_value(folder) in partitions
            ]

        return self._write(rows, notes, get_replaced_folders)

    def rewrite(
        self,
        slots: Slots,
        transform: Callable[[DataFrame], DataFrame],
        in_parts: bool = False,
        **notes: Any,
    ) -> int:
        """Rewrite the buckets containing ``slots`` by applying ``transform``, which may add rows only in those slots.

        A table that has outgrown its bucket count is fully rewritten into more buckets. Set ``in_parts`` if
        ``transform`` preserves the input partitioning or repartitions by :meth:`part_sql`. The rows are then written
        without another shuffle, unless small files need compacting.
        """
        version = self.version()
        is_full = slots is None or version.buckets < _compute_bucket_count(version.rows)
        existing = self.read(version, slots=None if is_full else slots)
        buckets = (
            _compute_bucket_count(version.rows)
            if is_full
            else len(version.folders_of(slots))
        )
        skip_shuffle = (
            in_parts and len(existing.inputFiles()) <= MOST_FILES_PER_BUCKET * buckets
        )
        return self._write(
            transform(existing),
            notes,
            None if is_full else lambda added: version.folders_of(slots),
            skip_shuffle,
        )

    def part_sql(self, added_rows: int) -> str:
        """Return SQL that hashes existing and added rows into bucket-sized partitions, each within one bucket."""
        return f"pmod(xxhash64({self.spec.bucket_by}), {_compute_bucket_count(self.version().rows + added_rows)})"

    def recent_writes(self) -> set[str]:
        """Return the non-empty write folders added since the last :meth:`merge_recent_writes`."""
        version = self.version()
        return version.writes - self.version(version.notes.get("merged_in", 0)).writes

    def merge_recent_writes(self) -> None:
        """Compact the recent writes into one, with evenly sized files. No row is modified or compacted twice."""
        version = self.version()
        recent = self.recent_writes()
        folders = [
            folder for folder in version.folders if folder.split("/")[0] in recent
        ]
        rows = self._read(folders).hint(
            "rebalance", *filter(None, [self.spec.partition_by])
        )
        self._write(
            rows, {"merged_in": version.number + 1}, dropped=lambda added: folders
        )

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the latest version, for cleanup by a retention policy."""
        used = self.version().writes
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("write=") and name not in used
        ]

    def _write(
        self,
        rows: DataFrame,
        notes: Mapping[str, Any],
        dropped: Callable[[Sequence[str]], Sequence[str]] | None,
        skip_shuffle: bool = False,
    ) -> int:
        """Write, audit and publish rows, replacing the folders returned by ``dropped``, or all if it is None."""
        spec, base = self.spec, self.version()
        rows = rows.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in spec.columns.items()
            ]
        )
        buckets = (
            _compute_bucket_count(base.rows)
            if spec.bucket_by and not (dropped and base.rows)
            else base.buckets
        )
        if buckets:
            rows = rows.selectExpr(
                "*", f"pmod(xxhash64({spec.bucket_by}), {buckets}) AS bucket"
            )
            rows = rows if skip_shuffle else rows.hint("rebalance", "bucket")
        folder = f"write=v{base.number + 1}-{uuid4().hex[:12]}"
        partition_by = "bucket" if buckets else spec.partition_by
        bounds = {
            "lowest": f"min({spec.sequence or 0})",
            "highest": f"max({spec.sequence or 0})",
        }
        metrics = write_with_metrics(
            rows,
            f"{self.path}/{folder}",
            partition_by,
            "zstd",
            row_count="count(1)",
            **bounds,
        )

        added = (
            (self._leaves(folder) if partition_by else [folder])
            if metrics["row_count"]
            else []
        )
        removed = set(dropped(added) if dropped else base.folders)
        retained = [folder for folder in base.folders if folder not in removed]
        notes = {**base.notes, **notes}
        if base.number and not added and not removed and notes == base.notes:
            return 0
        if added and self._audit:
            keys_are_new = (
                spec.sequence in spec.key and (metrics["lowest"] or 0) > base.highest
            )
            overlapping = (
                set(
                    base.folders_of(
                        [int(_parse_partition_value(path)) for path in added]
                        if buckets
                        else None
                    )
                )
                - removed
            )
            self._audit(
                self._read(added),
                self._read([] if keys_are_new else sorted(overlapping)),
            )

        retained_count = (
            base.rows - (self._read(sorted(removed)).count() if removed else 0)
            if retained
            else 0
        )
        max_sequence = max(base.highest if retained else 0, metrics["highest"] or 0)
        row_count = retained_count + metrics["row_count"]
        self._publish(
            Version(
                base.number + 1,
                to_ddl(spec.columns),
                [*retained, *added],
                row_count,
                max_sequence,
                notes,
                buckets,
            )
        )
        return row_count - base.rows

    def _last_number(self, last_known: int) -> int:
        """Find the latest version number by exponential search. Numbers have no gaps, so no file listing is needed."""

        def is_published(number: int) -> bool:
            return files.exists(self.spark, f"{self.path}/_versions/{number:09d}.json")

        step = 1
        while is_published(last_known + step):
            last_known, step = last_known + step, 2 * step
        while step := step // 2:
            last_known += step * is_published(last_known + step)
        return last_known

    def _publish(self, version: Version) -> None:
        manifest = json.dumps(asdict(version), indent=1)
        files.create_text_file(
            self.spark, f"{self.path}/_versions", f"{version.number:09d}.json", manifest
        )
        self._latest = version

    def _leaves(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
            if "=" in name
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        columns = self.spec.columns
        if not folders:
            return self.spark.sql(self.spec.no_rows_sql)
        reader = self.spark.read.schema(to_ddl(columns))
        if self.spec.partition_by:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        ).selectExpr(*columns)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _compute_bucket_count(rows: int) -> int:
    """Return the bucket count for a row count. It is a power of two, so each hash slot maps to exactly one bucket."""
    return min(max(1 << (rows // ROWS_PER_BUCKET).bit_length(), MIN_BUCKETS), NUM_SLOTS)
