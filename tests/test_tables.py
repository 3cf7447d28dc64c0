"""Tests for versioned tables and checkpoint storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pitchmart.session import run_concurrently
from pitchmart.sources import files, tables
from pitchmart.sources.scratch import materialize, get_checkpoint_root, short_lived_pins
from pitchmart.sources.tables import Table, TableSpec, slots_sql
from pitchmart.warehouse.store import IntegrityError
from tests.support import create_df, collect_sorted_rows

PARENTS = TableSpec(
    "test",
    "parents",
    {"id": "bigint", "part": "int"},
    key=("id",),
    partition_by="part",
    sequence="id",
)
CHILDREN = TableSpec(
    "test",
    "children",
    {"id": "bigint", "mother": "bigint", "friend": "bigint"},
    key=("id",),
    references={"mother": PARENTS, "friend": PARENTS},
    not_null=("mother",),
)


@pytest.fixture
def parents(spark, warehouse):
    table = warehouse.table(PARENTS)
    table.append(create_df(spark, PARENTS.columns, [(1, 10), (2, 20), (3, None)]))
    return table


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(PARENTS).dtypes == list(PARENTS.columns.items())
    assert collect_sorted_rows(warehouse.read(PARENTS)) == []


def test_append_tracks_row_count_and_creates_version_only_on_change(spark, parents):
    before = parents.read()
    assert parents.append(create_df(spark, PARENTS.columns, [(9, 10)]), bookmark=5) == 1
    assert parents.append(create_df(spark, PARENTS.columns, [])) == 0

    version = parents.version()
    assert (version.number, version.rows, version.highest, version.notes) == (
        2,
        4,
        9,
        {"bookmark": 5},
    )
    assert collect_sorted_rows(parents.read(since=1)) == [(9, 10)]
    assert (
        collect_sorted_rows(before)
        == collect_sorted_rows(parents.read(parents.version(1)))
        == [(1, 10), (2, 20), (3, None)]
    )


def test_latest_version_is_found_without_linear_scan(spark, warehouse, monkeypatch):
    table = warehouse.table(PARENTS)
    Path(table.path, "_versions").mkdir(parents=True)
    for number in range(1, 10_001):
        Path(table.path, "_versions", f"{number:09d}.json").write_text(
            f'{{"number": {number}}}'
        )
    calls, exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or exists(*args)
    )
    monkeypatch.delattr(files, "list_names")

    assert table.version().number == 10_000 and len(calls) < 30
    calls.clear()
    assert table.version().number == 10_000 and len(calls) == 1


def test_rewrite_replaces_single_bucket_and_rebuckets_as_table_grows(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(
        TableSpec("test", "bucketed", {"id": "bigint"}, key=("id",), bucket_by="id")
    )
    table.append(spark.range(200))
    (slots,) = spark.range(7, 8).selectExpr(slots_sql("id")).first()
    before = set(table.version().folders)
    assert table.rewrite(slots, lambda stored: stored.filter("id != 7")) == -1
    assert len(before - set(table.version().folders)) == 1

    monkeypatch.setattr(tables, "ROWS_PER_BUCKET", 10)
    assert table.rewrite(slots, lambda stored: stored.union(spark.range(7, 8))) == 1
    assert table.version().buckets == 32 and collect_sorted_rows(table.read()) == list(
        zip(range(200))
    )
    assert (7,) in collect_sorted_rows(table.read(slots=slots)) and table.read(
        slots=slots
    ).count() < 20
    with pytest.raises(IntegrityError, match="primary key"):
        table.append(spark.range(7, 8))


def test_replace_can_read_from_target_table(parents):
    assert parents.replace(parents.read().filter("id < 3")) == -1
    assert collect_sorted_rows(parents.read()) == [(1, 10), (2, 20)]
    assert parents.version().highest == 2
    assert len(parents.unused_folders()) == 1


def test_replace_partitions_preserves_files_in_other_partitions(spark, parents):
    unaffected_files = {
        path for path in parents.read().inputFiles() if "part=10" not in path
    }
    assert (
        parents.replace_partitions(
            create_df(spark, PARENTS.columns, [(7, 10), (8, 10)])
        )
        == 1
    )
    assert collect_sorted_rows(parents.read()) == [(2, 20), (3, None), (7, 10), (8, 10)]
    assert unaffected_files < set(parents.read().inputFiles())


def test_failed_write_preserves_existing_rows(spark, parents):
    failing = spark.range(100, numPartitions=4).selectExpr(
        "id", "if(id = 99, raise_error('disk full'), 1) AS part"
    )
    with pytest.raises(Exception, match="disk full"):
        parents.replace(failing)
    assert collect_sorted_rows(parents.read(), "id") == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([(1, 1, None), (1, 2, None)], r"2 rows break primary key \(id\)"),
        ([(None, 1, None)], "primary key"),
        ([(1, 1, 99)], "friend references parents"),
        ([(1, None, 1)], "mother references parents"),
    ],
)
def test_constraint_violations_prevent_commit(
    spark, warehouse, parents, rows, complaint
):
    children = warehouse.table(CHILDREN)
    with pytest.raises(IntegrityError, match=complaint):
        children.append(create_df(spark, CHILDREN.columns, [(50, 1, None), *rows]))
    assert children.version().number == 0


def test_append_rejects_existing_primary_key(spark, parents):
    with pytest.raises(IntegrityError, match="primary key"):
        parents.append(create_df(spark, PARENTS.columns, [(3, 30), (4, 30)]))
    assert parents.append(create_df(spark, PARENTS.columns, [(0, 30), (4, 30)])) == 2


def test_concurrent_write_conflict_is_detected(spark, warehouse, parents):
    def append_concurrently(*_):
        parents.append(create_df(spark, PARENTS.columns, [(4, 10)]))

    slow_writer = Table(spark, warehouse.root, PARENTS, audit=append_concurrently)
    with pytest.raises(FileExistsError):
        slow_writer.append(create_df(spark, PARENTS.columns, [(5, 10)]))
    assert collect_sorted_rows(parents.read(), "id") == [(1,), (2,), (3,), (4,)]


def test_checkpoints_use_shared_root_and_temporary_ones_are_removed(spark):
    persistent_df = materialize(spark.range(3))
    with short_lived_pins(spark):
        [temp_file] = run_concurrently(
            spark, lambda: to_local_path(materialize(spark.range(3)).inputFiles()[0])
        )
        assert temp_file.exists()
    assert (
        temp_file.is_relative_to(to_local_path(get_checkpoint_root(spark)))
        and not temp_file.exists()
    )
    assert persistent_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(5).count())
        )
    assert finished == [5]
