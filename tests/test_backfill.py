"""Tests comparing a backfilled warehouse with one refreshed incrementally after every batch."""

import pytest

from pitchmart.cli import main
from pitchmart.registry import run_report
from pitchmart.sources.archive import Archive
from pitchmart.sources.feeds import MATCH_RESULTS, PLAYER_STATS
from pitchmart.warehouse.model import STAR_SCHEMA
from pitchmart.warehouse.star import ArchiveStar, StoredStar
from pitchmart.warehouse.store import Warehouse
from tests.archives import generate_edge_case_tables, write_archive
from tests.scenario import DAYS
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Create an archive of edge-case rows split across three load dates in line ID order."""
    tables = generate_edge_case_tables(seed=2)
    for name in ("match_results", "player_stats"):
        tables[name] = [
            (line_id, DAYS[max(line_id, 0) * 3 // 10**13], *rest)
            for line_id, _, *rest in tables[name]
        ]
    return Archive(spark, write_archive(tmp_path_factory.mktemp("archive"), **tables))


@pytest.fixture(scope="module")
def rebuilt(spark, archive, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("rebuilt"))
    assert main(["rebuild", "--warehouse", root, "--archive", archive.folder]) == 0
    return Warehouse(spark, root)


@pytest.mark.parametrize(
    "name", ["home_away_goals", "dashboard_cube", "head_to_head", "transfer_flows"]
)
def test_warehouse_reports_match_archive_reports(spark, archive, rebuilt, name):
    stored_star = StoredStar(rebuilt)
    archive_star = ArchiveStar(spark, archive.folder)
    assert collect_sorted_rows(run_report(name, stored_star)) == collect_sorted_rows(
        run_report(name, archive_star)
    )


def test_cli_runs_query_on_archive(spark, archive, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "check_column_rules" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "check_column_rules",
                "--archive",
                archive.folder,
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
