"""End-to-end tests of the daily jobs, from CSV files to reports, with hand-calculated expected results."""

import shutil
from datetime import date
from decimal import Decimal
from inspect import signature

import pytest

from pitchmart.cli import main
from pitchmart.plans import steps
from pitchmart.plans.landing import land
from pitchmart.plans.restatement import restate_scores, get_restated_matches
from pitchmart.registry import REPORTS, run_report
from pitchmart.sources.feeds import (
    MATCH_RESULTS,
    PLAYER_STATS,
    SLICE_COLUMNS,
    STADIUM_COLUMNS,
    STANDINGS,
)
from pitchmart.sources.tables import Table
from pitchmart.warehouse import model
from pitchmart.warehouse.star import StoredStar
from pitchmart.warehouse.store import Warehouse
from tests.scenario import DAYS, STADIUMS, write_feed_file, write_daily_feeds
from tests.support import create_df, collect_sorted_rows

LATER_DATE = date(2031, 2, 1)
SCORES = ["2:0", "1:1", "0:3", "4:1"]


@pytest.fixture(scope="module")
def three_days(spark, tmp_path_factory):
    """Run the scenario through the CLI, loading explicit file paths on the first day and the inbox afterwards."""
    base_dir = tmp_path_factory.mktemp("three_days")
    inbox = base_dir / "inbox"
    stadiums_path = base_dir / "stadiums.csv"
    stadiums_path.write_text(
        "id,name\n" + "".join(f"{stadium_id},{name}\n" for stadium_id, name in STADIUMS)
    )

    def run_cli(command, day, *options):
        assert (
            main(
                [
                    command,
                    "--warehouse",
                    str(base_dir / "store"),
                    "--date",
                    str(day),
                    *map(str, options),
                ]
            )
            == 0
        )

    run_cli(
        "csv-load",
        DAYS[0],
        *[
            f"--{feed.replace('_', '-')}={path}"
            for feed, path in write_daily_feeds(inbox, 0).items()
        ],
    )
    run_cli("initial-load", DAYS[0], "--stadiums", stadiums_path)
    run_cli("refresh", DAYS[0])
    for day_index in (1, 2):
        write_daily_feeds(inbox, day_index)
        run_cli("csv-load", DAYS[day_index], "--inbox", inbox)
        run_cli("refresh", DAYS[day_index])
    return base_dir


@pytest.fixture
def loaded(spark, three_days, tmp_path):
    """Return a copy of the scenario's warehouse that a test can safely modify."""
    return Warehouse(spark, shutil.copytree(three_days / "store", tmp_path / "store"))


def snapshot_star_schema(warehouse):
    return {
        spec.name: collect_sorted_rows(warehouse.read(spec))
        for spec in model.STAR_SCHEMA
    }


def staged(warehouse, feed, *rows):
    return create_df(
        warehouse.spark,
        feed.columns,
        [(line_id, LATER_DATE, *row) for line_id, row in enumerate(rows, 1000)],
    )


def land_rows(warehouse, feed, *rows):
    return land(warehouse, feed, staged(warehouse, feed, *rows))


def get_latest_run(warehouse):
    return warehouse.read(model.RUN_LOG).orderBy("finished_at").tail(1)[0]


def test_dimensions(loaded):
    positions = [(1, "Defender"), (2, "Forward"), (3, "Goalkeeper"), (4, "Midfielder")]
    assert collect_sorted_rows(loaded.read(model.POS_DIM)) == positions
    assert collect_sorted_rows(loaded.read(model.DATE_DIM), "year", "month", "day") == [
        (2030, 8, 14),
        (2030, 12, 26),
        (2031, 1, 2),
    ]
    assert collect_sorted_rows(loaded.read(model.PLAYER_DIM)) == [
        (1, 1, "Ada Roe", 11, None, 1, None, 2, DAYS[0], DAYS[1], False),
        (1, 2, "Ada Roe", 11, 1, 4, 2, 2, DAYS[1], DAYS[2], False),
        (1, 3, "Ada Roe", 11, 4, 4, 2, 4, DAYS[2], None, True),
        (2, 1, "Bo Lind", 4, None, 4, None, 1, DAYS[0], None, True),
        (3, 1, "Cy Núñez", 7, None, 2, None, 4, DAYS[1], None, True),
        (4, 1, "Di Wu", 1, None, 3, None, 3, DAYS[1], None, True),
    ]


def test_facts(loaded):
    assert collect_sorted_rows(loaded.read(model.PLAYER_FACT)) == [
        (1, 1, 2, 3, 1, Decimal("0.3333"), 0, 0),
        (1, 4, 2, 8, 3, Decimal("0.3750"), 1, Decimal("0.3333")),
        (1, 4, 4, 8, 3, Decimal("0.3750"), 1, Decimal("0.3333")),
        (2, 4, 1, 32, 1, Decimal("0.0313"), 0, 0),
        (3, 2, 4, 2, 0, 0, 0, 0),
        (4, 3, 3, 2, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(loaded.read(model.MATCH_FACT)) == [
        (1, 1, 4, date(2030, 8, 14), 1, 2, 0, "2:0", DAYS[0], 2030),
        (2, 2, 3, date(2030, 8, 14), 2, 1, 1, "1:1", DAYS[0], 2030),
        (3, 4, 1, date(2030, 12, 26), 4, 0, 3, "0:3", DAYS[1], 2030),
        (4, 1, 3, date(2031, 1, 2), 1, 4, 1, "4:1", DAYS[2], 2031),
    ]


def test_core_reports(loaded):
    def collect_report(name, *columns, **options):
        return collect_sorted_rows(
            run_report(name, StoredStar(loaded), **options), *columns
        )

    assert collect_report("home_away_goals") == [
        ("Eastmoor", 0, 0),
        ("Northgate", 6, 3),
        ("Southwick", 1, None),
    ]
    assert collect_report("stadium_goals") == [
        (1, "North Park", 7),
        (2, "King's Road", 3),
        (3, "South Lane", 2),
    ]
    assert collect_report("best_attackers", "place", "player_name", "goals") == [
        (1, "Ada Roe", 3),
        (2, "Bo Lind", 1),
        (3, "Cy Núñez", 0),
        (4, "Di Wu", 0),
    ]
    monthly_goals = collect_report(
        "team_goals_by_month", "row_no", "month", "goals", team="Northgate"
    )
    assert monthly_goals == [(1, 1, 4), (2, 8, 2), (3, 12, 3)]


def test_restatement_updates_only_matches_whose_latest_score_differs(loaded):
    before = collect_sorted_rows(loaded.read(model.MATCH_FACT))
    corrections_df = staged(
        loaded,
        MATCH_RESULTS,
        (date(2030, 8, 14), "Northgate", "2:2", "Eastmoor"),
        (date(2030, 8, 14), "Southwick", "5:5", "Westfell"),
        (date(2030, 8, 14), "Southwick", "01:1", "Westfell"),
    )
    assert [
        restate_scores(loaded, corrections_df).counts["match_fact"]["rows_updated"]
        for _ in range(2)
    ] == [1, 0]
    corrected_row = (1, 1, 4, date(2030, 8, 14), 1, 2, 2, "2:2", DAYS[0], 2030)
    assert collect_sorted_rows(loaded.read(model.MATCH_FACT)) == [
        corrected_row,
        *before[1:],
    ]
    assert collect_sorted_rows(get_restated_matches(loaded)) == [
        (date(2030, 8, 14), "Northgate", "Eastmoor", 2, 0, 2, 2, LATER_DATE, True)
    ]


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        (["status"], "warehouse.match_fact: version 4, 4 rows"),
        (["check"], "player_dim: one current version per name: ok"),
        (["dashboard"], "marts.dashboard_cube"),
        (
            [
                "report",
                "stadium_goals",
                "--team",
                "Westfell",
                "--stadium",
                "North Park",
            ],
            "|1|NorthPark|5|\n+",
        ),
        (
            ["report", "best_attackers", "--team", "Westfell"],
            "+\n|Di Wu|0|0.0000|1|\n+",
        ),
        (
            [
                "sql",
                "SELECT team, pts, score FROM landing.standings JOIN warehouse.team_dim ON team = team_name "
                "JOIN warehouse.match_fact ON home_team_id = team_id WHERE match_year = 2031",
            ],
            "+\n|Northgate|9|4:1|\n+",
        ),
    ],
)
def test_cli_warehouse_commands_print_expected_output(loaded, capsys, command, shown):
    assert main([*command, "--warehouse", loaded.root]) == 0
    assert shown.replace(" ", "") in capsys.readouterr().out.replace(" ", "")


def test_csv_correction_propagates_to_reports_and_published_views(
    spark, loaded, tmp_path
):
    def run_cli(*command):
        assert main([*map(str, command), "--warehouse", loaded.root]) == 0

    create_df(spark, SLICE_COLUMNS, [(1, ["Eastmoor"], ["North Park"])]).write.parquet(
        str(tmp_path / "slices")
    )
    run_cli("dashboard", "--slices", tmp_path / "slices")
    results = [
        "31-Jan-2031,Westfell,1:0,Southwick",
        "14-Aug-2030,Northgate,0:3,Eastmoor",
    ]
    write_feed_file(tmp_path / "inbox", LATER_DATE, "match_results", results)
    run_cli("follow", "--inbox", tmp_path / "inbox")
    assert collect_sorted_rows(
        spark.table("warehouse.match_fact"), "match_id", "score"
    ) == list(enumerate([*SCORES, "1:0"], 1))
    run_cli("restate")
    run_cli("compact")

    star = StoredStar(loaded)
    assert collect_sorted_rows(spark.table("marts.team_results"))[0] == (
        "Eastmoor",
        2,
        1,
        3,
        3,
    )
    assert collect_sorted_rows(run_report("home_away_goals", star))[0] == (
        "Eastmoor",
        0,
        3,
    )
    assert collect_sorted_rows(run_report("sliced_match_measures", star)) == [
        (1, 1, 0, 3, 0, 0, 1)
    ]
    assert collect_sorted_rows(run_report("head_to_head", star))[0][:6] == (
        "Eastmoor",
        "Northgate",
        2,
        1,
        0,
        1,
    )


def test_rebuild_restores_star_schema_from_stored_feed_lines(loaded):
    before = snapshot_star_schema(loaded)
    for spec in (model.PLAYER_FACT, model.PLAYER_DIM, model.MATCH_FACT):
        loaded.table(spec).replace(loaded.read(spec).limit(0))
    assert main(["rebuild", "--warehouse", loaded.root]) == 0
    assert snapshot_star_schema(loaded) == before


def test_stored_star_provides_all_required_report_inputs():
    for report in REPORTS.values():
        required = [
            param.name
            for param in signature(report).parameters.values()
            if param.default is param.empty
        ]
        assert all(hasattr(StoredStar, name) for name in required), report.__name__


def test_cli_sends_failures_to_notify_command(loaded, tmp_path):
    options = ["--warehouse", loaded.root, "--inbox", str(tmp_path / "nowhere")]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(["csv-load", *options, "--notify", f"tee {tmp_path}/{{subject}}"])
    assert (
        (tmp_path / "csv_load failed")
        .read_text()
        .startswith("Error occurred: [PATH_NOT_FOUND]")
    )
