"""Tests for CSV ingestion into the landing tables. The malformed lines are synthetic."""

from datetime import date

import pytest
from pitchmart.plans.landing import LoadMode, land
from pitchmart.sources.feeds import LINE_COLUMNS, MATCH_RESULTS, PLAYER_STATS, STANDINGS
from pitchmart.warehouse.model import ARCHIVE, LANDING, RUN_LOG
from tests.scenario import DAYS
from tests.support import create_df, collect_sorted_rows, settings

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 100,
    "spark.sql.files.openCostInBytes": 0,
}


@pytest.mark.parametrize(
    ("mode", "appearances"), [(LoadMode.INSERT_ONLY, 3), (LoadMode.UPSERT, None)]
)
def test_partially_null_key_is_deduplicated_and_replay_is_idempotent(
    spark, warehouse, mode, appearances
):
    def create_batch(line_id, appearance_count):
        row = (
            line_id,
            DAYS[0],
            "Eastmoor",
            None,
            "Bo Lind",
            "Defender",
            appearance_count,
            0,
            0,
            0,
            0.0,
            0.0,
        )
        return create_df(spark, PLAYER_STATS.columns, [row, row])

    batches = (create_batch(1, 3), create_batch(2, None), create_batch(1, 3))
    assert [land(warehouse, PLAYER_STATS, batch_df, mode) for batch_df in batches] == [
        1,
        0,
        0,
    ]
    assert collect_sorted_rows(
        warehouse.read(LANDING["player_stats"]), "appearances"
    ) == [(appearances,)]


@pytest.mark.parametrize(
    ("mode", "updated"), [(LoadMode.INSERT_ONLY, []), (LoadMode.UPSERT, [None, "7"])]
)
def test_merges_small_batch_into_large_table(spark, warehouse, mode, updated):
    def create_batch(points, lines):
        rows = [
            (line_id, DAYS[0], 1, team, *[0] * 7, points) for line_id, team in lines
        ]
        return create_df(spark, STANDINGS.columns, rows)

    land(
        warehouse,
        STANDINGS,
        create_batch(0, [(0, None), *[(i, str(i)) for i in range(1, 100)]]),
        mode,
    )
    assert (
        land(
            warehouse,
            STANDINGS,
            create_batch(3, [(-1, "5"), (200, None), (201, "7"), (202, "new")]),
            mode,
        )
        == 1
    )
    landing_df = warehouse.read(LANDING["standings"])
    assert landing_df.count() == 101 and collect_sorted_rows(
        landing_df.filter("pts = 3"), "team"
    ) == list(zip([*updated, "new"]))


def test_load_is_idempotent_for_null_and_extreme_match_dates(spark, warehouse):
    dates = [None, date(1, 1, 1), date(9999, 12, 31)]
    batch_df = create_df(
        spark,
        MATCH_RESULTS.columns,
        [(i, DAYS[0], day, None, None, "") for i, day in enumerate(dates)],
    )
    assert [land(warehouse, MATCH_RESULTS, batch_df) for _ in range(2)] == [3, 0]
    assert collect_sorted_rows(
        warehouse.read(LANDING["match_results"]), "match_date"
    ) == list(zip(dates))
