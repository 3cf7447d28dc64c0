"""Tests for query plan properties that matter on a cluster: pruning, data skew and task retries."""

from random import Random
from string import ascii_letters
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from pitchmart.analytics import queries as analytics
from pitchmart.models.outcomes import OutcomeModel
from pitchmart.operators.merge import split_by_batch_keys, filter_by_dates
from pitchmart.operators.ordering import number_rows, number_rows_per_group
from pitchmart.operators.similarity import find_candidate_pairs
from pitchmart.warehouse import players
from pitchmart.warehouse.matches import loadable_results, screen_results
from pitchmart.warehouse.model import COUNTED_MATCHES, PLAYER_DIM, POS_DIM, TEAM_DIM
from pitchmart.warehouse.star import StoredStar
from tests.support import create_df, collect_sorted_rows, settings

# Disable auto-broadcast and lower the AQE thresholds so that a few thousand rows trigger skew handling.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_final_plan(df):
    df.collect()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )


@pytest.fixture
def results_with_a_hot_team(spark):
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id AS line_id",
        "date_add(DATE '2030-01-01', int(id % 1000)) AS match_date",
        "string(if(id % 3 = 0, 0, id % 2000)) AS home_team",
        "'1:0' AS score",
        "string(if(id % 3 = 1, 0, id % 1999)) AS away_team",
    )


@pytest.mark.parametrize("look_up", [loadable_results, screen_results])
def test_both_team_lookups_use_skew_joins(spark, results_with_a_hot_team, look_up):
    teams = spark.range(2000).selectExpr(
        "id AS team_id", "string(id) AS team_name", "id AS stadium_id"
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(look_up(results_with_a_hot_team, teams))
    assert plan.count("skew=true") == 2 and "Broadcast" not in plan


def test_predict_uses_skew_joins_for_home_and_away_teams(
    spark, results_with_a_hot_team
):
    strengths = spark.range(2000).selectExpr(
        "string(id) AS team_name", "1 + id / 2000 AS attack", "1d AS defence"
    )
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(
            OutcomeModel(1.5, 1.1, strengths).predict(results_with_a_hot_team)
        )
    assert plan.count("skew=true") == 2 and "Broadcast" not in plan


def test_filter_qualifying_profiles_uses_skew_join(spark, results_with_a_hot_team):
    columns = [
        "line_id AS player_name",
        "home_team AS team_name",
        "'Forward' AS pos_name",
    ]
    profiles = results_with_a_hot_team.selectExpr(*columns)
    teams = spark.range(2000).selectExpr("id AS team_id", "string(id) AS team_name")
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(players.filter_qualifying_profiles(profiles, teams))
    assert plan.count("skew=true") == 1 and "Broadcast" not in plan


def test_player_versions_use_skew_joins_for_null_and_hot_keys(spark):
    tables = {
        PLAYER_DIM.name: spark.range(30_000, numPartitions=6).selectExpr(
            "md5(string(id)) AS player_name",
            *[
                f"if(id % 4 = 0, id % 1999, NULL) AS prev_{dim}_id"
                for dim in ("team", "pos")
            ],
            *[
                f"if(id % 3 = 0, 0, id % 1997) AS curr_{dim}_id"
                for dim in ("team", "pos")
            ],
        ),
        TEAM_DIM.name: spark.range(2000).selectExpr(
            "id AS team_id", "string(id) AS team_name"
        ),
        POS_DIM.name: spark.range(2000).selectExpr(
            "id AS pos_id", "string(id) AS pos_name"
        ),
    }
    star = StoredStar(SimpleNamespace(read=lambda spec: tables[spec.name], table=None))
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(star.player_versions)
    assert plan.count("skew=true") == 4 and "Broadcast" not in plan


def test_row_numbering_splits_skewed_group_into_balanced_partitions(
    spark, results_with_a_hot_team
):
    with settings(spark, LARGE_SCALE_CONF):
        numbered = number_rows_per_group(
            results_with_a_hot_team, ["home_team"], ["line_id"], "place"
        )
    partition_sizes = (
        spark.read.parquet(*numbered.inputFiles()).groupBy("_slice").count()
    )
    assert max(row["count"] for row in partition_sizes.collect()) < 2000


def test_ids_and_counts_are_correct_after_task_retries(
    spark, warehouse, many_partitions
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    def inject_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    names = spark.range(500, numPartitions=3).selectExpr("lpad(id, 3, '0') AS pos_name")
    table = warehouse.table(POS_DIM)
    assert (
        table.append(
            inject_failure(number_rows(inject_failure(names), ["pos_name"], "pos_id"))
        )
        == 500
    )
    assert collect_sorted_rows(table.read()) == [(i + 1, f"{i:03}") for i in range(500)]


def test_only_small_batches_are_broadcast_to_avoid_shuffling_history(spark):
    history = spark.range(1000, numPartitions=1).selectExpr("nullif(id, 0) AS id")
    batch = history.filter("id IS NULL OR id < 3")
    affected, unaffected = split_by_batch_keys(
        history, batch, ["id"], stored_rows=1000, batch_rows=3
    )
    assert (
        collect_sorted_rows(affected) == [(None,), (1,), (2,)]
        and unaffected.count() == 997
    )
    assert "hashpartitioning" not in get_final_plan(unaffected)

    affected, unaffected = split_by_batch_keys(
        history, batch, ["id"], stored_rows=10**12, batch_rows=10**7
    )
    assert (affected.count(), unaffected.count()) == (
        1000,
        0,
    ) and "Broadcast" not in get_final_plan(affected)


def test_date_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, warehouse, results_with_a_hot_team
):
    table = warehouse.table(COUNTED_MATCHES)
    extra_columns = [
        "1 AS home_goals",
        "0 AS away_goals",
        "1 AS batch_no",
        "year(match_date) AS match_year",
    ]
    table.append(results_with_a_hot_team.selectExpr("*", *extra_columns))
    filtered = filter_by_dates(table.read(), "match_date", "match_year", ["2031-03-04"])
    plan = get_final_plan(filtered)
    assert "2031" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
    assert "2031-03-04" in plan.partition("PushedFilters: [")[2].partition("]")[0]
    assert filtered.count() == 30


def test_leaderboard_prunes_columns_and_ranks_before_shuffle(spark, small_archive):
    plan = get_final_plan(analytics.best_by_position(spark, small_archive))
    assert "yellow_cards" not in plan and "IsNotNull(player)" in plan
    assert "row_number(), 3, Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        analytics.team_weak_points,
        analytics.sliced_match_measures,
        analytics.squads_as_of,
    ],
)
def test_global_aggregates_and_small_lookups_avoid_cross_joins(
    spark, small_archive, query
):
    plan = get_final_plan(query(spark, small_archive))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_long_names_with_shared_prefix_avoid_all_pairs_comparison(spark):
    rng = Random(3)
    names = [
        "Association " * 26 + "".join(rng.choices(ascii_letters, k=8))
        for _ in range(800)
    ]
    probes = create_df(spark, "probe string", zip([*names[:400], names[-1][1:-1]]))
    pairs = find_candidate_pairs(
        probes, create_df(spark, "candidate string", zip(names[400:]))
    )
    assert pairs.count() < 10 * len(names) and (
        names[-1][1:-1],
        names[-1],
    ) in collect_sorted_rows(pairs)


def test_daily_profiles_expand_a_name_to_at_most_one_row_per_date_pair(
    spark, monkeypatch
):
    spans = (
        spark.range(365)
        .selectExpr("int(id) AS first", "explode(sequence(int(id) + 1, 365)) AS last")
        .selectExpr(
            *(
                "'Trialist' AS player",
                "string(last) AS team",
                "first AS jersey_no",
                "'Forward' AS pos_name",
            ),
            *("last - first AS appearances", "1 AS goals", "0 AS penalties"),
            *(
                "date_from_unix_date(first) AS valid_from",
                "date_from_unix_date(nullif(last, 365)) AS valid_to",
            ),
        )
    )
    expanded, on_days = [], players.on_days
    monkeypatch.setattr(
        players, "on_days", lambda *args: expanded.append(on_days(*args)) or expanded[0]
    )
    profiles = collect_sorted_rows(
        players.build_daily_profiles(spans), "unix_date(run_date)", "goals", "team_name"
    )
    assert profiles == [(day, (day + 1) * (365 - day), "365") for day in range(365)]
    assert expanded[0].count() == 365 * 366 // 2


def test_foreign_keys_are_aggregated_before_lookup(spark, warehouse):
    teams = spark.range(1000).selectExpr(
        "id AS team_id", "'any' AS team_name", "id % 2 AS stadium_id"
    )
    assert collect_sorted_rows(
        warehouse.offenders(TEAM_DIM, teams)["stadium_id references stadium_dim"]
    ) == [(500,), (500,)]
