"""Tests for shuffle and scan counts in loads and reports. All teams, players and results are synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from pitchmart.analytics import dashboard, ratings, teams
from pitchmart.operators import iteration
from pitchmart.operators.merge import get_candidate_keys_by_day, upsert
from pitchmart.operators.picks import last_per_key
from pitchmart.plans import steps
from pitchmart.plans.landing import keep_lines, land
from pitchmart.quality.deliveries import rejected_matches
from pitchmart.sources import tables
from pitchmart.sources.feeds import MATCH_RESULTS, PLAYER_STATS
from pitchmart.sources.scratch import materialize
from pitchmart.streaming.matches import ingest_matches
from pitchmart.streaming.players import report_player_changes, update_player_totals
from pitchmart.warehouse import matches, model, players
from pitchmart.warehouse.star import ArchiveStar
from pitchmart.warehouse.store import IntegrityError
from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings

DAY = date(2030, 1, 1)
SHUFFLE = "Exchange hashpartitioning("


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of every Parquet write, keyed by output path."""
    plans, write = {}, DataFrameWriter.parquet

    def record_write(writer, path, **options):
        plans[path] = get_executed_plan(writer._df)
        write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return plans


def get_last_write_plan(plans, spec):
    return [
        plan
        for path, plan in plans.items()
        if f"/{spec.namespace}/{spec.name}/" in path
    ][-1]


@pytest.fixture
def results(spark):
    """Return 300 matches spanning ten months, with team 0 as the home team in over half of them."""
    return spark.range(300, numPartitions=2).selectExpr(
        "id AS line_id",
        f"DATE '{DAY}' AS load_date",
        f"date_add(DATE '{DAY}', int(id)) AS match_date",
        "string(if(id % 2 = 0, 0, id % 19)) AS home_team",
        "concat(id % 3, ':', id % 4) AS score",
        "string(id % 17) AS away_team",
    )


@pytest.fixture
def stats(spark):
    """Return three daily batches of 100 player rows, half of which share a placeholder name."""
    return spark.range(300, numPartitions=2).selectExpr(
        "id AS line_id",
        f"date_add(DATE '{DAY}', int(id div 100)) AS load_date",
        "string(id % 10) AS team",
        "int(id % 100) AS jersey_no",
        "if(id % 2 = 0, 'Trialist', concat('Player ', id % 100)) AS player",
        "if(id % 7 = 0, 'Defender', 'Forward') AS pos_name",
        *[
            f"int(id) AS {name}"
            for name in ("appearances", "substitutions", "goals", "penalties")
        ],
        *[f"0d AS {name}" for name in ("yellow_cards", "red_cards")],
    )


@pytest.fixture
def clubs(spark, warehouse):
    """Populate and return the team dimension. Each stadium's name is one of two shared values or null."""
    ids = spark.range(20, numPartitions=1)
    warehouse.table(model.STADIUM_DIM).append(
        ids.selectExpr("id AS stadium_id", "nullif(id % 3, 0) AS stadium_name")
    )
    warehouse.table(model.TEAM_DIM).append(
        ids.selectExpr("id AS team_id", "id AS team_name", "id AS stadium_id")
    )
    return warehouse.read(model.TEAM_DIM)


def test_broadcast_limit_applies_to_all_months_combined(results, written, monkeypatch):
    monkeypatch.setattr(iteration, "BROADCAST_BYTES", 2000)
    ratings.monthly_team_ratings(matches.deduplicate_matches(results))
    monthly_plans = [plan for plan in written.values() if "max(rating" in plan]
    assert len(monthly_plans) == 10 and not any(
        "Broadcast" in plan for plan in monthly_plans
    )


def test_strength_is_independent_of_block_size_and_shuffles_only_values(
    results, written, monkeypatch
):
    played = matches.deduplicate_matches(results)
    single_block_rows = ratings.opponent_adjusted_strength(played, passes=2).collect()
    monkeypatch.setattr(iteration, "NODES_PER_BLOCK", 7)
    assert_same_rows(
        ratings.opponent_adjusted_strength(played, passes=2).collect(),
        single_block_rows,
    )
    last_plan = [*written.values()][-1]
    assert (
        "InMemoryTableScan" in last_plan
        and SHUFFLE not in last_plan.partition("InMemoryTableScan")[0]
    )


def test_bucketed_upsert_shuffles_once_but_redistributes_skewed_names(
    warehouse, stats, written, monkeypatch
):
    spec = model.LANDING["player_stats"]
    land(warehouse, PLAYER_STATS, stats.filter("line_id < 200"))
    assert get_last_write_plan(written, spec).count(SHUFFLE) == 1
    monkeypatch.setattr("pitchmart.operators.gathering.CROWD_ROWS", 99)
    land(warehouse, PLAYER_STATS, stats.filter("line_id >= 200"))
    assert f"{SHUFFLE}player" in get_last_write_plan(written, spec)
    assert collect_sorted_rows(warehouse.read(spec), "goals", "first_load_date") == [
        (goals, DAY) for goals in range(200, 300)
    ]


def test_small_upserts_do_not_accumulate_files(warehouse, stats, monkeypatch):
    monkeypatch.setattr(tables, "MOST_FILES_PER_BUCKET", 1)
    land(warehouse, PLAYER_STATS, stats.filter("line_id < 100"))
    for line_id in (100, 102):
        land(warehouse, PLAYER_STATS, stats.filter(f"line_id = {line_id}"))
    table = warehouse.table(model.LANDING["player_stats"])
    assert (
        len(table.read().inputFiles()) == len(table.version().folders)
        and table.read().count() == 100
    )


@pytest.mark.parametrize("aggregates", [{}, {"reports": "count(1)"}])
def test_last_per_key_does_not_shuffle_hashes_or_per_column_sort_keys(
    stats, aggregates
):
    latest = last_per_key(stats, PLAYER_STATS.key, **aggregates)
    assert "max_by" not in get_executed_plan(
        latest
    ) and "xxhash64" not in get_executed_plan(latest)
    assert collect_sorted_rows(latest, *stats.columns) == collect_sorted_rows(
        stats.filter("line_id >= 200")
    )


def test_loading_and_counting_rejects_share_one_team_lookup(
    warehouse, results, clubs, monkeypatch
):
    calls, with_keys = [], matches._with_keys
    monkeypatch.setattr(
        matches, "_with_keys", lambda *args: calls.append(args) or with_keys(*args)
    )
    delta, _ = steps.prepare_matches(warehouse, results.replace("0:0", "P-P"))
    assert (len(calls), delta.rows.count(), delta.rejected["bad_score"]) == (1, 275, 25)


def test_new_key_detection_and_deduplication_share_one_shuffle(
    spark, warehouse, results, written
):
    land(warehouse, MATCH_RESULTS, results.filter("line_id < 100"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert land(warehouse, MATCH_RESULTS, results.union(results)) == 200
    assert (
        get_last_write_plan(written, model.LANDING["match_results"]).count(SHUFFLE) == 1
    )


def test_player_changes_partition_by_name_unless_skewed(
    warehouse, stats, clubs, written, monkeypatch
):
    report_player_changes(warehouse, stats)
    shuffles = [
        line
        for line in get_last_write_plan(written, model.PLAYER_CHANGES).splitlines()
        if SHUFFLE in line
    ]
    assert shuffles and not any("jersey_no" in line for line in shuffles)
    monkeypatch.setattr("pitchmart.operators.gathering.CROWD_ROWS", 99)
    history = players.build_profile_history(stats)
    assert any(
        SHUFFLE in line and "jersey_no" in line
        for line in get_executed_plan(history).splitlines()
    )
    assert collect_sorted_rows(history) == collect_sorted_rows(
        players.build_daily_profiles(players.build_player_intervals(stats))
    )


def test_upsert_evaluates_batch_once_and_preserves_duplicate_keys(spark):
    stored = create_df(spark, "k bigint, v bigint", [(0, 7), (5, 7)])
    batch = spark.range(3).selectExpr("id % 2 k", "id v")
    assert get_executed_plan(upsert(stored, batch, ["k"])).count("Range (") == 1
    assert collect_sorted_rows(upsert(stored, batch, ["k"], "k % 2")) == [
        (0, 0),
        (0, 2),
        (1, 1),
        (5, 7),
    ]


def test_cube_does_not_shuffle_cells_of_non_skewed_teams(
    warehouse, results, clubs, written, monkeypatch
):
    inputs = (
        matches.loadable_results(results, clubs),
        clubs,
        warehouse.read(model.STADIUM_DIM),
    )
    cube = dashboard.dashboard_cube(*inputs)
    plan_lines = "\n".join([get_executed_plan(cube), *written.values()]).splitlines()
    assert not any(SHUFFLE in line and "team_name" in line for line in plan_lines)
    monkeypatch.setattr("pitchmart.operators.gathering.CROWD_ROWS", 99)
    assert collect_sorted_rows(
        dashboard.dashboard_cube(*inputs)
    ) == collect_sorted_rows(cube)


def test_rejected_matches_join_once_per_role_and_are_unaffected_by_skew(
    spark, results, clubs, monkeypatch
):
    scores = [(-1, "P-P"), (300, "00:0"), (301, "1:0"), (301, "1:0")]
    lines = results.union(
        create_df(
            spark,
            MATCH_RESULTS.columns,
            [(line_id, DAY, DAY, "0", score, "0") for line_id, score in scores],
        )
    )
    expected = [(-1, "bad_score"), (300, "repeat"), (301, "correction")]
    assert get_executed_plan(rejected_matches(lines, clubs)).count("Join ") == 2
    assert (
        collect_sorted_rows(rejected_matches(lines, clubs), "line_id", "reason")
        == expected
    )
    monkeypatch.setattr("pitchmart.operators.gathering.CROWD_ROWS", 99)
    assert (
        collect_sorted_rows(rejected_matches(lines, clubs), "line_id", "reason")
        == expected
    )


def test_archive_shuffles_only_duplicated_lines(warehouse, results, written):
    spec = model.ARCHIVE["match_results"]
    assert keep_lines(warehouse, MATCH_RESULTS, results.filter("line_id < 100")) == 100
    assert SHUFFLE not in get_last_write_plan(written, spec)
    assert (
        keep_lines(
            warehouse, MATCH_RESULTS, results.union(results.filter("line_id > 295"))
        )
        == 200
    )
    assert collect_sorted_rows(
        warehouse.read(spec), *results.columns
    ) == collect_sorted_rows(results)


def test_goal_trend_partition_count_scales_with_match_count(
    spark, results, clubs, monkeypatch
):
    fact = matches.loadable_results(results, clubs)
    num_tasks = spark.sparkContext.defaultParallelism + 10
    expected = collect_sorted_rows(teams.goal_trend(fact, clubs))
    monkeypatch.setattr("pitchmart.operators.gathering.ROWS_PER_TASK", 600 // num_tasks)
    monkeypatch.setattr("pitchmart.operators.gathering.CROWD_ROWS", 99)
    trend = teams.goal_trend(fact, clubs)
    assert (
        collect_sorted_rows(trend) == expected
        and trend.rdd.getNumPartitions() >= num_tasks
    )


def test_player_dim_write_reuses_update_partitioning(warehouse, stats, clubs, written):
    for run_date, jersey_no in ((DAY, 9), (date(2030, 2, 1), 4)):
        land(
            warehouse,
            PLAYER_STATS,
            stats.filter("line_id = 1").replace(1, jersey_no, "jersey_no"),
        )
        steps.refresh_player_dim(
            warehouse,
            steps.take_player_snapshot(warehouse, model.PLAYER_DIM)[0],
            run_date,
        )
    assert f"{SHUFFLE}bucket" not in get_last_write_plan(written, model.PLAYER_DIM)
    assert collect_sorted_rows(
        warehouse.read(model.PLAYER_DIM), "version", "jersey_no"
    ) == [(1, 4)]


def test_micro_batch_is_shuffled_once_for_archive_and_landing(
    warehouse, results, clubs, written
):
    ingest_matches(warehouse, results)
    plans = [
        get_last_write_plan(written, layer["match_results"])
        for layer in (model.ARCHIVE, model.LANDING)
    ]
    assert (
        "".join(plans).count(SHUFFLE) == 1
        and warehouse.read(model.MATCH_FACT).count() == 300
    )


def test_new_matches_are_deduplicated_and_numbered_in_one_shuffle(
    spark, results, clubs, written, monkeypatch
):
    duplicates = results.selectExpr(
        "line_id + 300 AS line_id",
        "load_date",
        *matches.MATCH_NATURAL_KEY,
        "'9:9' AS score",
    )
    valid, _ = matches.validate_results(duplicates.unionByName(results), clubs)
    loaded = valid.filter("line_id < 100")
    expected = [(i + 1, i % 3, i % 4) for i in range(100, 300)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            collect_sorted_rows(
                matches.new_matches(valid, loaded, 100),
                "match_id",
                "home_goals",
                "away_goals",
            )
            == expected
        )
    assert [*written.values()][-1].count("Exchange ") == 1

    monkeypatch.setattr("pitchmart.operators.gathering.CROWD_ROWS", 99)
    monkeypatch.setattr("pitchmart.operators.gathering.ROWS_PER_TASK", 50)
    skewed = (
        valid.filter("line_id IN (350, 450)")
        .selectExpr("*", "explode(sequence(1, 200)) AS copy")
        .drop("copy")
    )
    new_matches = matches.new_matches(valid.union(skewed), loaded, 100)
    assert (
        collect_sorted_rows(new_matches, "match_id", "home_goals", "away_goals")
        == expected
    )
    assert SHUFFLE in [*written.values()][-1]


def test_late_arriving_results_in_large_batch_do_not_shuffle_history(
    spark, warehouse, clubs, monkeypatch
):
    lines = spark.range(1200, numPartitions=2).selectExpr(
        "id AS line_id",
        f"DATE '{DAY}' AS load_date",
        f"date_add(DATE '{DAY}', nullif(int(id div 200), 0)) AS match_date",
        "string(id % 20) AS home_team",
        "'1:0' AS score",
        "string(id div 20 % 10) AS away_team",
    )
    ingest_matches(warehouse, lines.filter("line_id < 700 AND line_id % 200 != 1"))
    candidate_counts = []
    new_matches = matches.new_matches
    monkeypatch.setattr(
        matches,
        "new_matches",
        lambda *args: candidate_counts.append(args[1].count()) or new_matches(*args),
    )
    ingest_matches(warehouse, lines.filter("line_id >= 650 OR line_id % 200 < 2"))
    assert warehouse.read(model.LANDING["match_results"]).count() == 1200
    assert collect_sorted_rows(warehouse.read(model.MATCH_FACT), "match_id") == [
        (i + 1,) for i in range(1000)
    ]
    # The only candidates are the stored matches from the one date on which the two batches overlap heavily.
    assert candidate_counts == [99]


def test_archive_removes_any_number_of_duplicates_among_adjacent_ids(spark, warehouse):
    duplicate_ids = [
        0,
        63,
        63,
        64,
        64,
        64,
        200,
        200,
        201,
        -1,
        -64,
        None,
        None,
        None,
        2**63 - 1,
        2**63 - 1,
    ]
    ids = spark.range(-64, 4000, numPartitions=2).union(
        create_df(spark, "id bigint", zip(duplicate_ids))
    )
    null_columns = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in MATCH_RESULTS.fields.items()
    ]
    lines = ids.selectExpr("id AS line_id", f"DATE '{DAY}' AS load_date", *null_columns)
    assert keep_lines(warehouse, MATCH_RESULTS, lines) == 4066
    assert collect_sorted_rows(
        warehouse.read(model.ARCHIVE["match_results"]), "line_id"
    ) == collect_sorted_rows(ids.distinct())


def test_profiles_are_shuffled_by_name_alone(stats):
    assert "xxhash64" not in get_executed_plan(players.build_profiles(stats))


def test_player_totals_write_reuses_merge_partitioning(warehouse, stats, written):
    update_player_totals(warehouse, stats)
    assert f"{SHUFFLE}bucket" not in get_last_write_plan(written, model.PLAYER_TOTALS)
    assert collect_sorted_rows(
        warehouse.read(model.PLAYER_TOTALS), "count(1)", "sum(goals)"
    ) == [(51, sum(range(200, 300)))]


def test_stored_tables_are_compressed_with_zstandard(clubs):
    assert {path.split(".")[-2] for path in clubs.inputFiles()} == {"zstd"}


def test_archive_player_versions_use_one_shuffle(spark, stats, clubs):
    star = ArchiveStar(spark, "unused")
    star.player_stats, star.team_dim = stats, clubs
    assert get_executed_plan(star.player_versions).count(SHUFFLE) == 1


def test_foreign_keys_with_small_parents_are_checked_in_one_scan(
    spark, warehouse, results, clubs, monkeypatch
):
    fact = steps.prepare_matches(warehouse, results)[0].rows
    plans, collect = [], type(fact).collect
    monkeypatch.setattr(
        type(fact),
        "collect",
        lambda df: plans.append(get_executed_plan(df)) or collect(df),
    )
    assert warehouse.table(model.MATCH_FACT).append(fact) == 300
    # The new rows are scanned once for the primary key and once for all foreign keys, plus one parent scan per key.
    assert (
        plans[-1].count("FileScan") == 2 + 4
        and plans[-1].count("BroadcastHashJoin") == 4
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        warehouse.table(model.MATCH_FACT).replace(fact)
    assert (
        "Broadcast" not in plans[-1] and "HashAggregate(keys=[home_team_id" in plans[-1]
    )


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_foreign_keys_are_validated_independently_regardless_of_parent_size(
    spark, warehouse, clubs, threshold
):
    def get_violations(spec, columns, rows):
        partial_df = create_df(
            spark, {name: spec.columns[name] for name in columns}, rows
        )
        full_df = partial_df.selectExpr(
            "*", *[f"NULL AS {name}" for name in spec.columns if name not in columns]
        )
        assert warehouse.table(spec).append(full_df.limit(0)) == 0
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            with pytest.raises(IntegrityError) as exc_info:
                warehouse.table(spec).append(full_df)
        return str(exc_info.value).partition(": ")[2].split("; ")

    day = date(1970, 2, 1)
    unknown_day = date(1970, 1, 2)
    warehouse.table(model.DATE_DIM).append(
        create_df(spark, model.DATE_DIM.columns, [(day, 1970, 2, 1, day)])
    )
    # Keys collide across dimensions: the known date is epoch day 31 (an unknown team ID), the unknown one a valid ID.
    match_rows = [
        (1, 1, 2, day, 1),
        (2, 31, 31, day, 1),
        (2, 31, None, unknown_day, 1),
        (None, 31, 2, None, None),
    ]
    assert get_violations(
        model.MATCH_FACT, ["match_id", *model.MATCH_FACT.references], match_rows
    ) == [
        "2 rows break away_team_id references team_dim",
        "2 rows break date_id references date_dim",
        "3 rows break home_team_id references team_dim",
        "3 rows break primary key (match_id)",
        "1 rows break stadium_id references stadium_dim",
    ]
    # These foreign keys are nullable, and the position dimension is still empty.
    versions = [(1, 1, None, None), (2, 1, 1, 1), (3, 1, 1, None)]
    assert get_violations(
        model.PLAYER_DIM,
        [*model.PLAYER_DIM.key, *model.PLAYER_DIM.references],
        versions,
    ) == ["1 rows break curr_pos_id references pos_dim"]


def test_player_snapshot_is_not_rescanned_for_row_count(
    warehouse, stats, clubs, monkeypatch
):
    land(warehouse, PLAYER_STATS, stats)
    monkeypatch.setattr(
        type(stats), "count", lambda _: pytest.fail("rows were read only to count them")
    )
    snapshot, _ = steps.take_player_snapshot(warehouse)
    assert (
        steps.refresh_player_dim(warehouse, snapshot, DAY)
        == steps.merge_player_fact(warehouse, snapshot, DAY)
        == 51
    )
    assert snapshot.row_count == 51


def test_find_candidate_rejects_scans_once_and_preserves_duplicates(
    spark, results, clubs
):
    invalid = [
        (DAY, "late", "1:0", "1"),
        (DAY, "2", "1:0", "late"),
        (None, "late", "P-P", "late"),
        (None, "1", "1:0", "2"),
    ]
    invalid += [
        (DAY, None, "1:0", "1"),
        (DAY, "1", "1:0", None),
        (DAY, "1", None, "2"),
        (DAY, "1", "", "2"),
        (None,) * 4,
    ]
    expected = create_df(
        spark,
        MATCH_RESULTS.columns,
        [(line_id, DAY, *row) for line_id, row in enumerate(invalid, 300)] * 2,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        candidates = matches.find_candidate_rejects(
            materialize(results.union(expected)), clubs, 318
        )
        lines = get_executed_plan(candidates).splitlines()
        assert sum("FileScan" in line and "line_id" in line for line in lines) == 1
        assert sum("BroadcastHashJoin" in line for line in lines) == 2 and not any(
            SHUFFLE in line for line in lines
        )
        assert collect_sorted_rows(candidates) == collect_sorted_rows(expected)


@pytest.mark.parametrize("busy_rows", [10, 200])
def test_candidate_key_lookup_scans_once_and_materializes_only_small_results(
    spark, written, busy_rows
):
    stored = spark.range(400 + busy_rows, numPartitions=2).selectExpr(
        "id",
        f"date_add(DATE '{DAY}', nullif(int(id div 200), 0)) AS day",
        "nullif(id % 200, 0) AS team",
        "year(day) AS year",
    )
    batch = materialize(
        stored.filter("id IN (0, 1, 200, 201) OR id % 2 = 0 AND id >= 400")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        candidates = get_candidate_keys_by_day(
            stored, batch.union(batch), ["day", "team"], "day", "year"
        )
        plan = (
            [*written.values()][-1]
            if busy_rows == 10
            else get_executed_plan(candidates)
        )
        assert (
            plan.count("Range (") == 1
            and "BroadcastHashJoin" in plan
            and SHUFFLE not in plan
        )
        assert ("Range (" not in get_executed_plan(candidates)) == (busy_rows == 10)
        assert collect_sorted_rows(candidates) == collect_sorted_rows(
            stored.filter("id IN (0, 1, 200, 201) OR id >= 400"), "day", "team"
        )
