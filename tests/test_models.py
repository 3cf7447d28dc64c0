"""Tests for model performance against simple baselines on held-out data, and for edge-case and empty input."""

import math
from collections import Counter

import numpy as np
import pytest

from pitchmart.models import queries
from pitchmart.models.positions import POSITIONS
from tests.archives import generate_edge_case_tables, write_archive
from tests.support import query_duckdb, assert_same_rows, sort_rows, collect_sorted_rows

OUTCOME_SQL = "CASE sign(home_goals - away_goals) WHEN 1 THEN 'home' WHEN 0 THEN 'draw' ELSE 'away' END"


def test_outcome_log_loss_beats_class_prior_baseline(spark, medium_archive):
    class_counts = Counter(
        row[0]
        for row in query_duckdb(
            medium_archive, f"SELECT {OUTCOME_SQL} FROM played WHERE season < 2025"
        )
    )
    rows = queries.match_outcome_model(spark, medium_archive).collect()
    log_loss = sum(-math.log(row[f"p_{row.outcome}"]) for row in rows)
    assert log_loss < 0.97 * sum(
        -math.log(class_counts[row.outcome] / class_counts.total()) for row in rows
    )


def test_held_out_matches_get_valid_probabilities_without_leakage(
    spark, awkward_archive, tmp_path
):
    rows = collect_sorted_rows(queries.match_outcome_model(spark, awkward_archive))
    held_out = query_duckdb(
        awkward_archive,
        f"SELECT match_date, home_team, away_team, {OUTCOME_SQL} FROM played WHERE season >= 2025",
    )
    assert [row[:4] for row in rows] == sort_rows(held_out)
    assert all(
        min(row[4:]) > 0 and sum(row[4:]) == pytest.approx(1, abs=1e-12) for row in rows
    )

    def perturb_score(line_id, load_date, match_date, home, score, away):
        is_held_out = match_date and match_date >= queries.LATEST_SEASON_START
        return (
            line_id,
            load_date,
            match_date,
            home,
            score.replace("1", "7") if score and is_held_out else score,
            away,
        )

    perturbed_archive = write_archive(
        tmp_path,
        match_results=[
            perturb_score(*row) for row in generate_edge_case_tables(1)["match_results"]
        ],
    )
    probabilities_df = queries.match_outcome_model(spark, perturbed_archive).drop(
        "outcome"
    )
    assert_same_rows(probabilities_df.collect(), [row[:3] + row[4:] for row in rows])


def test_goal_forecasts_beat_best_constant_rate_baseline(spark, medium_archive):
    eval_df = queries.player_goal_forecast(spark, medium_archive).filter(
        "later_appearances > 0 AND later_goals >= 0"
    )
    appearances, goals, predicted_rate = np.array(
        collect_sorted_rows(
            eval_df, "later_appearances", "later_goals", "predicted_rate"
        )
    ).T
    baseline_rate = appearances @ goals / (appearances @ appearances)
    assert np.mean((predicted_rate * appearances - goals) ** 2) < 0.7 * np.mean(
        (baseline_rate * appearances - goals) ** 2
    )


def test_goal_forecasts_are_finite_and_ignore_rows_after_cutoff(
    spark, awkward_archive, tmp_path
):
    columns = ("team", "jersey_no", "player", "predicted_rate")
    rows = collect_sorted_rows(
        queries.player_goal_forecast(spark, awkward_archive), *columns
    )
    assert rows and all(0 <= row[3] < math.inf for row in rows)

    training_rows = [
        row
        for row in generate_edge_case_tables(1)["player_stats"]
        if row[1] <= queries.MID_SEASON
    ]
    cutoff_forecast_df = queries.player_goal_forecast(
        spark, write_archive(tmp_path, player_stats=training_rows)
    )
    assert_same_rows(collect_sorted_rows(cutoff_forecast_df, *columns), rows)


def test_clusters_have_low_inertia_and_assign_players_to_nearest_centroid(
    spark, small_archive
):
    rows = np.array(
        collect_sorted_rows(
            queries.player_profile_clusters(spark, small_archive).drop("player_name")
        )
    )
    features = rows[:, :3] / rows[:, :3].std(axis=0)
    labels = rows[:, 3].astype(int) - 1
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (
        distances[np.arange(len(features)), labels].sum()
        < 0.35 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert np.mean(distances.argmin(axis=1) == labels) > 0.97


def test_clustering_handles_fewer_profiles_than_clusters(spark, tmp_path):
    identical_profiles = [
        (
            i,
            queries.MID_SEASON,
            "Alder",
            i,
            f"Player {i}",
            None,
            30,
            3,
            None,
            0,
            None,
            None,
        )
        for i in range(3)
    ]
    clusters_df = queries.player_profile_clusters(
        spark, write_archive(tmp_path, player_stats=identical_profiles)
    )
    assert collect_sorted_rows(clusters_df) == [
        (f"Player {i}", 0.0, 0.0, 0.1, 1) for i in range(3)
    ]


def test_position_model_beats_majority_class_baseline(spark, medium_archive):
    held_out = (
        queries.missing_position_model(spark, medium_archive)
        .filter("pos_name IS NOT NULL")
        .collect()
    )
    majority_count = max(Counter(row.pos_name for row in held_out).values())
    assert sum(
        row.pos_name == row.predicted_pos for row in held_out
    ) - majority_count > 0.15 * len(held_out)


def test_position_model_imputes_all_missing_positions(spark, awkward_archive):
    rows = collect_sorted_rows(queries.missing_position_model(spark, awkward_archive))
    predicate = f"pos_name IS NULL OR (jersey_no % 5 = 0 AND pos_name IN {POSITIONS})"
    expected = query_duckdb(
        awkward_archive,
        f"SELECT line_id, pos_name FROM landed_players WHERE {predicate}",
    )
    assert [row[:2] for row in rows] == sort_rows(expected)
    assert {row[2] for row in rows} <= set(POSITIONS)


@pytest.mark.parametrize(
    "name",
    [
        "match_outcome_model",
        "player_goal_forecast",
        "player_profile_clusters",
        "missing_position_model",
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_archive, name):
    assert collect_sorted_rows(getattr(queries, name)(spark, empty_archive)) == []
