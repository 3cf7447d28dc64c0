"""Test the statistical guarantees of sketches, and clustering against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from pitchmart.llm import components, near_duplicates
from pitchmart.llm.near_duplicates import (
    SimilarityConfig,
    group_near_duplicates,
    remove_near_duplicates,
)
from pitchmart.llm.queries import near_duplicate_report
from pitchmart.llm.sketching import EMPTY_BIN, fast_sketches
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    replace_words,
    collect_filtered_rows,
    generate_text,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def brute_force_clusters(rows, width):
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if intersection_size and 100 * intersection_size >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    member_ids = [
        [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        for label in labels
    ]
    cluster_ids = [min(doc_ids, default=None) for doc_ids in member_ids]
    return [
        (row[0], len(shingles), cluster_id, row[0] == cluster_id)
        for row, shingles, cluster_id in zip(rows, shingle_sets, cluster_ids)
    ]


def generate_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_are_dense_unbiased_and_low_variance(size):
    rng = np.random.default_rng(size)
    hash_sets = [rng.integers(0, 2**64, size, np.uint64) for _ in range(300)]
    full_sketches = fast_sketches(hash_sets, 240)
    subset_sketches = fast_sketches([hashes[size // 5 :] for hashes in hash_sets], 240)
    jaccard_estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert not (full_sketches == EMPTY_BIN).any()
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert jaccard_estimates.var() < 1.2 * 0.8 * 0.2 / 240
    assert (fast_sketches(hash_sets[7:8], 240) == full_sketches[7]).all()


def test_clusters_match_brute_force(spark, tmp_path, small_archive):
    chained_rows = [
        (1100 - step, generate_numbered_words(8 * step, 8 * step + 103))
        for step in range(25)
    ]
    threshold_rows = [
        (1200, generate_numbered_words(1000, 1103)),
        (1201, generate_numbered_words(1000, 1083)),
        (1202, generate_numbered_words(1024, 1106)),
    ]
    short_rows = [
        (1300, "a B"),
        (1301, " A\tb"),
        (1302, "b a"),
        (1303, "É"),
        (1304, "é"),
        (1305, generate_text(908, 60)),
    ]
    rows = (
        chained_rows
        + threshold_rows
        + short_rows
        + EDGE_CASE_ROWS
        + read_rows(small_archive)
    )
    assert_same_rows(
        near_duplicate_report(spark, write_corpus(tmp_path, rows)).collect(),
        brute_force_clusters(rows, 4),
    )


@pytest.mark.parametrize("tiles_per_member", [1, 1000])
def test_skewed_buckets_preserve_clusters_when_pruned_or_tiled(
    spark, monkeypatch, tiles_per_member
):
    near_duplicate_rows = [
        (i, replace_words(generate_text(1, 200), 200, i % 200, f"c{i}"))
        for i in range(300)
    ]
    templated_rows = [
        (1000 + i, f"{generate_text(2, 150)} {generate_text(1000 + i, 30)}")
        for i in range(300)
    ]
    templated_duplicate_rows = [
        (2000 + i, f"{templated_rows[i][1]} more") for i in range(5)
    ]
    borderline_rows = [
        (3000 + i, replace_words(generate_text(3, 140), 61, 18 + i % 61, f"b{i}"))
        for i in range(0, 400, 9)
    ]
    probe_counts = []
    original_link = near_duplicates._link

    def link_spy(members_df, *args):
        probe_counts.append(
            members_df.filter("probe").select("node").distinct().count()
        )
        return original_link(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_link", link_spy)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 10_000)
    monkeypatch.setattr(near_duplicates, "TILES_PER_MEMBER", tiles_per_member)
    rows = (
        near_duplicate_rows
        + templated_rows
        + templated_duplicate_rows
        + borderline_rows
    )
    assert_same_rows(
        group_near_duplicates(create_corpus(spark, rows)).collect(),
        brute_force_clusters(rows, 5),
    )
    assert (probe_counts[-1] < len(templated_rows) / 2) == (tiles_per_member == 1)


def test_finds_edges_between_non_pivot_documents(spark, monkeypatch):
    def sketch_into_single_bucket(texts, similarity):
        return {"n_shingles": [100] * len(texts), "buckets": [[0]] * len(texts)}

    monkeypatch.setattr(near_duplicates, "_sketch", sketch_into_single_bucket)
    rows = [
        (
            i,
            generate_numbered_words(
                1000 * (i // 3) + 8 * i, 1000 * (i // 3) + 8 * i + 104
            ),
        )
        for i in range(30)
    ]
    assert_same_rows(
        group_near_duplicates(create_corpus(spark, rows), SimilarityConfig()).collect(),
        brute_force_clusters(rows, 5),
    )


@pytest.mark.parametrize("links_per_task", [25, 1000])
def test_connected_components_are_independent_of_partition_count(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    edges = [(i * 17 % 40, (i + 1) * 17 % 40) for i in range(39)] + [
        (120, i) for i in range(100, 120)
    ]
    labels_df = components.label_components(
        create_df(spark, "a bigint, b bigint", edges), len(edges)
    )
    assert collect_sorted_rows(
        labels_df.groupBy("component").agg({"node": "sum"}), "`sum(node)`"
    ) == [(780,), (2310,)]


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (3, generate_text(1, 200)),
        (2, replace_words(generate_text(1, 200), 150)),
        (2, replace_words(generate_text(1, 200), 150)),
        (4, generate_text(1, 200)),
    ]
    assert_same_rows(
        collect_filtered_rows(
            remove_near_duplicates(create_corpus(spark, rows + EDGE_CASE_ROWS))
        ),
        [rows[1], *set(EDGE_CASE_ROWS)],
    )
