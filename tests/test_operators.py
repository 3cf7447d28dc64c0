"""Tests comparing the generic operators with plain Python implementations on small, heavily partitioned inputs."""

from datetime import date, timedelta
from itertools import groupby, product
from random import Random

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr

from pitchmart.operators.components import connected_components
from pitchmart.operators.constraints import (
    profile_columns,
    find_key_violations,
    find_orphan_keys,
    find_unmatched_rows,
)
from pitchmart.operators.merge import (
    filter_partitions,
    filter_new_rows,
    update_matched,
    upsert,
)
from pitchmart.operators.ordering import (
    find_longest_streaks,
    number_rows,
    number_rows_per_group,
    with_previous_values,
)
from pitchmart.operators.picks import first_per_key, last_per_key, top_per_key
from pitchmart.operators.scd import VersionedDimension
from pitchmart.operators.similarity import find_similar_pairs
from pitchmart.operators.timeline import build_validity_intervals
from pitchmart.sources.scratch import materialize
from tests.support import create_df, sort_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")
few_examples = hypothesis_settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def day(offset):
    return date(2030, 1, 1) + timedelta(offset)


def generate_skewed_rows(seed, values):
    """Generate (group, order, value) rows with a null group and a hot key that holds over half of the rows."""
    rng = Random(seed)
    groups = ["hot"] * 8 + [None, None, "a", "m", "z"]
    return [
        (rng.choice(groups), order, rng.choice(values))
        for order in rng.sample(range(-900, 900), 999)
    ]


def split_into_sorted_groups(rows):
    return [
        list(group_rows)
        for _, group_rows in groupby(
            sorted(rows, key=lambda r: (r[0] or "", r[1])), lambda r: r[0]
        )
    ]


@pytest.mark.parametrize("value_type", ["int", "string"])
def test_first_and_last_per_key_preserve_nulls(spark, value_type):
    df = create_df(
        spark,
        "k string, line_id bigint, v int",
        [(None, 2, 5), (None, 1, None), ("a", 3, 7), ("a", 4, None)],
    )
    df = df.withColumn("v", col("v").cast(value_type))
    assert collect_sorted_rows(first_per_key(df, ["k"]), "k", "int(v)") == [
        (None, None),
        ("a", 7),
    ]
    assert collect_sorted_rows(
        last_per_key(df, ["k"], n="count(1)"), "k", "int(v)", "n"
    ) == [(None, 5, 2), ("a", None, 2)]


def test_top_per_key(spark):
    rows = generate_skewed_rows(1, [0])
    expected = [
        (*row, rank)
        for group_rows in split_into_sorted_groups(rows)
        for rank, row in enumerate(group_rows[:2], 1)
    ]
    assert (
        collect_sorted_rows(
            top_per_key(
                create_df(spark, "g string, o int, v int", rows), ["g"], ["o"], 2, "n"
            )
        )
        == expected
    )


def test_merges_treat_null_keys_as_equal(spark):
    target_df = create_df(
        spark, "k string, v int", [(None, 1), ("kept", 2), ("both", 3)]
    )
    batch_df = create_df(
        spark, "k string, v int", [(None, 10), ("both", None), ("", 30)]
    )
    assert collect_sorted_rows(filter_new_rows(batch_df, target_df, ["k"])) == [
        ("", 30)
    ]
    assert collect_sorted_rows(upsert(target_df, batch_df, ["k"])) == [
        (None, 10),
        ("", 30),
        ("both", None),
        ("kept", 2),
    ]
    assert collect_sorted_rows(update_matched(target_df, batch_df, ["k"])) == [
        (None, 10),
        ("both", None),
        ("kept", 2),
    ]
    assert collect_sorted_rows(
        filter_partitions(target_df, "k", [None, "kept"]), "v"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(filter_partitions(target_df, "k", [])) == []


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, partitions):
    rows = generate_skewed_rows(2, [0, 1, 2])
    numbered_df = number_rows(
        create_df(spark, "g string, o int, v int", rows).repartition(partitions),
        [desc("v"), "o"],
        "n",
        after=2**40,
    )
    expected = enumerate(sorted(rows, key=lambda row: (-row[2], row[1])), 2**40 + 1)
    assert collect_sorted_rows(numbered_df, "n", "o") == [
        (row_number, row[1]) for row_number, row in expected
    ]


def test_number_rows_handles_empty_input(spark):
    assert (
        collect_sorted_rows(number_rows(create_df(spark, "o int", []), ["o"], "n"))
        == []
    )


def test_number_rows_per_group_across_partitions(spark):
    rows = generate_skewed_rows(3, [0])
    expected = [
        (*row, row_number, len(group_rows))
        for group_rows in split_into_sorted_groups(rows)
        for row_number, row in enumerate(group_rows, 1)
    ]
    assert (
        collect_sorted_rows(
            number_rows_per_group(
                create_df(spark, "g string, o int, v int", rows), ["g"], ["o"], "n"
            )
        )
        == expected
    )


@pytest.mark.parametrize("nulls", [1, 120])
def test_previous_values_skip_nulls_across_partitions(spark, nulls):
    rows = generate_skewed_rows(4, [1, 2, 3] + [None] * nulls)
    expected = []
    for group_rows in split_into_sorted_groups(rows):
        previous = (None, None)
        for group, order, value in group_rows:
            expected.append((group, order, value, *previous))
            previous = previous if value is None else (value, order)
    assert (
        collect_sorted_rows(
            with_previous_values(
                create_df(spark, "g string, o int, v int", rows), ["g"], "o", ["v"]
            )
        )
        == expected
    )


@pytest.mark.parametrize("ones", [1, 10, 100])
def test_longest_streaks_merge_across_partitions(spark, ones):
    rows = generate_skewed_rows(5, [0] + [1] * ones)

    def get_max_streak(group_rows, target):
        return max(
            (
                len(list(streak))
                for value, streak in groupby(row[2] for row in group_rows)
                if value == target
            ),
            default=0,
        )

    streaks_df = find_longest_streaks(
        create_df(spark, "g string, o int, v int", rows),
        ["g"],
        ["o"],
        {"ones": "v = 1", "zeros": "v = 0"},
    )
    assert collect_sorted_rows(streaks_df) == [
        (group[0][0], len(group), get_max_streak(group, 1), get_max_streak(group, 0))
        for group in split_into_sorted_groups(rows)
    ]


def test_validity_intervals_exclude_stale_and_overwritten_rows(spark):
    change_log = [
        ("a", 5, day(0)),
        ("a", 6, day(0)),
        ("a", 2, day(1)),
        ("a", 9, day(3)),
        (None, 1, day(2)),
    ]
    intervals_df = build_validity_intervals(
        create_df(spark, "k string, line_id bigint, load_date date", change_log), ["k"]
    )
    assert collect_sorted_rows(intervals_df) == [
        (None, 1, day(2), None),
        ("a", 6, day(0), day(3)),
        ("a", 9, day(3), None),
    ]


@few_examples
@given(
    snapshots=st.lists(
        st.dictionaries(
            st.sampled_from("abcdef"),
            st.tuples(*[st.sampled_from([None, 1, 2])] * 2),
            min_size=3,
        ),
        min_size=3,
        max_size=3,
    )
)
def test_incremental_scd_updates_match_full_rebuild(spark, snapshots):
    scd = VersionedDimension("id", "name", tracked=("club",), overwritten=("shirt",))
    snapshots_df = create_df(
        spark,
        "seen date, name string, club int, shirt int",
        [
            (day(i), name, *values)
            for i, snapshot in enumerate(snapshots)
            for name, values in snapshot.items()
        ],
    )
    rebuilt_df = scd.rebuild(snapshots_df, "seen")
    dimension_df, seen_keys = rebuilt_df.limit(0), set()
    for i, snapshot in enumerate(snapshots):
        dimension_df = materialize(
            scd.apply(
                dimension_df,
                snapshots_df.filter(col("seen") == day(i)),
                day(i),
                len(seen_keys),
            )
        )
        seen_keys |= set(snapshot)

    assert collect_sorted_rows(
        dimension_df, *rebuilt_df.columns
    ) == collect_sorted_rows(rebuilt_df)
    assert collect_sorted_rows(dimension_df.filter("is_current"), "name") == sort_rows(
        seen_keys
    )
    assert collect_sorted_rows(dimension_df.filter("is_current"), "id") == [
        (i + 1,) for i in range(len(seen_keys))
    ]


def test_constraints(spark):
    df = create_df(
        spark,
        "a int, b string",
        [(1, "x"), (1, "x"), (2, None), (3, "é😀x"), (None, "")],
    )
    parent_df = create_df(spark, "id int", [(2,), (3,), (3,), (None,)])
    expected_violations = [
        (None, "", "null_key", 1),
        (1, "x", "duplicate", 2),
        (2, None, "null_key", 1),
    ]
    assert (
        collect_sorted_rows(find_key_violations(df, ["a", "b"])) == expected_violations
    )
    assert collect_sorted_rows(find_orphan_keys(df, "a", parent_df, "id")) == [(1, 2)]
    assert collect_sorted_rows(find_unmatched_rows(df, "a", parent_df, "id")) == [
        (None, ""),
        (1, "x"),
        (1, "x"),
    ]
    assert collect_sorted_rows(profile_columns(df, ["a", "b"], max_length=2)) == [
        ("a", 5, 1, 0, None),
        ("b", 5, 1, 1, 3),
    ]


def test_connected_components_on_long_chain_star_and_separate_scopes(spark):
    chain = [(1, node, node + 1) for node in range(400)]
    star = [(1, 1000, node) for node in range(1001, 1100)]
    other_scope = [(2, 0, 1), (2, 2, 3), (2, 3, 2), (2, 7, 7)]
    labels_df = connected_components(
        create_df(spark, "scope int, a int, b int", chain + star + other_scope),
        ["scope"],
    )
    components_df = labels_df.groupBy("scope", "component").agg(
        expr("sort_array(collect_list(node)) AS nodes")
    )
    expected = [
        (1, list(range(401))),
        (1, list(range(1000, 1100))),
        (2, [0, 1]),
        (2, [2, 3]),
        (2, [7]),
    ]
    assert collect_sorted_rows(components_df, "scope", "nodes") == expected


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        diagonal, costs[0] = costs[0], row
        for column, char_b in enumerate(b, 1):
            substitution_cost = diagonal + (char_a != char_b)
            diagonal, costs[column] = costs[column], min(
                costs[column] + 1, costs[column - 1] + 1, substitution_cost
            )
    return costs[-1]


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_similar_pairs_are_exactly_those_within_edit_distance_two(spark, crowd):
    rng, alphabet = Random(6), "ab😀"

    def apply_random_edits(text):
        for _ in range(rng.randint(1, 3)):
            index = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    short_strings = {
        "".join(chars)
        for length in range(4)
        for chars in product(alphabet, repeat=length)
    }
    long_strings = [
        "".join(rng.choices(alphabet, k=length))
        for length in (6, 9, 30, 31, 32, 33, 34, 35, 64, 150)
    ]
    candidates = short_strings | set(long_strings)
    probes = short_strings | {
        apply_random_edits(text) for text in long_strings for _ in range(25)
    }
    input_dfs = create_df(spark, "probe string", zip(probes)), create_df(
        spark, "candidate string", zip(candidates)
    )
    pairs_df = find_similar_pairs(*input_dfs, crowd=crowd)
    distances = [
        (a, b, edit_distance(a, b))
        for a in probes
        for b in candidates
        if abs(len(a) - len(b)) <= 2
    ]
    assert collect_sorted_rows(pairs_df) == sort_rows(
        pair for pair in distances if pair[2] <= 2
    )
