"""Test chaining against the quadratic recurrence, and repeated passage detection on injected duplicates."""

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from pitchmart.llm import openings
from pitchmart.llm.chaining import GAP_COST, Match, collinear_chains
from pitchmart.llm.passages import find_repeated_passages, remove_repeated_passages
from pitchmart.llm.queries import repeated_passage_report
from tests import support
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    replace_words,
    collect_filtered_rows,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows

PASSAGE = generate_text(100, 120)
match_strategy = st.builds(
    Match, st.integers(0, 150), st.integers(0, 150), st.integers(1, 20)
)


def pad_passage(padding_id, passage):
    """Pad a passage on each side with 30 words unique to ``padding_id``."""
    prefix, suffix = (
        " ".join(f"{side}{padding_id}-{i}" for i in range(30)) for side in "ab"
    )
    return f"{prefix} {passage} {suffix}" if passage else f"{prefix} {suffix}"


def link_score(left, right):
    gaps = (
        right.start - left.start - left.length,
        right.source_start - left.source_start - left.length,
    )
    return -GAP_COST * sum(gaps) if min(gaps) >= 0 else float("-inf")


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for word_a in a:
        previous_row, row = row, [row[0] + 1]
        for i, word_b in enumerate(b):
            row.append(
                min(
                    previous_row[i] + (word_a != word_b),
                    previous_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def get_shuffle_columns(plan):
    """Yield the set of column names for each shuffle in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    if plan.nodeName() == "Exchange":
        yield set(plan.schema().fieldNames())
    for i in range(plan.children().size()):
        yield from get_shuffle_columns(plan.children().apply(i))


@settings(deadline=None, max_examples=300)
@given(st.lists(match_strategy, min_size=1, max_size=25))
def test_first_chain_is_optimal_and_all_matches_are_used(matches):
    best_scores = []
    for match in sorted(matches):
        best_scores.append(
            (
                match,
                match.length
                + max(
                    [
                        0,
                        *[
                            score + link_score(left, match)
                            for left, score in best_scores
                        ],
                    ]
                ),
            )
        )
    chains = collinear_chains(matches)
    score = sum(match.length for match in chains[0]) + sum(
        map(link_score, chains[0], chains[0][1:])
    )
    assert score == max(score for _, score in best_scores)
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


def test_finds_injected_passages_with_offsets_and_edit_counts(spark):
    words = PASSAGE.split()
    rows = [
        (1, pad_passage(1, PASSAGE)),
        (2, PASSAGE.replace("ba", "BA").replace(" ", "\n")),
        (3, pad_passage(3, replace_words(PASSAGE, 25, 20))),
        (
            4,
            pad_passage(
                4, " ".join([*words[:40], "one", "two", *words[40:80], *words[83:]])
            ),
        ),
        (5, pad_passage(5, " ".join(words[10:60]))),
        (6, pad_passage(6, " ".join(words[10:59]))),
        (7, " ".join(words[60:] + words[:60])),
        (8, f"{generate_text(8, 80)} {generate_text(8, 80)}"),
        (9, "la " * 400),
        (10, "la " * 300),
        (None, PASSAGE),
    ]
    assert collect_sorted_rows(
        find_repeated_passages(create_corpus(spark, rows + EDGE_CASE_ROWS))
    ) == [
        (2, 1, 0, 120, 30, 150, 0),
        (3, 1, 30, 150, 30, 150, 4),
        (4, 1, 30, 149, 30, 150, 5),
        (5, 1, 30, 80, 40, 90, 0),
        (7, 1, 0, 60, 90, 150, 0),
        (7, 1, 60, 120, 30, 90, 0),
        (10, 9, 0, 300, 0, 300, 0),
    ]


def test_finds_passage_when_all_seeds_occur_in_earlier_documents(spark):
    words = PASSAGE.split()[:55]
    parts = [words[:45], words[10:], words, words]
    rows = [(i, pad_passage(i, " ".join(part))) for i, part in enumerate(parts)]
    assert collect_sorted_rows(find_repeated_passages(create_corpus(spark, rows))) == [
        (3, 2, 30, 85, 30, 85, 0)
    ]


@pytest.mark.parametrize("tile", [openings.TILE_OPENINGS, 2])
def test_finds_edited_copy_despite_earlier_partial_matches(spark, monkeypatch, tile):
    monkeypatch.setattr(openings, "TILE_OPENINGS", tile)
    words = PASSAGE.split()[:60]
    prefix, suffix, passage = (
        " ".join(part) for part in (words[:45], words[15:], words)
    )
    rows = [(i, pad_passage(i, part)) for i, part in enumerate([prefix, suffix] * 3)]
    rows.append(
        (
            6,
            f"{pad_passage(60, prefix)} {pad_passage(61, suffix)} {pad_passage(6, passage)}",
        )
    )
    # The edits are synthetic test data.
    rows += [
        (i, pad_passage(i, replace_words(passage, 60, 30, f"x{i}-")))
        for i in range(7, 11)
    ]
    expected = [(i, 6, 30, 90, 240, 300, 1) for i in range(7, 11)]
    assert (
        collect_sorted_rows(find_repeated_passages(create_corpus(spark, rows)))
        == expected
    )


def test_finds_passages_with_up_to_one_edit_per_five_words(spark):
    rows, expected = [], []
    # The edits are synthetic test data.
    for i, edit_interval in enumerate([5, 6, 7, 8, 10] * 8):
        num_edits = 50 // edit_interval
        num_words = edit_interval * num_edits + 4
        source = generate_text(i, num_words)
        rows += [
            (i, pad_passage(i, source)),
            (
                100 + i,
                pad_passage(
                    100 + i, replace_words(source, edit_interval, edit_interval - 1)
                ),
            ),
        ]
        expected.append((100 + i, i, 30, 30 + num_words, 30, 30 + num_words, num_edits))
    assert (
        collect_sorted_rows(find_repeated_passages(create_corpus(spark, rows)))
        == expected
    )


def test_openings_are_filtered_by_seed_before_joining_words(spark, monkeypatch):
    shuffle_columns = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        shuffle_columns.extend(
            get_shuffle_columns(writer._df._jdf.queryExecution().executedPlan())
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    # The edits are synthetic test data.
    rows = [
        (1, pad_passage(1, generate_text(1, 54))),
        (2, pad_passage(2, replace_words(generate_text(1, 54), 5, 4))),
    ]
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_sorted_rows(
            find_repeated_passages(create_corpus(spark, rows))
        ) == [(2, 1, 30, 84, 30, 84, 10)]
    assert sum({"place", "words"} <= columns for columns in shuffle_columns) == 1
    assert not any({"seed", "words"} <= columns for columns in shuffle_columns)


def test_removes_all_but_first_occurrence_of_passage(spark):
    rows = [(i, pad_passage(i, PASSAGE)) for i in range(200)]
    rows += [(200, PASSAGE), (200, PASSAGE), (201, f" é {PASSAGE}\n")]
    expected = [
        rows[0],
        *[(i, pad_passage(i, "")) for i in range(1, 200)],
        (200, ""),
        (200, ""),
        (201, " é "),
    ]
    assert_same_rows(
        collect_filtered_rows(
            remove_repeated_passages(create_corpus(spark, rows + EDGE_CASE_ROWS))
        ),
        expected + EDGE_CASE_ROWS,
    )


def test_report_finds_exact_repeats_without_false_positives(spark, medium_archive):
    words_by_doc = {
        doc_id: split_words(text) for doc_id, text in read_rows(medium_archive)
    }
    covered_positions = defaultdict(set)
    for row in repeated_passage_report(spark, medium_archive).collect():
        passage_words = words_by_doc[row.doc_id][row.start : row.end]
        source_words = words_by_doc[row.source_doc_id][
            row.source_start : row.source_end
        ]
        assert min(
            len(passage_words), len(source_words)
        ) >= 50 and 10 * row.edits <= len(passage_words) + len(source_words)
        assert (
            len(passage_words) > 300
            or edit_distance(passage_words, source_words) <= row.edits
        )
        covered_positions[row.doc_id] |= set(range(row.start, row.end))

    first_doc_by_hash, repeated_positions = {}, set()
    for doc_id, words in sorted(words_by_doc.items()):
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                repeated_positions |= {
                    (doc_id, position) for position in range(start, start + 50)
                }
    assert repeated_positions and {doc_id for doc_id, _ in repeated_positions} <= set(
        covered_positions
    )
    assert sum(
        position in covered_positions[doc_id] for doc_id, position in repeated_positions
    ) >= 0.999 * len(repeated_positions)
