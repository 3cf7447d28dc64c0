"""Test suffix arrays and decontamination against brute-force reference implementations."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchmart.llm import suffix_array
from pitchmart.llm.decontamination import (
    find_overlaps,
    longest_matches,
    remove_contaminated,
)
from pitchmart.llm.queries import contamination_report
from pitchmart.llm.suffix_array import SuffixArray, sort_suffixes
from pitchmart.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    collect_filtered_rows,
    get_physical_plan,
    generate_text,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_TEXT = generate_text(1, 30)
BENCHMARK_ROWS = [
    (2, BENCHMARK_TEXT),
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (3, "Tiny Quiz"),
    (4, None),
    (5, "?!"),
    (6, "la " * 20),
]
DOCUMENTS = [
    (1, f"😀 {BENCHMARK_TEXT}"),
    (2, f"{generate_text(2, 38)} TINY, quiz!"),
    (3, f"{generate_text(3, 39)} tiny quiz"),
    (4, " ".join(BENCHMARK_TEXT.split()[:12])),
    (5, "; ".join(BENCHMARK_TEXT.split()[12:25])),
    (6, "la " * 50),
    (7, "tiny"),
    (8, "quiz"),
]
word_lists_strategy = st.lists(
    st.lists(st.sampled_from("ab"), max_size=12), min_size=1, max_size=3
)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=8), st.integers(1, 30))
def test_suffixes_are_sorted(pattern, repeats):
    symbols = [*pattern * repeats, 3]
    assert sort_suffixes(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None)
@given(word_lists_strategy, word_lists_strategy)
def test_finds_all_maximal_matches(texts, items):
    expected = []
    for text_index, words in enumerate(texts):
        for start in range(len(words)):
            for item_index, item_words in enumerate(items):
                for item_start in range(len(item_words)):
                    length = [
                        *map(str.__eq__, words[start:], item_words[item_start:]),
                        False,
                    ].index(False)
                    if length >= min(3, len(item_words)) and not (
                        start
                        and item_start
                        and words[start - 1] == item_words[item_start - 1]
                    ):
                        expected.append(
                            [text_index, start, item_index, item_start, length]
                        )
    shard, benchmark = (
        Texts([" ".join(words).encode() for words in word_lists]).words()
        for word_lists in (texts, items)
    )
    assert (
        SuffixArray(shard)
        .maximal_matches(benchmark.hashes, benchmark.offsets, 3)
        .tolist()
        == expected
    )


def test_long_overlap_is_single_match_without_extra_searches(monkeypatch):
    long_text = generate_text(7, 200_000)
    shard = Texts([f"x {long_text} y".encode(), long_text.encode()]).words()
    benchmark = Texts([long_text.encode()]).words()
    search_calls = []
    original_lower_bounds = suffix_array.lower_bounds
    monkeypatch.setattr(
        suffix_array,
        "lower_bounds",
        lambda *args: search_calls.append(1) or original_lower_bounds(*args),
    )
    matches = SuffixArray(shard).maximal_matches(
        benchmark.hashes, benchmark.offsets, 13
    )
    assert (
        matches.tolist() == [[0, 1, 0, 0, 200_000], [1, 0, 0, 0, 200_000]]
        and len(search_calls) == 2 * 13
    )


def test_report_matches_brute_force(spark, tmp_path, small_archive):
    documents = DOCUMENTS + EDGE_CASE_ROWS + read_rows(small_archive)
    items = BENCHMARK_ROWS + read_rows(small_archive, "benchmark")
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(str(item_id))
    expected = []
    for doc_id, text in documents:
        words = split_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions = matched_positions | set(
                        range(start, start + size)
                    )
                    matched_ids = matched_ids | item_ids
        digest = sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                len(matched_ids),
                digest,
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    report_df = contamination_report(
        spark, write_corpus(tmp_path, documents, benchmark=items)
    )
    assert_same_rows(report_df.drop("longest_match").collect(), expected)
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("ArrowEvalPython") == 1
    )


def test_overlaps_are_independent_of_shard_and_block_size(spark):
    documents_df = create_corpus(spark, DOCUMENTS)
    benchmark_df = create_df(spark, "item_id bigint, text string", BENCHMARK_ROWS)
    baseline_df = find_overlaps(documents_df, benchmark_df)
    assert collect_sorted_rows(
        find_overlaps(documents_df, benchmark_df, shard_bytes=1, block_bytes=500)
    ) == collect_sorted_rows(baseline_df)
    assert collect_sorted_rows(longest_matches(baseline_df).filter("item_id = 2")) == [
        (2, 2, 30, 1, 2, 2 + len(BENCHMARK_TEXT))
    ]


def test_removes_only_contaminated_documents(spark):
    documents_df = create_corpus(spark, DOCUMENTS + EDGE_CASE_ROWS)
    benchmark_df = create_df(spark, "item_id bigint, text string", BENCHMARK_ROWS)
    clean_rows = [row for row in DOCUMENTS if row[0] in (3, 4, 7, 8)]
    assert_same_rows(
        collect_filtered_rows(remove_contaminated(documents_df, benchmark_df)),
        clean_rows + EDGE_CASE_ROWS,
    )
    assert (
        remove_contaminated(documents_df, benchmark_df.limit(0)).count()
        == documents_df.count()
    )
