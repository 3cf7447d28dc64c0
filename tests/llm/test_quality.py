"""Test the quality rules against a brute-force reference, and the classifier on held-out rows."""

from collections import Counter

import numpy as np
import pytest

from pitchmart.llm.classifier import platt_scaling
from pitchmart.llm.corpus import read_table
from pitchmart.llm.quality import score_quality, filter_by_quality, train_quality_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    collect_filtered_rows,
    get_physical_plan,
    generate_text,
    read_rows,
    split_words,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

ROWS = [
    (1, "a b\n \n \na b\nA b\na b\r\n\na b"),
    (2, "ha " * 9),
    (3, f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"),
    (4, f"{generate_text(1, 15)} {generate_text(2, 69)} {generate_text(1, 15)}"),
    (5, generate_text(5, 19)),
    (6, generate_text(6, 19) + " <#*$%&|>é"),
]


def reference_metrics(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    violates_rules = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        violates_rules,
    )


def test_falls_back_to_rules_without_usable_labels(spark, small_archive):
    rows = ROWS + EDGE_CASE_ROWS + read_rows(small_archive)
    labels_df = create_df(
        spark,
        "doc_id bigint, quality int",
        [(1, 0), (1, 1), (None, 0), (2, None), (777_777, 0), (3, 1)],
    )
    documents_df = create_corpus(spark, rows)
    model = train_quality_model(documents_df, labels_df)
    expected = [
        (doc_id, *(metrics := reference_metrics(text)), 0.5, not metrics[-1])
        for doc_id, text in rows
    ]
    assert_same_rows(score_quality(documents_df, model).collect(), expected)
    passing_rows = [row for row, scored_row in zip(rows, expected) if scored_row[-1]]
    assert_same_rows(
        collect_filtered_rows(filter_by_quality(documents_df, model)), passing_rows
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_rows(spark, medium_archive):
    documents_df, labels_df = (
        read_table(spark, medium_archive, name) for name in ("documents", "labels")
    )
    model = train_quality_model(documents_df, labels_df.filter("doc_id % 2 = 0"))
    scores_df = score_quality(documents_df, model)
    assert "Exchange" not in get_physical_plan(scores_df)
    held_out_df = scores_df.filter("NOT breaks_rules").join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    [(accuracy, brier_score)] = collect_sorted_rows(
        held_out_df,
        "avg(int(kept = (quality = 1)))",
        "avg(pow(probability - quality, 2))",
    )
    [(false_positive_rate,)] = collect_sorted_rows(
        held_out_df.filter("quality = 0"), "avg(int(kept))"
    )
    assert accuracy > 0.97 and brier_score < 0.03 and false_positive_rate < 0.2

    single_score_df = score_quality(documents_df.filter("doc_id = 7"), model)
    assert_same_rows(
        single_score_df.collect(),
        [row for row in scores_df.collect() if row.doc_id == 7],
    )


def test_training_sample_respects_size_limits(spark, medium_archive):
    documents_df, labels_df = (
        read_table(spark, medium_archive, name) for name in ("documents", "labels")
    )
    for limit_kwargs in ({"max_rows": 1}, {"max_bytes": 1}):
        assert not train_quality_model(
            documents_df, labels_df, **limit_kwargs
        ).weights.any()


def test_platt_scaling_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 3 * margins))
    assert platt_scaling(margins, labels) == pytest.approx((3, -1), abs=0.15)


def test_long_documents_do_not_displace_short_ones_in_training_sample(
    spark, monkeypatch
):
    short_rows = [(i, generate_text(i, 20)) for i in range(30)]
    long_rows = [(100 + i, "w" * 12_000) for i in range(10)]
    labels_df = create_df(
        spark,
        "doc_id bigint, quality int",
        [(doc_id, doc_id % 2) for doc_id, _ in short_rows + long_rows],
    )
    monkeypatch.setattr(
        "pitchmart.llm.classifier.TextClassifier.fit", lambda texts, labels: texts
    )
    sample = train_quality_model(
        create_corpus(spark, short_rows + long_rows), labels_df, max_bytes=20_000
    )
    assert sorted(sample) == sorted(
        text.encode() for _, text in short_rows + long_rows[:1]
    )
