"""Test PII patterns against reference regexes, and the tagger on held-out texts. All personal data is synthetic."""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchmart.llm.corpus import read_table
from pitchmart.llm.made_up_people import generate_synthetic_examples
from pitchmart.llm.personal_data import (
    find_personal_data,
    pattern_spans,
    redact_personal_data,
    train_tagger,
)
from pitchmart.llm.queries import personal_data_report
from pitchmart.llm.skip_chain import SkipChainTagger, TokenGraph
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    collect_filtered_rows,
    get_physical_plan,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *"a1.@-_ +(é٣",
    "b.c",
    "255",
    "256",
    "0007",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 (415) 555",
    "x@y.z",
]


def reference_spans(text):
    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(int(digit) * (1 + i % 2), 10))
                for i, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda match, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    ]
    candidates = [
        (kind, match, is_valid)
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark, medium_archive):
    return train_tagger(read_table(spark, medium_archive, "documents"))


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "error"),
    [("one two three four five", 1e-5), ("Okafor met us and OKAFORS", 0.01)],
)
def test_marginals_match_brute_force(text, error):
    rng = np.random.default_rng(0)
    graph = TokenGraph([text.encode()])
    features, feature_indices = np.unique(graph.features, return_inverse=True)
    weight_matrices = [
        rng.normal(0, 0.4, (size, 3)).astype(np.float32)
        for size in (len(features) + 1, 3, 3)
    ]
    tagger = SkipChainTagger(("a", "b"), pd.Index(features), *weight_matrices)
    unary_scores = tagger.weights[feature_indices].sum(axis=0)
    unnormalized_marginals = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        edge_score = tagger.chain[labels[:-1], labels[1:]].sum()
        edge_score += tagger.skip[labels[graph.earlier], labels[graph.later]].sum()
        unnormalized_marginals[labels, range(5)] += np.exp(
            unary_scores[range(5), labels].sum() + edge_score
        )
    batched_marginals = tagger.marginals(
        TokenGraph([b"Okafor", b"", text.encode(), b"more"])
    )[:, 1:6]
    assert batched_marginals == pytest.approx(
        unnormalized_marginals / unnormalized_marginals.sum(axis=0), abs=error
    )


def test_recall_and_precision_on_held_out_spans(spark, tagger, small_archive):
    background_texts = [
        text for _, text in read_rows(small_archive) if not re.search("[0-9@]", text)
    ]
    examples = generate_synthetic_examples(background_texts, 300, seed=99)
    expected = {
        (doc_id, start, end)
        for doc_id, (_, spans) in enumerate(examples)
        for _, start, end in spans
    }
    result_df = find_personal_data(
        create_corpus(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
        ),
        tagger,
    )
    predicted = {
        (row.doc_id, span.start, span.end)
        for row in result_df.collect()
        for span in row.spans
    }
    expected, predicted = (
        {(doc_id, position) for doc_id, *bounds in spans for position in range(*bounds)}
        for spans in (expected, predicted)
    )
    assert len(expected & predicted) > 0.9 * len(expected) and len(
        expected & predicted
    ) > 0.97 * len(predicted)


def test_skip_edges_propagate_name_label_to_distant_mentions(tagger):
    def get_name_probability(model, prefix):
        graph = TokenGraph(
            [f"{prefix} {generate_text(1, 3000)}. Nobody had heard of Okafor.".encode()]
        )
        return model.marginals(graph)[1 + model.kinds.index("name"), -1]

    assert get_name_probability(tagger, "We asked Dr. Okafor about") > 0.8
    assert get_name_probability(tagger, "We flew to Okafor in") < 0.5
    assert (
        get_name_probability(
            replace(tagger, skip=np.zeros_like(tagger.skip)),
            "We asked Dr. Okafor about",
        )
        < 0.8
    )


@pytest.mark.parametrize("cued", [0, 20, 40])
def test_single_context_cue_propagates_to_all_mentions(tagger, cued):
    def get_name_probabilities(cue):
        sentences = [
            f"{generate_text(i, 40)}. Nobody had heard of Okafor." for i in range(40)
        ]
        sentences.insert(cued, cue)
        graph = TokenGraph([" ".join(sentences).encode()])
        mention_mask = graph.words.hashes == TokenGraph([b"Okafor"]).words.hashes[0]
        return tagger.marginals(graph)[1 + tagger.kinds.index("name"), mention_mask]

    assert (get_name_probabilities("We asked Dr. Okafor about") > 0.9).sum() == 41
    assert (get_name_probabilities("We flew to Okafor in") < 0.5).sum() == 41


def test_redacts_pii_and_preserves_clean_and_edge_case_rows(spark, tagger):
    rows = [
        (
            1,
            "é😀 My name is Ilse Brandauer. Write to ilse@example.org or call (415) 555-0134 today.",
        )
    ]
    expected = [
        (1, "é😀 My name is [NAME]. Write to [EMAIL] or call ([CONTACT] today.")
    ]
    assert_same_rows(
        collect_filtered_rows(
            redact_personal_data(create_corpus(spark, rows + EDGE_CASE_ROWS), tagger)
        ),
        expected + EDGE_CASE_ROWS,
    )


def test_report_includes_all_pattern_spans_without_flagging_clean_documents(
    spark, medium_archive
):
    texts = dict(read_rows(medium_archive))
    report_df = personal_data_report(spark, medium_archive)
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("ArrowEvalPython") == 1
    )
    rows = report_df.collect()
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
    assert len(rows) == len(texts)
    assert not [
        row.doc_id
        for row in rows
        if row.spans and not re.search("[0-9@]", texts[row.doc_id])
    ]
