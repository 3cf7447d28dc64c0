"""Test the pipeline end to end on synthetic documents, and every report on empty tables."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from pitchmart.llm import queries
from pitchmart.llm.licenses import scan_licenses
from pitchmart.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    replace_words,
    collect_filtered_rows,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

REPORTS = [
    function
    for name, function in vars(queries).items()
    if name.endswith("_report") and name[0] != "_"
]


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 150)) for i in range(40)]
    # The low-quality documents and the password are synthetic test data.
    low_quality_rows = [
        (100 + i, generate_text(100 + i, 150).replace(" ", "### ")) for i in range(20)
    ]
    injected_rows = [
        (200, replace_words(clean_rows[0][1], 100)),
        (201, clean_rows[1][1]),
        (202, f"{generate_text(202, 100)} {generate_text(999, 30)}"),
        (
            203,
            f"{generate_text(203, 100)} password=swordfish9 {generate_text(204, 50)}",
        ),
        (204, None),
        (205, "too short"),
        (None, generate_text(206, 150)),
        clean_rows[2],
    ]
    labels = [(doc_id, 1) for doc_id, _ in clean_rows[:30]] + [
        (doc_id, 0) for doc_id, _ in low_quality_rows[:12]
    ]
    corpus_dir = write_corpus(
        tmp_path,
        clean_rows + low_quality_rows + injected_rows,
        labels,
        [(1, generate_text(999, 30))],
    )

    token_ids_by_doc = defaultdict(list)
    for sequence in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        token_ids_by_doc[sequence.doc_id] += np.frombuffer(
            sequence.token_ids, "<u4"
        ).tolist()
    texts = {
        doc_id: library_tokenizer().decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert texts == {
        **dict(clean_rows),
        203: f"{generate_text(203, 100)} [REDACTED] {generate_text(204, 50)}",
        None: generate_text(206, 150),
    }


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (
            "quality_rules",
            [
                (doc_id, text)
                for doc_id, text in EDGE_CASE_ROWS
                if text and text.count(" ") >= 20
            ],
        ),
        ("near_dedup", list(dict.fromkeys(EDGE_CASE_ROWS))),
        ("decontamination", [row for row in EDGE_CASE_ROWS if row[0] != 909]),
        ("secret_scan", EDGE_CASE_ROWS),
    ],
)
def test_each_filter_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, stage, staying
):
    labels = [(905, 1), (905, 1), (906, 1), (901, None), (None, 0)]
    corpus_dir = write_corpus(
        tmp_path,
        EDGE_CASE_ROWS,
        labels,
        [(1, None), (2, ""), (None, dict(EDGE_CASE_ROWS)[909])],
    )
    assert_same_rows(
        collect_filtered_rows(
            dict(corpus_pipeline.STAGES)[stage](
                spark, create_corpus(spark, EDGE_CASE_ROWS), corpus_dir
            )
        ),
        staying,
    )


def test_packing_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    sequences = corpus_pipeline.pack(
        spark, create_corpus(spark, EDGE_CASE_ROWS), write_corpus(tmp_path, [])
    ).collect()
    expected_counts = [
        (doc_id, len(reference_token_ids(text)) + 1) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [
            (sequence.doc_id, sequence.doc_tokens)
            for sequence in sequences
            if sequence.start == 0
        ],
        expected_counts,
    )
    assert sum(sequence.length for sequence in sequences) == sum(
        count for _, count in expected_counts
    )


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path, [])).collect() == []


def test_empty_source_tree_has_no_licenses(spark):
    assert (
        scan_licenses(
            create_df(
                spark, "doc_id bigint, repository string, path string, text string", []
            )
        ).collect()
        == []
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    documents_df = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF') AS text")
    assert collect_sorted_rows(count_tokens(documents_df)) == [(0, 4, 2)]
