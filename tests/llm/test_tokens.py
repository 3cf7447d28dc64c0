"""Test token counting and packing against full-text encoding by the tokenizers library."""

import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from pitchmart.llm import tokenization
from pitchmart.llm.packing import pack_documents
from pitchmart.llm.queries import packing_report, token_count_report
from pitchmart.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    *" \n\t'stdml1é.²\u00a0\u3000\x1c\x85\x00😀\U00011f04",
    "  ",
    "re",
    "ve",
    "'ll",
    "'S",
    "<|endoftext|>",
    "<|end",
]
ROWS = [
    (1, "It's <|endoftext|> we'll  go\n\n 'round 12.5%  "),
    (2, generate_text(2, 700)),
    *EDGE_CASE_ROWS,
]
edge_case_text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
    "".join
)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenization.BatchTokenizer(library_tokenizer().to_str())


@settings(deadline=None, max_examples=1500)
@given(st.lists(edge_case_text_strategy | st.text(max_size=8), min_size=1, max_size=4))
def test_batch_token_ids_match_reference(tokenizer, texts):
    token_ids, offsets = tokenizer.encode([text.encode() for text in texts])
    assert [
        doc_token_ids.tolist() for doc_token_ids in np.split(token_ids, offsets[1:-1])
    ] == [reference_token_ids(text) for text in texts]


def test_full_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 0)
    assert tokenizer.encode([generate_text(5, 300).encode()])[
        0
    ].tolist() == reference_token_ids(generate_text(5, 300))


@pytest.mark.parametrize("common", [0, 40, 100_000])
def test_token_counts_are_independent_of_join_split(spark, common):
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        count_tokens(create_corpus(spark, ROWS), common=common).collect(), expected
    )


def test_packing_round_trip(spark):
    sequences = pack_documents(
        create_corpus(spark, ROWS), max_length=256, end_id=7, batch_tokens=1024
    ).collect()
    expected = []
    for doc_id, text in ROWS:
        token_ids = [*reference_token_ids(text), 7]
        start = 0
        while start < len(token_ids):
            length = min(256, 1 << (len(token_ids) - start).bit_length() - 1)
            expected.append(
                (
                    doc_id,
                    len(token_ids),
                    start,
                    length,
                    np.array(token_ids[start : start + length], "<u4").tobytes(),
                )
            )
            start += length
    assert Counter((*row[3:7], bytes(row.token_ids)) for row in sequences) == Counter(
        expected
    )

    sequences.sort()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert [row.length for row in sequences] == sorted(
        1 << row.bucket for row in sequences
    )
    batch_ids = [row.batch for row in sequences if row.length == 256]
    assert batch_ids == [i // 4 for i in range(len(batch_ids))]


def test_task_retries_do_not_change_sequences_or_counts(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    documents_df = create_corpus(spark, [(i, generate_text(i, 100)) for i in range(9)])
    flaky_df = documents_df.mapInArrow(fail_on_first_attempt, documents_df.schema)
    for transform in (pack_documents, count_tokens):
        assert sorted(transform(flaky_df).collect()) == sorted(
            transform(documents_df).collect()
        )


def test_reports_match_reference_on_sample_corpus(spark, small_archive):
    token_ids_by_doc = {
        doc_id: reference_token_ids(text) for doc_id, text in read_rows(small_archive)
    }
    counts = token_count_report(spark, small_archive).drop("n_bytes").collect()
    assert_same_rows(
        counts,
        [
            (doc_id, len(token_ids), len(token_ids) > 1024)
            for doc_id, token_ids in token_ids_by_doc.items()
        ],
    )
    sequences = packing_report(spark, small_archive).collect()
    assert sum(sequence.length for sequence in sequences) == sum(
        len(token_ids) + 1 for token_ids in token_ids_by_doc.values()
    )
    for sequence in sequences:
        assert sequence.ids_crc32 == crc32(
            np.array(
                [*token_ids_by_doc[sequence.doc_id], 0][sequence.start :][
                    : sequence.length
                ],
                "<u4",
            )
        )


def test_rejects_unsupported_settings(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(create_corpus(spark, []), max_length=1000)
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_corpus(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )
