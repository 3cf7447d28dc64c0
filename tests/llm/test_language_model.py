"""Test the distributed Kneser-Ney model against a dictionary-based reference implementation."""

from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pytest

from pitchmart.llm import hash_arrays
from pitchmart.llm.language_model import (
    KneserNeyModel,
    score_documents,
    train_language_model,
)
from pitchmart.llm.ngrams import NGrams
from pitchmart.llm.queries import perplexity_report
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_corpus,
    generate_text,
    read_rows,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in counts.elements())
        self.levels = []
        for _ in range(order):
            count_of_counts = Counter(counts.values())
            discounts = [0.5, 1, 1.5]
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                ratio = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                fitted_discounts = [
                    count
                    - (count + 1)
                    * ratio
                    * count_of_counts[count + 1]
                    / count_of_counts[count]
                    for count in (1, 2, 3)
                ]
                discounts = fitted_discounts if min(fitted_discounts) > 0 else discounts
            context_totals = Counter()
            backoff_mass = defaultdict(float)
            discounted_counts = {}
            for ngram, count in counts.items():
                discounted_counts[ngram] = count - discounts[min(count, 3) - 1]
                context_totals[ngram[:-1]] += count
                backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]
            self.levels.insert(0, (discounted_counts, context_totals, backoff_mass))
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [*[" start"] * (self.order - 1), *split_words(text), " end"]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        prob = 1 / (len(self.words) + 1)
        for size, (discounted_counts, context_totals, backoff_mass) in enumerate(
            self.levels, 1
        ):
            if total := context_totals[ngram[-size:-1]]:
                prob = (
                    discounted_counts.get(ngram[-size:], 0)
                    + backoff_mass[ngram[-size:-1]] * prob
                ) / total
        return prob

    def scores(self, text):
        ngrams = self.grams(text)
        smoothed_total = self.words.total() + 0.1 * (len(self.words) + 1)
        counts = [self.words[ngram[-1]] for ngram in ngrams]
        unigram_score = sum(log10((count + 0.1) / smoothed_total) for count in counts)
        return (
            len(ngrams),
            sum(map(bool, counts)),
            unigram_score,
            sum(log10(self.probability(ngram)) for ngram in ngrams),
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel([generate_text(seed, 300) for seed in range(10)], 3)
    for context in [
        ngram[:-1] for ngram in model.grams(generate_text(1, 5) + " unknown ba")
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_report_matches_reference_and_outperforms_unigram_baseline(
    spark, tmp_path, medium_archive
):
    def is_held_out(doc_id):
        return doc_id is None or crc32(str(doc_id).encode()) % 10 == 0

    rows = read_rows(medium_archive) + EDGE_CASE_ROWS
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], 3
    )
    report_rows = perplexity_report(spark, write_corpus(tmp_path, rows)).collect()
    expected = [
        (doc_id, is_held_out(doc_id), *model.scores(text)) for doc_id, text in rows
    ]
    assert_same_rows(
        [(*row[:4], row.base_score, row.score) for row in report_rows], expected
    )
    assert {row.train_tokens for row in report_rows} == {model.words.total()}
    assert sum(row.score - row.base_score for row in report_rows if row.held_out) > 0


@pytest.mark.parametrize(("order", "documents"), [(1, 9), (2, 9), (5, 9), (3, 0)])
def test_reloaded_model_matches_reference_across_ngram_orders(
    spark, tmp_path, order, documents
):
    rows = [(i, generate_text(i % 7, 20 * i)) for i in range(12)]
    train_language_model(
        create_corpus(spark, rows[:documents]),
        order,
        str(tmp_path / "a model"),
        shard_tokens=70,
    )
    scores_df = score_documents(
        create_corpus(spark, rows),
        KneserNeyModel.load(spark, str(tmp_path / "a model")),
    )
    model = ReferenceLanguageModel([text for _, text in rows[:documents]], order)
    assert_same_rows(
        scores_df.drop("perplexity").collect(),
        [(doc_id, *model.scores(text)) for doc_id, text in rows],
    )
    with pytest.raises(FileExistsError):
        train_language_model(
            create_corpus(spark, rows), order, str(tmp_path / "a model")
        )


def test_large_counts_and_hashes_round_trip_through_blocks_and_shards(tmp_path):
    word_hashes = [
        np.array(column, np.uint64)
        for column in ([5, 2**63, 5, 65534], [2**64 - 1, 0, 2**64 - 1, 300])
    ]
    blocks = NGrams(word_hashes, [np.array([2**40, 200, 7, 70_000])]).blocks(
        shards=2
    )["block"]
    keys, merged = NGrams.from_blocks(blocks * 2, order=2, width=1).merged()
    rows = sorted(zip(*[column.tolist() for column in merged.words + merged.counts]))
    assert rows == [(5, 2**64 - 1, 2**41 + 14), (65534, 300, 140_000), (2**63, 0, 400)]
    for _ in range(2):
        hash_arrays.write_shard(str(tmp_path), 0, keys, merged.counts)
    stored_counts = hash_arrays.look_up(
        str(tmp_path), 1, np.append(keys, np.uint64(1)), 1
    )
    assert stored_counts.tolist() == [[*merged.counts[0], 0]]
