"""Scores document quality with fixed rules and a classifier trained on labelled rows.

Words are split on ASCII whitespace. Scoring is a single pass over Arrow batches and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, length

from pitchmart.llm.arrays import coverage_mask, run_offsets, salt_hashes, segment_sums
from pitchmart.llm.classifier import TextClassifier
from pitchmart.llm.tasks import Columns, text_bytes, apply_text_udf
from pitchmart.llm.texts import Texts, Words, byte_class
from pitchmart.sources.scratch import materialize

WORD_CHARACTERS = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
SYMBOLS = byte_class(rb"[#*$%&|<>]")
NON_NEWLINE = byte_class(rb"[^\n]")
QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    breaks_rules boolean, probability double, kept boolean"""
BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. They are fixed, so no result depends on other documents."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_probability: float = 0.5


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    max_bytes: int = 16 << 20,
) -> TextClassifier:
    """Fit the classifier on whole documents whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_rows`` documents are sampled by id hash. If their text exceeds ``max_bytes`` in total, the longest
    are dropped so that a few documents cannot use up the budget. Null ids and labels, labels with no matching document
    and documents with conflicting labels are excluded. For duplicate ids, the maximum text is used.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(
            expr("max(quality) = 1 AS good"),
            expr("min(quality) = max(quality) AS agreed"),
        )
        .filter("agreed")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = (
        valid_labels.selectExpr("xxhash64(doc_id) AS lot", "doc_id", "good")
        .orderBy("lot", "doc_id")
        .limit(max_rows)
    )
    texts = materialize(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("lot", "doc_id", "good")
        .agg(F.max(text_bytes()).alias("text"))
        .withColumn("bytes", length("text"))
    )
    running_totals = texts.select(
        "doc_id",
        F.sum("bytes").over(Window.orderBy("bytes", "lot", "doc_id")).alias("total"),
    )
    within_budget = running_totals.filter(col("total") <= max_bytes)
    sample = (
        texts.join(broadcast(within_budget), "doc_id", "left_semi")
        .toArrow()
        .sort_by("lot")
    )
    return TextClassifier.fit(
        sample["text"].to_pylist(), np.array(sample["good"].to_pylist(), bool)
    )


def score_quality(
    documents: DataFrame,
    model: TextClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's ``doc_id``, five metrics, ``breaks_rules``, the ``probability`` of good quality, and ``kept``.

    - ``word_chars`` counts the code points in words, and ``n_symbols`` the characters ``#*$%&|<>``.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words in any window that occurs more than once in the text.

    A row breaks the rules if it has too few words or too many repeated words. It is kept if it passes the rules and
    meets the probability threshold. Rows are scored in full and independently, so null and duplicate ids pass through.
    Null and empty texts count as too short. Other columns are ignored regardless of their names, and empty input
    returns no rows.
    """
    scored = documents.select(
        "doc_id", _quality_column(documents, model, thresholds).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def filter_by_quality(
    documents: DataFrame,
    model: TextClassifier,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with all their columns."""
    return documents.filter(_quality_column(documents, model, thresholds).kept)


def _quality_column(
    documents: DataFrame, model: TextClassifier, thresholds: QualityThresholds
) -> Column:
    spark = documents.sparkSession
    score_fn = partial(
        _score_batch, model=spark.sparkContext.broadcast(model), thresholds=thresholds
    )
    return apply_text_udf(spark, score_fn, QUALITY_SCHEMA, BATCH_BYTES)


def _score_batch(
    batch: list[bytes], model: Broadcast, thresholds: QualityThresholds
) -> Columns:
    texts = Texts(batch)
    words = texts.words()
    n_repeated = _count_repeated_words(words, thresholds.repeat_window)
    breaks_rules = (words.counts < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * words.counts
    )
    probability = model.value.probabilities(batch, words)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(texts.marks(WORD_CHARACTERS), texts.offsets),
        "n_symbols": segment_sums(texts.marks(SYMBOLS), texts.offsets),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": n_repeated,
        "breaks_rules": breaks_rules,
        "probability": probability,
        "kept": ~breaks_rules & (probability >= thresholds.min_probability),
    }


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    starts, hashes = words.windows(window)
    keys = salt_hashes(hashes, words.owners[starts])
    order = np.argsort(keys)
    counts = np.diff(run_offsets(keys[order]))
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    return segment_sums(
        coverage_mask(len(words.starts), repeat_starts, repeat_starts + window),
        words.offsets,
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    lines = words.texts.words(NON_NEWLINE)
    is_duplicate = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate[
        np.unique(salt_hashes(lines.hashes, lines.owners), return_index=True)[1]
    ] = False
    return segment_sums(is_duplicate, lines.offsets)
