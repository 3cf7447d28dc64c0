"""Detects personal data (PII) with validated regex matches and a skip-chain conditional random field.

Patterns match email and IP addresses, card numbers and international phone numbers. The tagger adds entities that need
context: names, street addresses, and contact details and account numbers in other formats. The scan needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    format_string,
    length,
    lit,
    pmod,
    upper,
    xxhash64,
)

from pitchmart.llm import made_up_people
from pitchmart.llm.arrays import coverage_mask, run_offsets, segment_sums
from pitchmart.llm.corpus import with_text
from pitchmart.llm.expressions import replace_spans
from pitchmart.llm.skip_chain import SkipChainTagger, Span, TokenGraph
from pitchmart.llm.tasks import Columns, text_bytes, apply_text_udf

# One pattern per entity type. Matches that fail the type's validation are dropped.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
PATTERN_KINDS = ("email", *NUMBER_PATTERNS)
PII_PREFILTER_PATTERN = "@|[0-9]{3}|[0-9][.][0-9]+[.][0-9]"
DRAWS_PER_EXAMPLE = 8
MIN_CONFIDENCE = 0.9
BATCH_BYTES = 1 << 17


def train_tagger(
    documents: DataFrame, max_examples: int = 1500, max_chars: int = 1200
) -> SkipChainTagger:
    """Fit the tagger on ``max_examples`` synthetic PII examples embedded in corpus documents.

    Documents are sampled by hash from those with at most ``max_chars`` characters, no ``@`` and no long number. If you
    have labelled texts, pass them to :meth:`SkipChainTagger.fit` instead.
    """
    texts = documents.select(text_bytes().cast("string").alias("text"))
    eligible = texts.filter(
        length("text").between(1, max_chars) & ~col("text").rlike(PII_PREFILTER_PATTERN)
    )
    # Downsample by hash first to bound the total row count; with top-k alone, every task would send its own k rows.
    candidates = eligible.filter(
        pmod(
            F.hash("text"),
            lit(documents.count() // (DRAWS_PER_EXAMPLE * max_examples) + 1),
        )
        == 0
    )
    sample = candidates.distinct().orderBy(xxhash64("text"), "text").limit(max_examples)
    background_texts = [row.text for row in sample.collect()]
    return SkipChainTagger.fit(
        made_up_people.generate_synthetic_examples(background_texts, max_examples),
        made_up_people.ENTITY_TYPES,
    )


def find_personal_data(
    documents: DataFrame, tagger: SkipChainTagger, confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of ``(kind, start, end)`` in code points, ordered by kind and start.

    Pattern kinds come first; their matches are leftmost and do not overlap within a kind. A tagger span is a run of
    tokens with the same label and a PII probability of at least ``confidence``; it is omitted if matches cover it.
    Rows are scanned in full and independently, so null and duplicate ids pass through. Null and empty texts have no
    spans. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", _pii_spans_column(documents, tagger, confidence).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame, tagger: SkipChainTagger, confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Rows without PII are returned unchanged."""
    spans = array_sort(
        _pii_spans_column(documents, tagger, confidence), lambda a, b: a.start - b.start
    )
    text = col("text").cast("string")
    return with_text(
        documents,
        replace_spans(
            text, spans, lambda span: format_string("[%s]", upper(span.kind))
        ),
    )


def pattern_spans(text: str) -> list[Span]:
    """Return the spans of all pattern matches that pass validation."""
    spans = (
        [("email", *match.span()) for match in _find_emails(text)]
        if "@" in text
        else []
    )
    if any(digit in text for digit in "0123456789"):
        for kind, pattern in NUMBER_PATTERNS.items():
            spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if _is_valid_match(kind, match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield email matches that begin where the previous match ended or where a run of local-part characters starts.

    Trying every position would take quadratic time.
    """
    adjacent_pattern = re.compile(EMAIL_PATTERN)
    boundary_pattern = re.compile(f"(?<![A-Za-z0-9._%+-]){EMAIL_PATTERN}")
    pos = 0
    while match := adjacent_pattern.match(text, pos) or boundary_pattern.search(
        text, pos
    ):
        yield match
        pos = match.end()


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in match.split(".")
        )
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _pii_spans_column(
    documents: DataFrame, tagger: SkipChainTagger, confidence: float
) -> Column:
    spark = documents.sparkSession
    scan_fn = partial(
        _scan_batch, tagger=spark.sparkContext.broadcast(tagger), confidence=confidence
    )
    return apply_text_udf(
        spark,
        scan_fn,
        "spans array<struct<kind: string, start: int, end: int>>",
        BATCH_BYTES,
    ).spans


def _scan_batch(texts: list[bytes], tagger: Broadcast, confidence: float) -> Columns:
    spans_by_row = [pattern_spans(text.decode()) for text in texts]
    graph = TokenGraph(texts)
    marginals = tagger.value.marginals(graph)
    labels = np.where(
        1 - marginals[0] >= confidence, marginals[1:].argmax(axis=0) + 1, 0
    )
    if labels.any():
        (starts, ends), rows, offsets = (
            graph.places(),
            graph.words.owners,
            graph.words.texts.offsets,
        )
        matches = [
            (offset + start, offset + end)
            for offset, spans in zip(offsets, spans_by_row)
            for _, start, end in spans
        ]
        match_mask = coverage_mask(
            offsets[-1], *np.array(matches, np.int64).reshape(-1, 2).T
        )
        runs = run_offsets(rows * len(marginals) + labels)
        is_new = (
            segment_sums(
                ~(
                    match_mask[offsets[rows] + starts]
                    & match_mask[offsets[rows] + ends - 1]
                ),
                runs,
            )
            > 0
        )
        selected = np.flatnonzero(is_new & (labels[runs[:-1]] > 0))
        for label, first, last in sorted(
            zip(labels[runs[selected]], runs[selected], runs[selected + 1] - 1)
        ):
            spans_by_row[rows[first]].append(
                (tagger.value.kinds[label - 1], starts[first], ends[last])
            )
    return {"spans": spans_by_row}
