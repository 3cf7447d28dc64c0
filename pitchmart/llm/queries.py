"""Reports on the full ``documents`` table of a corpus folder. Each report takes ``(spark, folder)``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sha2

from pitchmart.llm import (
    decontamination,
    language_model,
    near_duplicates,
    packing,
    passages,
    personal_data,
    quality,
    secret_scan,
    token_counts,
)
from pitchmart.llm.corpus import read_table
from pitchmart.llm.expressions import format_spans

CONTEXT_TOKENS = 1024
# Hold out 10% of the documents from language model training to measure how well it generalises.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 10 = 0, true)"


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's credential counts by pattern, and all spans, including random-looking tokens."""
    return _span_report(
        secret_scan.find_secrets(read_table(spark, folder, "documents")),
        secret_scan.PATTERNS,
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark overlap in words, the matched items, and whether it is contaminated."""
    overlaps = decontamination.find_overlaps(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids = "sort_array(array_distinct(cast(matches.item_id AS array<string>)))"
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        f"bigint(size({item_ids})) AS n_items",
        f"sha2(array_join({item_ids}, ','), 256) AS items_sha256",
        "contaminated",
        "bigint(coalesce(array_max(matches.length), 0)) AS longest_match",
    )


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document chunk's position in the training sequences, with a checksum of its token ids."""
    sequences = packing.pack_documents(
        read_table(spark, folder, "documents"), max_length=CONTEXT_TOKENS
    )
    return with_checksums(sequences).drop("token_ids")


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's score under a trigram model of the corpus. Rows with a null id are also held out."""
    documents = read_table(spark, folder, "documents")
    model = language_model.train_language_model(
        documents.filter(f"NOT {HOLDOUT_CONDITION}")
    )
    return language_model.score_documents(documents, model).selectExpr(
        *(
            "doc_id",
            f"{HOLDOUT_CONDITION} AS held_out",
            "n_tokens",
            "n_known",
            f"{model.train_tokens}L AS train_tokens",
        ),
        *("unigram_score AS base_score", "score", "perplexity"),
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report every passage of 50 or more words that is an exact or near duplicate of one in an earlier document."""
    return passages.find_repeated_passages(read_table(spark, folder, "documents"))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII counts by pattern, and all spans, including those from the tagger."""
    documents = read_table(spark, folder, "documents")
    detections = personal_data.find_personal_data(
        documents, personal_data.train_tagger(documents)
    )
    return _span_report(detections, personal_data.PATTERN_KINDS)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group, based on four-word shingles, and whether it is the one to keep."""
    config = near_duplicates.SimilarityConfig(shingle_words=4)
    return near_duplicates.group_near_duplicates(
        read_table(spark, folder, "documents"), config
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's noise and repetition metrics, its probability of good quality, and whether it is kept."""
    documents = read_table(spark, folder, "documents")
    model = quality.train_quality_model(documents, read_table(spark, folder, "labels"))
    return quality.score_quality(documents, model).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("breaks_rules AS base_failed", "kept", "probability"),
    )


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def with_checksums(sequences: DataFrame) -> DataFrame:
    """Add the CRC-32 of each packed sequence's token ids. Each chunk fills its sequence, so ``offset`` is always 0."""
    return sequences.selectExpr(
        *(
            "doc_id",
            "start",
            "length",
            "crc32(token_ids) AS ids_crc32",
            "doc_tokens",
            "sequence_id",
            "0L AS offset",
        ),
        *("bucket", "batch", "token_ids"),
    )


def _span_report(detections: DataFrame, pattern_kinds: Iterable[str]) -> DataFrame:
    """Return counts and a digest of the pattern-matched spans, plus all spans formatted as text."""
    kinds = list(pattern_kinds)
    pattern_spans = F.filter("spans", lambda span: span.kind.isin(kinds))
    return detections.select(
        "doc_id",
        *[
            expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in kinds
        ],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
