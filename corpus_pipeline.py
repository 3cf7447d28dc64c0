"""Prepare training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

A corpus directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage takes the
SparkSession, the previous stage's output and that directory. All stages except the last preserve the input columns,
regardless of their names. Every stage processes texts without truncation and returns no rows for empty input.

Usage: ``spark-submit corpus_pipeline.py CORPUS_FOLDER NEW_OUTPUT_FOLDER``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from pitchmart.llm.corpus import read_table
from pitchmart.llm.decontamination import remove_contaminated
from pitchmart.llm.near_duplicates import remove_near_duplicates
from pitchmart.llm.packing import pack_documents
from pitchmart.llm.quality import filter_by_quality, train_quality_model
from pitchmart.llm.queries import with_checksums
from pitchmart.llm.secret_scan import redact_secrets
from pitchmart.session import get_session
from pitchmart.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts using rules and a classifier trained on the corpus labels."""
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle similarity), keeping each cluster's lowest ID."""
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Texts with no words are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. No rows are dropped, and documents without secrets are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into sequences of power-of-two length, with their IDs. Null text is treated as empty."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    corpus_folder, output_folder = sys.argv[1:]
    run(get_session(), corpus_folder).write.partitionBy("bucket").parquet(output_folder)
