"""Converts documents into training sequences by power-of-two decomposition.

The method follows Pouransari et al., "Dataset decomposition" (NeurIPS 2024). A document is split into maximum-length
sequences, and the remainder is split by the binary representation of its length: 2,348 tokens become 1024 + 1024 + 256
+ 32 + 8 + 4. Sequences of equal length form a bucket, from which batches are drawn. No sequence needs padding or
crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from pitchmart.llm.arrays import to_binary_array, lengths_to_offsets
from pitchmart.llm.corpus import broadcast_if_small, select_id_and_text
from pitchmart.llm.tasks import Columns, map_texts
from pitchmart.llm.tokenization import broadcast_tokenizer, load_tokenizer
from pitchmart.sources.scratch import materialize, materialize_with_metrics

CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, token_ids binary, bucket int, place long"
BATCH_BYTES = 4 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 1 << 16,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and return one row per sequence, covering every token exactly once.

    - ``doc_id``, ``doc_tokens``, ``start`` and ``length`` identify the source document and token span.
    - ``token_ids`` holds the token ids as little-endian unsigned 32-bit integers.
    - ``bucket`` is log2 of the sequence length, and ``batch`` indexes the bucket's batches of ``batch_tokens`` tokens.
    - ``sequence_id`` is contiguous from 0, ordered by bucket and then by input order.

    A null or empty text produces one sequence containing only ``end_id``. Rows with null or duplicate ids are packed
    independently. Token ids are written once and never shuffled: only the sequence counts per bucket and task are
    exchanged. Other columns are ignored regardless of their names, and empty input returns no rows.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it"
        )
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    chunk_fn = partial(
        _chunk_documents, tokenizer=tokenizer, max_length=max_length, end_id=end_id
    )
    chunks = map_texts(
        select_id_and_text(documents), chunk_fn, CHUNK_SCHEMA, BATCH_BYTES
    )
    chunks = materialize(chunks.withColumn("task", spark_partition_id()))

    partition_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("task")
    ) - col("count")
    partition_counts, metrics = materialize_with_metrics(
        chunks.groupBy("bucket", "task")
        .count()
        .withColumn("earlier", partition_offset),
        shares="count(1)",
        **{
            f"below_{bucket}": f"sum(if(bucket < {bucket}, count, 0))"
            for bucket in range(max_length.bit_length())
        },
    )
    bucket_offsets_sql = ", ".join(
        f"{metrics[f'below_{bucket}'] or 0}L"
        for bucket in range(max_length.bit_length())
    )
    return chunks.join(
        broadcast_if_small(partition_counts, metrics["shares"]), ["bucket", "task"]
    ).selectExpr(
        f"array({bucket_offsets_sql})[bucket] + earlier + place AS sequence_id",
        "bucket",
        f"(earlier + place) * length div {batch_tokens} AS batch",
        *("doc_id", "doc_tokens", "start", "length", "token_ids"),
    )


def decompose(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and bucket of each power-of-two chunk, longest first within each document."""
    buckets = np.arange(max_length.bit_length())[::-1]
    counts = doc_lengths[:, None] >> buckets
    counts[:, 1:] &= 1
    doc_indices, bucket_indices = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(buckets)
    )
    return doc_indices, buckets[bucket_indices]


def _chunk_documents(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    max_length: int,
    end_id: int,
) -> Iterator[Columns]:
    bucket_counts = np.zeros(max_length.bit_length(), np.int64)
    for batch in batches:
        token_ids, doc_offsets = load_tokenizer(tokenizer.value).encode(
            batch["text"].to_pylist()
        )
        token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        doc_lengths = np.diff(doc_offsets) + 1
        doc_indices, buckets = decompose(doc_lengths, max_length)
        chunk_offsets = lengths_to_offsets(1 << buckets)
        positions = np.empty_like(buckets)
        for bucket, count in enumerate(np.bincount(buckets)):
            positions[buckets == bucket] = bucket_counts[bucket] + np.arange(count)
            bucket_counts[bucket] += count
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": chunk_offsets[:-1] - lengths_to_offsets(doc_lengths)[doc_indices],
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_lengths[doc_indices],
            "token_ids": to_binary_array(token_ids, chunk_offsets),
            "bucket": buckets,
            "place": positions,
        }
